from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from parcelweave.llm.quality_rules import (
    apply_quality_rules,
    fit_beta_prior,
    extract_host,
)
from parcelweave.sources.tables import create_local_df
from tests.llm.made_up import EDGE_CASE_TEXTS, by_id, random_text, table, split_words
from tests.support import assert_same_rows

FILLER = " ".join(f"w{n}" for n in range(50))


def brute_force(doc_id: int | None, text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": failed,
        "kept": not failed,
    }


def test_counts_match_brute_force_and_null_hosts_use_only_document_rules(spark):
    boundary_texts = [
        FILLER,
        FILLER[3:],
        f"{FILLER} {'a ' * 50}",
        f"{FILLER} {'a ' * 51}",
    ]
    short_texts = [
        "a b",
        "a b c",
        "a a a a",
        "a b c a b c d",
        "<a> #|\n \nx\nx\nx\r\n \nx",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, *short_texts]),
        (None, FILLER),
        (4, "word"),
    ]
    result_df = apply_quality_rules(table(spark, rows), host=lit(None).cast("string"))
    expected = [brute_force(*row) for row in rows]
    assert_same_rows(result_df.select(*expected[0]), expected)


def test_only_hosts_with_enough_evidence_are_rejected(spark):
    page_counts = {"spam": (5, 95), "small": (1, 2)}
    page_counts |= {f"site{n}": (30 - n % 6, n % 6) for n in range(60)}
    pages = [
        (
            f"https://WWW.{host}.example/{n}",
            random_text(n, 60) if n < n_passing else "too short",
        )
        for host, (n_passing, n_failing) in page_counts.items()
        for n in range(n_passing + n_failing)
    ]
    rows = [
        (doc_id, *page)
        for doc_id, page in enumerate([*pages, ("no url", random_text(0, 60))])
    ]
    documents_df = create_local_df(spark, rows, "doc_id long, url string, text string")
    result_rows = by_id(apply_quality_rules(documents_df, extract_host("url"))).values()
    assert {row["host"] for row in result_rows if row["host_rejected"]} == {
        "spam.example"
    }
    for row in result_rows:
        assert row["kept"] == (not row["base_failed"] and row["host"] != "spam.example")


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 3000)
    rows = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    prior = fit_beta_prior(
        create_local_df(spark, rows, "documents long, failures long")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_empty_table(spark):
    assert apply_quality_rules(table(spark, []), host="host").collect() == []
