from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from parcelweave.llm.substrings import (
    assign_blocks,
    flag_possible_duplicates,
    remove_repeated_passages,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    by_id,
    replace_random_words,
    random_text,
    table,
    split_words,
)

PASSAGE = random_text(2, 60)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{random_text(10 + n, 3 * n)} {PASSAGE}\n{random_text(50 + n, 40 - n)}"
        for n in range(40)
    ),
    *(replace_random_words(random_text(3, 200), n, 3) for n in range(10)),
    *(" ".join(split_words(PASSAGE)[:size]) for size in (19, 20, 21)),
    PASSAGE.upper(),
    PASSAGE.replace(" ", " \t "),
    f"{random_text(4, 25)} between {random_text(4, 25)}",
    random_text(1, 30_000)[-500:],
]


def expected_removed_positions(rows: list[tuple], window: int) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id, text in sorted(rows):
        words, removed[doc_id] = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(passage)
    return removed


@pytest.mark.parametrize(
    "window, block_bytes", [(20, 1 << 22), (20, 20_000), (1, 100_000)]
)
def test_deduplication_matches_brute_force(spark, window, block_bytes):
    rows = [(n * 37 % 101 - 50, text) for n, text in enumerate(TEXTS)]
    actual = by_id(remove_repeated_passages(table(spark, rows), window, block_bytes))
    expected = expected_removed_positions(rows, window)
    assert actual.keys() == expected.keys()
    for doc_id, text in rows:
        row, words, removed = actual[doc_id], split_words(text), expected[doc_id]
        span_positions = [
            i
            for span in row["removed_spans"]
            for i in range(span["start"], span["end"])
        ]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert span_positions == sorted(removed)
        assert split_words(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert removed or row["text"] == text
        assert row["row"] == row["block"] == row["a.b"] == "extra"


def test_duplicate_rows_and_null_ids_count_as_later_occurrences(spark):
    rows = [(None, f"a\tb {PASSAGE}  c"), (7, PASSAGE), (7, PASSAGE)]
    actual = (
        remove_repeated_passages(table(spark, rows)).select("doc_id", "text").collect()
    )
    assert {*map(tuple, actual)} == {(None, "a\tb c"), (7, PASSAGE), (7, "")}


def test_heavily_duplicated_rows_do_not_skew_blocks_or_change_results(spark):
    shared_passage = random_text(5, 30)
    rows = [
        *[(7, PASSAGE), (None, None)] * 600,
        *((7, f"{shared_passage} end{n}") for n in range(9)),
    ]
    documents_df = table(spark, rows)
    blocks = assign_blocks(documents_df, 10_000)[0].groupBy("block")
    sizes_df = blocks.agg(F.sum(length("text")).alias("size"))
    assert sizes_df.agg(F.max("size")).first()[0] < 20_000

    multi_block_counts, single_block_counts = (
        Counter(
            remove_repeated_passages(documents_df, 20, size)
            .select("doc_id", "text")
            .collect()
        )
        for size in (10_000, 1 << 22)
    )
    assert multi_block_counts == single_block_counts
    assert [
        multi_block_counts[row] for row in ((7, PASSAGE), (7, ""), (None, None))
    ] == [1, 599, 600]
    assert sum(shared_passage in text for _, text in multi_block_counts if text) == 1


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_sketch_has_no_false_negatives_and_few_false_positives():
    keys = (
        np.random.default_rng(0).choice(2**32, 50_000, replace=False).astype(np.uint32)
    )
    is_candidate = flag_possible_duplicates(np.concatenate([keys, keys[:1000]]))
    assert is_candidate[:1000].all()
    assert is_candidate[1000:50_000].mean() < 0.02
