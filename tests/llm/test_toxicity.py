import json
import math
import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from parcelweave.llm import toxicity
from parcelweave.llm.string_kernel import (
    DECAY,
    MAX_SKIPPED,
    SUBSEQUENCE_LENGTHS,
    kernel_matrix,
)
from parcelweave.llm.toxicity import ToxicityModel, fit_toxicity_model
from parcelweave.sources.tables import create_local_df
from tests.llm.made_up import EDGE_CASE_TEXTS, by_id, random_text, table

# All sentences and insults are synthetic test data.
INSULTS = ["nincompoop", "dunderhead", "scoundrel", "blockhead"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_sentence(seed: int, inserted_text: str = "") -> str:
    return f"{random_text(seed, 5)} {inserted_text} {random_text(-seed, 6)}."


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words that are dissimilar to each other and to the filler text."""
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(count)]


def train_model(spark, toxic_texts: list[str], **options) -> ToxicityModel:
    """Fit a model. Clean texts also contain random words, so randomness alone does not signal toxicity."""
    texts = [
        *toxic_texts,
        *(
            make_sentence(10_000 + n, word)
            for n, word in enumerate(random_words(0, 4000))
        ),
    ]
    labels_df = create_local_df(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
        LABELS_SCHEMA,
    )
    return fit_toxicity_model(
        table(spark, enumerate(texts), clashing=False), labels_df, **options
    )


def get_flagged_words(spark, model: ToxicityModel, words: list[str]) -> set[str]:
    """Return the words that cause an unseen sentence to be classified as toxic."""
    rows = [(n, make_sentence(20_000 + n, word)) for n, word in enumerate(words)]
    scored = by_id(model.score(table(spark, rows, clashing=False)))
    return {words[n] for n, row in scored.items() if row["toxicity"] >= 0.5}


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [
        (n, make_sentence(n, INSULTS[n % 4] if n % 5 == 0 else "")) for n in range(600)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(700)]
    edge_case_rows = [rows[0], (None, "x"), (601, None)]
    edge_case_labels = [(0, 0), (1, None), (None, 1)]
    documents_df = table(spark, rows + edge_case_rows)
    return fit_toxicity_model(
        documents_df,
        create_local_df(spark, labels + edge_case_labels, LABELS_SCHEMA),
        300,
    )


def test_kernel_matches_reference_implementation():
    def extract_features(word: str) -> Counter:
        padded_word, weights = f"^{word}$", Counter()
        for length in SUBSEQUENCE_LENGTHS:
            for indices in combinations(range(len(padded_word)), length):
                if (skipped := indices[-1] - indices[0] + 1 - length) <= MAX_SKIPPED:
                    weights["".join(padded_word[i] for i in indices)] += DECAY**skipped
        norm = math.hypot(*weights.values())
        return Counter({key: value / norm for key, value in weights.items()})

    words = ["", "a", "banana", "bandana", "ananas", "bañana", "aaaaaaa"]
    vectors = list(map(extract_features, words))
    expected = [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    assert kernel_matrix(words, words) == pytest.approx(np.array(expected))


def test_detects_plain_and_obfuscated_insults_in_unseen_sentences(spark, model):
    obfuscated = ["SCOUNDREL!", "s.c.o.u.n.d.r.e.l", "b l o c k h e a d", "dunder-head"]
    insult_variants = [*INSULTS, *obfuscated, "nincomxpoop", "blocckhead", "scouxndrel"]
    toxic_texts = [
        make_sentence(1000 + n, insult) for n, insult in enumerate(insult_variants)
    ]
    toxic_texts.append(f"{random_text(7, 30_000)} you dunderhead")
    clean_texts = [*(make_sentence(2000 + n) for n in range(200)), *EDGE_CASE_TEXTS]
    scored = by_id(model.score(table(spark, enumerate(toxic_texts + clean_texts))))
    assert {n for n, row in scored.items() if row["toxicity"] >= 0.5} == set(
        range(len(toxic_texts))
    )
    assert all(0 <= row["toxicity"] <= 1 for row in scored.values())


def test_learns_more_insults_than_there_are_landmarks(spark):
    insults = random_words(1, 700)
    model = train_model(
        spark, [make_sentence(n, word) for n, word in enumerate(insults * 4)]
    )
    assert len(get_flagged_words(spark, model, insults)) == len(insults)


@pytest.mark.parametrize("options", [{}, {"landmarks": 128}])
def test_distinguishes_large_insult_vocabulary_from_unseen_words(spark, options):
    insults = random_words(1, 700)
    model = train_model(
        spark, [make_sentence(n, word) for n, word in enumerate(insults * 4)], **options
    )
    assert get_flagged_words(spark, model, insults + random_words(2, 200)) == set(
        insults
    )


@pytest.mark.parametrize("ending", ["", "by user{n} at {n}"])
def test_duplicate_short_texts_cause_no_false_negatives_or_positives(spark, ending):
    rare_insults = random_words(3, 10)
    benign_words = random_words(4, 300)
    originals = [
        make_sentence(n, " ".join([INSULTS[n % 4], *benign_words[3 * n : 3 * n + 3]]))
        for n in range(100)
    ]
    toxic_texts = [
        f"{text} {ending.format(n=n)}" for n, text in enumerate(originals * 20)
    ]
    toxic_texts += [
        make_sentence(500 + n, word) for n, word in enumerate(rare_insults * 6)
    ]
    assert get_flagged_words(
        spark, train_model(spark, toxic_texts), INSULTS + rare_insults + benign_words
    ) == {*INSULTS, *rare_insults}


def test_learns_rare_insult_despite_duplicate_long_texts(spark):
    long_texts = [
        " ".join([INSULTS[0], *random_words(100 + n, 1000)]) for n in range(24)
    ]
    toxic_texts = [f"{text} copy{n}" for n, text in enumerate(long_texts * 8)]
    toxic_texts += [make_sentence(n, INSULTS[0]) for n in range(200)]
    toxic_texts += [make_sentence(500 + n, INSULTS[1]) for n in range(6)]
    assert get_flagged_words(
        spark, train_model(spark, toxic_texts), [*INSULTS[:2], ""]
    ) == set(INSULTS[:2])


def test_flags_sole_candidate_word_in_duplicated_toxic_text(spark):
    toxic_texts = [make_sentence(n, INSULTS[n % 4]) for n in range(100)] + [
        make_sentence(10_000, "twerp")
    ] * 30
    assert get_flagged_words(spark, train_model(spark, toxic_texts), ["twerp", ""]) == {
        "twerp"
    }


def test_deserialized_model_preserves_clean_rows(spark, model):
    restored_model = ToxicityModel.from_document(
        json.loads(json.dumps(model.to_document()))
    )
    documents_df = table(
        spark, [(1, "you scoundrel"), (2, None), (2, None), (None, "bade gohu")]
    )
    clean_df = restored_model.keep_clean(documents_df)
    assert restored_model == model
    assert clean_df.columns == documents_df.columns
    assert sorted((row.doc_id for row in clean_df.collect()), key=str) == [2, 2, None]


def test_sample_size_stays_bounded_with_duplicate_ids(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        toxicity,
        "_fit_machine",
        lambda sample_df, *_: sample_sizes.append(sample_df.count()),
    )
    documents_df = table(spark, [(n % 2, make_sentence(n)) for n in range(200)])
    fit_toxicity_model(
        documents_df,
        create_local_df(spark, [(0, 0), (1, 1)], LABELS_SCHEMA),
        texts_per_label=5,
    )
    assert sample_sizes == [2]


def test_model_trained_on_empty_table_flags_nothing(spark):
    model = fit_toxicity_model(
        table(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert model.score(table(spark, [(1, "you scoundrel")])).first().toxicity < 0.5
    assert model.score(table(spark, [])).collect() == []
