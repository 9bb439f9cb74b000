import pytest

from parcelweave.llm.quality_model import SIGNALS, fit_quality_model, measure_signals
from tests.llm.made_up import EDGE_CASE_TEXTS, by_id, random_text, table, split_words

# Synthetic corruptions used to generate low-quality documents.
TEXT_CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(words[:8] * 15),
)


def make_document_text(doc_id: int) -> str:
    text = random_text(doc_id, 60 + doc_id % 90)
    return (
        TEXT_CORRUPTIONS[doc_id % 10](split_words(text))
        if doc_id % 10 < len(TEXT_CORRUPTIONS)
        else text
    )


def test_learns_to_reject_corrupted_text_without_negative_labels(spark):
    corpus_df = measure_signals(
        table(spark, [(n, make_document_text(n)) for n in range(1500)])
    )
    model = fit_quality_model(
        corpus_df.where("doc_id < 600 AND doc_id % 10 >= 3"), corpus_df
    )
    assert model.prior == pytest.approx(0.7, abs=0.03)

    holdout_df = measure_signals(
        table(spark, [(n, make_document_text(n)) for n in range(2000, 2300)])
    )
    for doc_id, row in by_id(model.score(holdout_df)).items():
        assert (row["quality"] >= 0.3) == (doc_id % 10 >= len(TEXT_CORRUPTIONS))


def test_scores_edge_case_rows_using_full_text(spark):
    text_with_corrupt_suffix = f"{random_text(1, 30_000)} {'$$$ ' * 10_000}"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, text_with_corrupt_suffix), (0, None)]
    signals_df = measure_signals(table(spark, rows))
    scored_rows = (
        fit_quality_model(signals_df.where("doc_id = 11"), signals_df)
        .score(signals_df)
        .collect()
    )
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= value <= 1 for row in scored_rows for value in (row.quality, *row.signals)
    )
    signals = {row.doc_id: dict(zip(SIGNALS, row.signals)) for row in scored_rows}
    assert signals[0] == signals[1] == dict.fromkeys(SIGNALS, 0.0) | {"brevity": 1.0}
    assert signals[None]["with_symbols"] == 0.5


def test_empty_training_data_yields_neutral_model(spark):
    empty_df, corpus_df = (
        measure_signals(table(spark, rows)) for rows in ([], [(1, "some text")])
    )
    assert (
        fit_quality_model(empty_df, corpus_df).score(corpus_df).first().quality == 0.5
    )
    assert fit_quality_model(empty_df, empty_df).score(empty_df).collect() == []
