import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from parcelweave.llm import packing
from parcelweave.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    pack_documents,
    tokenize_documents,
)
from parcelweave.llm.packing_plan import (
    exact_combinations,
    fit_layouts,
    plan_slots,
    solve_repeats,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text, table
from tests.support import assert_same_rows, collect_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    "one<|endoftext|> two, three.",
    *(random_text(n, n % 90) for n in range(400)),
]


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def joined(chunks: list[dict], key_col: str, offset_col: str) -> dict[int, list[int]]:
    """Concatenate token IDs per document or sequence, asserting that the chunks are contiguous."""
    token_ids = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert chunk[offset_col] == len(token_ids[chunk[key_col]])
        assert len(chunk["ids"]) == 4 * chunk["length"] > 0
        token_ids[chunk[key_col]] += np.frombuffer(chunk["ids"], "<u4").tolist()
    return token_ids


def test_packs_every_token_once_into_nearly_full_sequences(spark):
    rows = [*enumerate(TEXTS), (None, "no id")]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenized_df = tokenize_documents(table(spark, rows))
    packed_df = pack_documents(tokenized_df, window=128)
    chunks = collect_rows(packed_df)
    documents = joined(chunks, "doc_id", "start")
    assert documents == {
        doc_id: [*tokenizer.encode(text or "").ids, 0] for doc_id, text in rows
    }
    assert all(
        chunk["doc_tokens"] == len(documents[chunk["doc_id"]]) for chunk in chunks
    )

    sequences = joined(chunks, "sequence_id", "offset")
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        0.95 * 128 <= len(sequences[n]) <= 128 for n in range(len(sequences) - 1)
    )
    for row in assemble_sequences(packed_df, window=128, pad_id=7).collect():
        padding = [7] * (0 if row.n_tokens.bit_count() == 1 else 128 - row.n_tokens)
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == sequences[row.sequence_id] + padding
        )
    assert_same_rows(pack_documents(tokenized_df.repartition(5), window=128), chunks)


def test_duplicate_rows_without_exact_fit_are_split_instead_of_padded(spark):
    tokenized_df = tokenize_documents(table(spark, [(1, " word" * 9)] * 80))
    sequences = joined(
        collect_rows(pack_documents(tokenized_df, window=16)), "sequence_id", "offset"
    )
    assert [len(token_ids) for token_ids in sequences.values()] == [16] * 50


def test_null_ids_and_duplicate_rows_do_not_skew_stripes(spark, monkeypatch):
    max_stripe_sizes = []
    assign_stripes = packing._striped

    def assign_stripes_spy(chunks_df, stripes):
        striped_df = assign_stripes(chunks_df, stripes)
        sizes_df = striped_df.groupBy("length", "heap", "stripe").count()
        max_stripe_sizes.append(max(row["count"] for row in sizes_df.collect()))
        return striped_df

    monkeypatch.setattr(packing, "_striped", assign_stripes_spy)
    monkeypatch.setattr(packing, "_STRIPE_PIECES", 20)
    rows = [*[(1, " word")] * 400, *((None, f" {n}") for n in range(200))]
    tokenized_df = tokenize_documents(table(spark, rows))
    chunks = collect_rows(pack_documents(tokenized_df, window=16))
    assert [
        len(token_ids) for token_ids in joined(chunks, "sequence_id", "offset").values()
    ] == [16] * 75
    assert_same_rows(pack_documents(tokenized_df.repartition(5), window=16), chunks)
    assert max(max_stripe_sizes) <= 40


def test_custom_tokenizer_encodes_unsplit_text(spark):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for row in tokenize_documents(
        table(spark, enumerate(EDGE_CASE_TEXTS[:9])), path, 5
    ).collect():
        expected_ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == [*expected_ids, 5]


def test_empty_table(spark):
    assert (
        assemble_sequences(
            pack_documents(tokenize_documents(table(spark, [])))
        ).collect()
        == []
    )


def random_histogram(seed: int, window: int, count_limit: int) -> np.ndarray:
    return np.append(0, np.random.default_rng(seed).integers(0, count_limit, window))


@pytest.mark.parametrize(
    "window, most", [(1, 5), (2, 2), (7, 2), (16, 40), (64, 3), (64, 300)]
)
def test_slots_never_overlap(window, most):
    histogram = random_histogram(window, window, most)
    slots = plan_slots(histogram, max_padding=0.1)
    occupied_positions = [
        slot.position
        + i // slot.abreast * window
        + i % slot.abreast * slot.length
        + token_offset
        for slot in slots
        for i in range(slot.count)
        for token_offset in range(slot.length)
    ]
    assert (
        len(set(occupied_positions))
        == len(occupied_positions)
        == histogram @ np.arange(window + 1)
    )


@pytest.mark.parametrize("most", [1000, 10**10])
def test_solution_satisfies_nnls_optimality_conditions(most):
    histogram = random_histogram(0, 96, most)
    combinations = exact_combinations(histogram)
    matrix = np.array(
        [np.bincount(lengths, minlength=97)[1:] for lengths in combinations.T]
    ).T
    repeats = solve_repeats(combinations, histogram)
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (combinations.sum(axis=0) == 96).all()
    assert repeats.min() >= 0 and np.count_nonzero(repeats) <= 96
    assert neg_gradient.max() < 0.5 and np.abs(neg_gradient[repeats > 0]).max() < 0.01


def test_least_squares_packs_nearly_all_chunks_when_exact_fit_exists():
    combinations = exact_combinations(np.ones(65, np.int64))
    repeats = np.random.default_rng(0).integers(0, 500, combinations.shape[1])
    histogram = np.bincount(combinations.ravel(), np.tile(repeats, 3)).astype(np.int64)
    histogram[0] = 0
    _, residual = fit_layouts(histogram)
    assert residual.min() >= 0 and residual.sum() < 0.001 * histogram.sum()
