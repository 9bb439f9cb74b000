from itertools import combinations

import numpy as np
import pytest

from parcelweave.llm import near_duplicates
from parcelweave.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from parcelweave.llm.set_sketch import SetSketch
from parcelweave.llm.shingles import SimilarityConfig
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    by_id,
    replace_random_words,
    random_text,
    table,
    split_words,
)

CHAIN_WORDS = split_words(random_text(5, 400))
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    replace_random_words(EDGE_CASE_TEXTS[-1], 0, 50),
    # A cluster near the Jaccard threshold, a transitive chain, and pairs at and just below 80%.
    *(
        replace_random_words(
            replace_random_words(random_text(2, 120), n % 9, n % 9), 100 + n, n % 5
        )
        for n in range(150)
    ),
    *(" ".join(CHAIN_WORDS[start : start + 100]) for start in range(0, 300, 8)),
    *(" ".join(f"t{n}" for n in range(size)) for size in (81, 101)),
    *(" ".join(f"u{n}" for n in range(size)) for size in (80, 101)),
    *(random_text(200 + n, 60) for n in range(20)),
]


def brute_force(rows: list[tuple], width: int) -> dict[int, dict]:
    shingles = {}
    for doc_id, text in rows:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": min(group),
            "kept": doc_id == min(group),
        }
        for doc_id, group in groups.items()
    }


@pytest.mark.parametrize("width, block_shingles", [(2, 25_000), (5, 500_000)])
def test_groups_match_brute_force(spark, width, block_shingles):
    rows = [(n * 37 % 251 - 50, text) for n, text in enumerate(TEXTS)]
    actual = near_duplicate_groups(
        table(spark, rows), SimilarityConfig(width), block_shingles
    )
    assert by_id(actual) == brute_force(rows, width)


@pytest.fixture
def shipped(monkeypatch) -> list[int]:
    """Record how many texts each pass sends to the comparison tasks."""
    counts = []
    original_connect = near_duplicates._connect_in_tiles

    def count_and_connect(tiled_df, similarity):
        counts.append(tiled_df.count())
        return original_connect(tiled_df, similarity)

    monkeypatch.setattr(near_duplicates, "_connect_in_tiles", count_and_connect)
    return counts


def test_heavily_duplicated_row_is_compared_once(spark, shipped):
    text = random_text(2, 200)
    rows = [*[(4, text)] * 500, (3, replace_random_words(text, 0, 1))]
    actual = near_duplicate_groups(table(spark, rows)).collect()
    assert [row.component_id for row in actual] == [3] * len(rows)
    assert shipped == [2]


@pytest.mark.parametrize("are_copies, rows_each", [(True, 5), (False, 8)])
def test_near_duplicates_and_templated_pages_need_no_second_pass(
    spark, shipped, are_copies, rows_each
):
    base_text = random_text(2, 200)
    rows = [
        (
            n,
            (
                replace_random_words(base_text, n, 1)
                if are_copies
                else f"{base_text} {random_text(10 + n, 60)}"
            ),
        )
        for n in range(2000)
    ]
    actual = near_duplicate_groups(table(spark, rows), block_shingles=100_000)
    assert {row.component_id for row in actual.collect()} == set(
        range(1 if are_copies else 2000)
    )
    first_pass, second_pass = shipped
    assert first_pass < rows_each * len(rows) and second_pass == 0


def test_removes_duplicate_rows_and_keeps_null_ids(spark):
    text = random_text(2, 50)
    rows = [(3, text), (3, text), (4, text), (None, text), (5, None), (6, None)]
    documents = table(spark, rows)
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        3,
        5,
        6,
        None,
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []


def random_elements(count: int) -> np.ndarray:
    return np.random.default_rng(count).integers(0, 2**64, count, np.uint64)


def test_merged_sketches_equal_the_sketch_of_the_union():
    sketch = SetSketch(64)
    elements = random_elements(600_000)
    (expected,) = sketch.of(elements, np.array([len(elements)]))
    empty, single, rest = sketch.of(elements[::-1], np.array([0, 1, len(elements) - 1]))
    assert not empty.any()
    assert single.all()
    assert (sketch.merge(single, rest) == expected).all()


@pytest.mark.parametrize(
    "own, shared, other", [(50, 400, 50), (0, 4, 1), (90, 60, 0), (9, 0, 90)]
)
def test_joint_estimate_is_accurate_and_never_rejects_true_jaccard(own, shared, other):
    sketch = SetSketch(240)
    trials = 200
    union = own + shared + other
    elements = random_elements(trials * union).reshape(trials, union)
    sides = elements[:, : own + shared], elements[:, own:]
    sizes = [np.full(trials, side.shape[1]) for side in sides]
    registers = (sketch.of(side.ravel(), size) for side, size in zip(sides, sizes))
    comparison = sketch.compare(*registers, *sizes)
    assert comparison.estimate().mean() == pytest.approx(shared / union, abs=0.01)
    assert comparison.allows(shared / union).all()
    assert not comparison.allows(shared / union + 0.19).any() or shared / union < 0.5
    assert comparison.allows(0.8).all() == (shared / union >= 0.8)
