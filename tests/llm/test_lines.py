import random
from collections import Counter

import pytest

from parcelweave.llm.lines import remove_repeated_lines
from tests.llm.made_up import EDGE_CASE_TEXTS, by_id, table, split_words

LINES = ["a b", "a", "b", "c", "A", " a", "a\r", "", " ", "é"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("\n".join(random.Random(n).choices(LINES, k=n % 15)) for n in range(80)),
    EDGE_CASE_TEXTS[-1],
    "ab\nc\nd",
    "a\nbc\nd",
]


def expected_removed_lines(rows: list[tuple], window: int) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id, text in sorted(rows):
        lines, removed[doc_id] = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        for indices in zip(*(nonblank_indices[offset:] for offset in range(window))):
            if (window_lines := tuple(lines[i] for i in indices)) in seen:
                removed[doc_id].update(range(indices[0], indices[-1] + 1))
            seen.add(window_lines)
    return removed


@pytest.mark.parametrize("window", [1, 3])
def test_removed_lines_match_brute_force(spark, no_broadcast, window):
    rows = [(n * 37 % 101 - 50, text) for n, text in enumerate(TEXTS)]
    actual = by_id(remove_repeated_lines(table(spark, rows), window))
    expected = expected_removed_lines(rows, window)
    assert actual.keys() == expected.keys()
    for doc_id, text in rows:
        row, lines, removed = (
            actual[doc_id],
            text.split("\n") if text else [],
            expected[doc_id],
        )
        expected_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        span_indices = [
            i
            for span in row["removed_spans"]
            for i in range(span["start"], span["end"])
        ]
        assert row["text"] == (text and expected_text)
        assert (row["n_lines"], row["n_removed_lines"]) == (len(lines), len(removed))
        assert span_indices == sorted(removed)
        assert row["lines"] == row["firsts"] == row["a.b"] == "extra"


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(None, "x\ny\nz\nown"), (7, "x\ny\nz"), (7, "x\ny\nz")]
    actual = (
        remove_repeated_lines(table(spark, rows)).select("doc_id", "text").collect()
    )
    assert sorted(map(tuple, actual), key=str) == [rows[1], rows[2], (None, "own")]


@pytest.fixture
def small_partitions(spark):
    """Lower the AQE thresholds so skewed partitions of a few kilobytes are split."""
    config_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    for key in config_keys:
        spark.conf.set(f"spark.sql.adaptive.{key}", "1k")
    yield
    for key in config_keys:
        spark.conf.unset(f"spark.sql.adaptive.{key}")


def test_heavily_duplicated_row_triggers_skew_join(
    spark, no_broadcast, small_partitions
):
    rows = [*[(None, "x\ny\nz\nown")] * 20_000, *((n, "x\ny\nz") for n in range(40))]
    deduped_df = remove_repeated_lines(table(spark, rows, clashing=False))
    assert Counter(row.text for row in deduped_df.collect()) == {
        "own": 20_000,
        "x\ny\nz": 1,
        "": 39,
    }
    assert "skew=true" in deduped_df._jdf.queryExecution().executedPlan().toString()


def test_downstream_filter_does_not_recompute_split(spark):
    def count_splits(df) -> int:
        return df._jdf.queryExecution().optimizedPlan().toString().count("split(")

    deduped_df = remove_repeated_lines(table(spark, [(1, "text")]))
    assert (
        count_splits(deduped_df.where("text != '' AND n_removed_lines > 0"))
        == count_splits(deduped_df)
        == 1
    )


def test_empty_table(spark):
    assert remove_repeated_lines(table(spark, [])).collect() == []
