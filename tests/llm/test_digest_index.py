from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from parcelweave.llm.digest_index import DigestIndex, text_digest
from tests.llm.made_up import EDGE_CASE_TEXTS, table
from tests.support import assert_same_rows


def expected_row(
    doc_id: int | None, text: str | None, keep_id: int | None, group_size: int
) -> dict:
    return {
        "doc_id": doc_id,
        "keep_id": keep_id,
        "group_size": group_size,
        "kept": doc_id == keep_id,
        "text_sha256": sha256((text or "").encode().lower()).hexdigest(),
    }


def test_deduplicate_keeps_largest_id_for_edge_cases(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "É", "é", EDGE_CASE_TEXTS[-1] + "!"]),
        (4, "word"),
        (None, "Word"),
    ]
    expected = [expected_row(None, "without an id", None, 1)]
    for doc_id, text in rows:
        matching_ids = [
            other_id
            for other_id, other_text in rows
            if expected_row(0, other_text, 0, 0) == expected_row(0, text, 0, 0)
        ]
        expected.append(
            expected_row(
                doc_id, text, max(set(matching_ids) - {None}), len(matching_ids)
            )
        )
    documents = table(spark, [*rows, (None, "without an id")])
    assert_same_rows(DigestIndex(spark).deduplicate(documents), expected)


def test_index_persists_after_drop_table_and_replays_are_idempotent(spark, output_dir):
    index = DigestIndex(spark, output_dir, buckets=4)
    index.deduplicate(table(spark, [(1, "old"), (2, "OLD")]))
    spark.sql(f"DROP TABLE {index.table}")

    index = DigestIndex(spark, output_dir)
    expected = [
        expected_row(9, "old", 2, 1),
        expected_row(3, "new", 4, 2),
        expected_row(4, "new", 4, 2),
    ]
    for _ in range(2):
        batch_df = table(spark, [(9, "Old"), (3, "new"), (4, "new")])
        assert_same_rows(index.deduplicate(batch_df), expected)
    assert sorted(row.keep_id for row in index.entries().collect()) == [2, 4]

    digests = spark.range(3).select(
        text_digest(col("id").cast("string")).alias("digest")
    )
    plan = index.unseen(digests)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    with pytest.raises(ValueError, match="4 buckets"):
        DigestIndex(spark, output_dir, buckets=8)


@pytest.mark.parametrize("buckets", [None, 4])
def test_compaction_writes_one_file_per_bucket_and_preserves_results(
    spark, output_dir, buckets
):
    index = DigestIndex(spark, buckets=2)
    for start in (0, 40):
        index.deduplicate(
            table(spark, [(n, f"text {n}") for n in range(start, start + 40)])
        )
    assert len(index.entries().inputFiles()) == 4

    for _ in range(2):
        compacted = index.compact_into(output_dir, buckets)
        assert sorted(compacted.entries().collect()) == sorted(
            index.entries().collect()
        )
        assert len(compacted.entries().inputFiles()) == (buckets or 2)
    batch_df = table(spark, [(99, "TEXT 5")])
    assert_same_rows(
        compacted.deduplicate(batch_df), [expected_row(99, "text 5", 5, 1)]
    )


def test_empty_table(spark):
    assert DigestIndex(spark).deduplicate(table(spark, [])).collect() == []
