from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from parcelweave.sources import files, store
from parcelweave.sources.keyed import bucket_by_key, prune_buckets
from parcelweave.sources.scratch import materialize, materialize_result, scratch_scope
from parcelweave.sources.store import TableStore
from parcelweave.sources.tables import create_local_df


def table(spark, *rows):
    return create_local_df(spark, rows, "key int, value string")


def to_local_path(uri: str) -> Path:
    return Path("/" + uri.removeprefix("file:").lstrip("/"))


def test_replace_preserves_snapshot_for_existing_readers(spark, output_dir):
    snapshot_df = TableStore(spark, output_dir).replace("t", table(spark, (1, "old")))
    TableStore(spark, output_dir).replace("t", table(spark, (2, "new")))
    assert TableStore(spark, output_dir).read("t").collect() == [(2, "new")]
    assert snapshot_df.collect() == [(1, "old")]


def test_failed_write_preserves_previous_version(spark, output_dir):
    table_store = TableStore(spark, output_dir)
    failing_df = spark.range(0, 80, numPartitions=4).where(
        assert_true(col("id") < 79).isNull()
    )
    table_store.replace("old", spark.range(3), {"from": "before"})
    for name in ("old", "new"):
        with pytest.raises(Exception, match="is not true"):
            table_store.replace(name, failing_df)
    assert (table_store.read("old").count(), table_store.notes("old")) == (
        3,
        {"from": "before"},
    )
    with pytest.raises(FileNotFoundError):
        table_store.read("new")


def test_version_increments_on_every_write(spark, output_dir):
    table_store = TableStore(spark, output_dir)
    for version in range(10):
        assert table_store.version("d") == version
        table_store.save_document("d", {"number": version})
        assert table_store.load_document("d") == {"number": version}


@pytest.mark.parametrize("pending", [2, 200])
def test_upserts_replace_insert_and_delete_by_key(
    spark, output_dir, monkeypatch, pending
):
    monkeypatch.setattr(store, "MAX_PENDING_CHANGES", pending)
    table_store = TableStore(spark, output_dir)

    def upsert(keys, *rows):
        return table_store.upsert(
            "t", create_local_df(spark, zip(keys), "key int"), table(spark, *rows)
        )

    upsert([], (1, "a"), (1, "b"), (2, "c"), (3, "d"))
    upsert([1, 2, 4], (1, "e"), (4, "f"), (4, "f"))
    table_store.append("t", table(spark, (2, "g")))
    assert sorted(upsert([1]).collect()) == [(2, "g"), (3, "d"), (4, "f"), (4, "f")]
    assert len(table_store.folders("t")) == (1 if pending == 2 else 6)
    assert (table_store.compact("t").count(), len(table_store.folders("t"))) == (4, 1)


def test_appends_trigger_auto_compaction(spark, output_dir, monkeypatch):
    monkeypatch.setattr(store, "MAX_PENDING_CHANGES", 3)
    table_store = TableStore(spark, output_dir)
    for key in range(8):
        stored_df = table_store.append("t", table(spark, (key, "")))
    assert sorted(row.key for row in stored_df.collect()) == list(range(8))
    assert len(table_store.folders("t")) == 4


def test_bucket_pruning_limits_rows_scanned(spark, output_dir, no_broadcast):
    stored_df = TableStore(spark, output_dir).replace(
        "t", bucket_by_key(spark.range(2_000_000), "id")
    )
    pruned_df = prune_buckets(stored_df, spark.range(2))
    assert {0, 1} <= {row.id for row in pruned_df.collect()}
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert 0 < scan.metrics().apply("numOutputRows").value() < 400_000


def test_csv_tables_omit_header_and_preserve_spaces_and_quotes(spark, output_dir):
    table_store = TableStore(spark, output_dir)
    rows = [(1, ' 1:2:"A", \\ ')]
    assert (
        table_store.replace("t", table(spark, *rows), file_format="csv").collect()
        == rows
    )
    csv_text = "".join(
        path.read_text()
        for path in to_local_path(*table_store.folders("t")).glob("*.csv")
    )
    assert csv_text == '1," 1:2:""A"", \\ "\n'


def test_existing_files_are_never_overwritten(spark, tmp_path):
    files.write_text(spark, tmp_path / "note", "first")
    with pytest.raises(FileExistsError):
        files.write_text(spark, tmp_path / "note", "second")
    assert files.read_text(spark, tmp_path / "note") == "first"


def test_files_are_assembled_from_fragments_in_any_order(spark, tmp_path, any_storage):
    fragments_df = spark.range(0, 100, numPartitions=5).selectExpr(
        f"'file:{tmp_path}/new/' || (id % 2) AS path",
        "2 * (49 - id DIV 2) AS offset",
        "binary(lpad(id, 2, '0')) AS content",
    )
    files.assemble_files(fragments_df, f"file:{tmp_path}")
    assert (tmp_path / "new/1").read_text() == "".join(
        f"{n:02d}" for n in range(99, 0, -2)
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope(spark):
        scoped_path = to_local_path(materialize(spark.range(2)).inputFiles()[0])
        assert scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_path.exists()
    assert outer_df.count() == 2


def test_materialize_result_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    def run():
        intermediate_dfs.append(materialize(spark.range(2)))
        return intermediate_dfs[0]

    result_df = materialize_result(spark, run)
    assert not to_local_path(intermediate_dfs[0].inputFiles()[0]).exists()
    assert result_df.count() == 2
