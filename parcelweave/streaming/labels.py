"""Incrementally update the latest labels as reviewers label new pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, size

from parcelweave.operators.labels import PAIR_KEYS, resolve_latest_labels
from parcelweave.sources.scratch import materialize
from parcelweave.sources.store import CommitMetadata, TableStore
from parcelweave.sources.tables import stream_table
from parcelweave.streaming.runner import write_stream_idempotently


def stream_label_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest label per pair in ``current_labels``, upserting only changed pairs."""
    store = TableStore(spark, output_dir)
    table_name = "current_labels"

    def write_batch(updates_df: DataFrame, metadata: CommitMetadata) -> None:
        updates_df = materialize(updates_df)
        store.upsert(table_name, updates_df.select(*PAIR_KEYS), updates_df, metadata)

    pair_labels = stream_table(spark, data_dir, "pair_labels")
    latest_labels = resolve_latest_labels(
        pair_labels, rounds_seen=size(collect_set("label_round"))
    )
    write_stream_idempotently(
        store, table_name, latest_labels, write_batch, every, output_mode="update"
    )
    return store.read(table_name)
