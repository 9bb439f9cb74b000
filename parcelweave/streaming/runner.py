"""Write a stream to a table store without losing or duplicating rows on restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from parcelweave.sources.scratch import scratch_scope
from parcelweave.sources.store import CommitMetadata, TableStore

# Writes one micro-batch. Its last write must be to the target table, with the given metadata.
BatchWriter = Callable[[DataFrame, CommitMetadata], object]


def write_stream_idempotently(
    store: TableStore,
    table_name: str,
    stream_df: DataFrame,
    write_batch: BatchWriter,
    trigger_interval: str | None = None,
    output_mode: str = "append",
    notes: CommitMetadata | None = None,
) -> None:
    """Pass each micro-batch to ``write_batch``, skipping those already committed to the table.

    Spark replays the last batch if it was stopped between the write and the checkpoint commit.
    Replays are detected using the batch id in the table's commit metadata.
    """
    notes = dict(notes or {})

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes(table_name).get("batch_id", -1):
            # Spark only commits streaming state for a batch that has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            write_batch(batch_df, notes | {"batch_id": batch_id})

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/{table_name}/_progress")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.exists(table_name):
        write_batch(store.spark.createDataFrame([], stream_df.schema), notes)
