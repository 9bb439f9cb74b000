"""Streaming ingestion of tax deliveries and assessment records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length

from parcelweave.functions.text import normalize_parcel_number
from parcelweave.operators.edits import latest_per_key, filter_newer_rows
from parcelweave.operators.matching import apply_links
from parcelweave.operators.model import LinkModel
from parcelweave.operators.parcels import (
    PROPERTY_TAX_COLUMNS,
    select_addressed_buildings,
    flatten_properties,
    property_rows,
    with_address_details,
)
from parcelweave.plans.inputs import Inputs
from parcelweave.plans.linking import build_link_metadata, resolve_model_for_links
from parcelweave.session import run_concurrently
from parcelweave.sources.archives import VERSION_ORDER, SUPERSEDED
from parcelweave.sources.deliveries import filter_by_dataset, read_tax_delivery
from parcelweave.sources.keyed import bucket_by_key, prune_buckets
from parcelweave.sources.scratch import materialize
from parcelweave.sources.store import CommitMetadata, TableStore
from parcelweave.sources.tables import stream_table
from parcelweave.streaming.runner import write_stream_idempotently


def stream_tax_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming archives into ``taxes``, keeping only the latest version of each file.

    ``tax_editions`` tracks the current archive for each file. A late-arriving older version is
    only recorded as superseded. An unusable newer version leaves its file with no rows.
    """
    store = TableStore(spark, output_dir)
    versions_table = "tax_editions"

    def write_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        size = octet_length("zip_bytes").cast("long").alias("size_bytes")
        incoming = materialize(
            batch_df.select("dataset", "file_name", *VERSION_ORDER, size)
        )
        latest = latest_per_key(incoming, "file_name", VERSION_ORDER)
        existing = (
            store.read(versions_table)
            if store.exists(versions_table)
            else latest.limit(0)
        )
        newer = materialize(
            filter_newer_rows(latest, existing, "file_name", VERSION_ORDER)
        )
        # Include the new ids in the upsert keys so that replaying a partial batch is idempotent.
        untracked = incoming.join(existing, "archive_id", "left_anti")
        replaced = untracked.unionByName(existing.join(newer, "file_name", "left_semi"))
        replaced = materialize(replaced.distinct())
        status_columns = {name: lit(value) for name, value in SUPERSEDED.items()}
        superseded = replaced.join(newer, "archive_id", "left_anti").withColumns(
            status_columns
        )
        current = batch_df.join(newer, "archive_id", "left_semi")
        parsed, unusable = read_tax_delivery(
            current.withColumn("superseded", lit(False))
        )
        parsed = parsed.materialized()
        updates = {
            "taxes": parsed.good.drop("record_no"),
            "taxes_rejected_records": parsed.rejected,
            "taxes_unusable_archives": unusable.unionByName(
                superseded.drop("fetched_at")
            ),
        }
        upsert_keys = replaced.select("archive_id")
        upserts = (
            partial(store.upsert, name, upsert_keys, df) for name, df in updates.items()
        )
        run_concurrently(spark, *upserts)
        store.upsert(versions_table, newer.select("file_name"), newer, metadata)

    archives = filter_by_dataset(
        stream_table(spark, data_dir, "source_archives"), "taxes"
    )
    write_stream_idempotently(store, versions_table, archives, write_batch, every)
    return store.read("taxes")


def stream_property_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LinkModel | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append to ``streamed_properties`` as tax records arrive.

    Links are computed on the first run and bucketed by pin, so each batch reads only the buildings
    for its own parcels. A later run with a different model is rejected.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, output_dir)
    static_table = "addressed_buildings"
    model = resolve_model_for_links(store, static_table, model)
    if not store.exists(static_table):
        linked = apply_links(
            inputs.buildings,
            with_address_details(inputs.links(model), inputs.addresses),
        )
        store.replace(
            static_table,
            bucket_by_key(select_addressed_buildings(linked), "pin"),
            build_link_metadata(model),
        )
    buildings = store.read(static_table)

    def write_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        pruned = prune_buckets(
            buildings, batch_df.select(normalize_parcel_number().alias("pin"))
        )
        store.append("streamed_properties", property_rows(pruned, batch_df), metadata)

    taxes = stream_table(spark, data_dir, "taxes").select(
        *PROPERTY_TAX_COLUMNS.values()
    )
    write_stream_idempotently(store, "streamed_properties", taxes, write_batch, every)
    return flatten_properties(store.read("streamed_properties"))
