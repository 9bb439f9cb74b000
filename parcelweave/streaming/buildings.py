"""Link streams of building footprints and their edits to a static address list.

Each table is pinned to the model that first linked it; runs with a different model are rejected.
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, to_date

from parcelweave.operators.blocking import CANONICAL, MESSY, block_map
from parcelweave.operators.edits import (
    EDIT_ORDER,
    UPSERT,
    filter_newer_rows,
    active_buildings,
    with_edit_metadata,
    latest_edits,
)
from parcelweave.operators.layers import prepare_building_layer
from parcelweave.operators.matching import apply_links, link
from parcelweave.operators.model import LinkModel
from parcelweave.plans.inputs import Inputs, comparable
from parcelweave.plans.linking import build_link_metadata, resolve_model_for_links
from parcelweave.session import run_concurrently
from parcelweave.sources.keyed import bucket_by_key, prune_buckets
from parcelweave.sources.scratch import materialize
from parcelweave.sources.store import CommitMetadata, TableStore
from parcelweave.sources.tables import stream_table
from parcelweave.streaming.runner import write_stream_idempotently

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
_DAILY_COUNTS = ("edits", "upserts", "linked_upserts", "late_edits")


def _build_linker(
    inputs: Inputs, store: TableStore, model: LinkModel
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that prepares and links raw buildings, reading only the required addresses.

    Addresses come from ``address_blocks``, which is rebuilt only if its inputs or the model change.
    """
    vocabulary = inputs.vocabulary
    table = "address_blocks"
    lineage = inputs.signatures("addresses", "address_terms") | build_link_metadata(
        model
    )

    @cache
    def get_address_blocks() -> DataFrame:
        if store.notes(table) == lineage:
            return store.read(table)
        addresses_df = vocabulary.standardize(inputs.link_records(CANONICAL))
        blocks_df = block_map(addresses_df.select("gid", *model.columns), model.rules)
        return store.replace(table, bucket_by_key(blocks_df, "block_key"), lineage)

    def link_buildings(buildings_df: DataFrame) -> DataFrame:
        prepared_df = prepare_building_layer(buildings_df)
        standardize = partial(comparable, prepared_df, MESSY, vocabulary, model)
        messy_df, blocks_df = run_concurrently(
            store.spark, standardize, get_address_blocks
        )
        pruned_df = prune_buckets(
            blocks_df, block_map(messy_df, model.rules).select("block_key")
        )
        return apply_links(prepared_df, link(messy_df, pruned_df, model))

    return link_buildings


def stream_link_buildings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LinkModel | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each new footprint to ``building_links`` with its address, or nulls if unmatched."""
    store = TableStore(spark, output_dir)
    table = "building_links"
    model = resolve_model_for_links(store, table, model)
    link_buildings = _build_linker(Inputs(spark, data_dir), store, model)

    def write_batch(batch_df: DataFrame, notes: CommitMetadata) -> None:
        store.append(
            table,
            link_buildings(batch_df).select("gid", "address_gid", "match_confidence"),
            notes,
        )

    buildings_df = stream_table(spark, data_dir, "buildings").drop("geom")
    write_stream_idempotently(
        store, table, buildings_df, write_batch, every, notes=build_link_metadata(model)
    )
    return store.read(table)


def stream_building_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LinkModel | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert edits into ``linked_buildings``, handling late, duplicate and out-of-order events."""
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, output_dir)
    table = "linked_buildings"
    model = resolve_model_for_links(store, table, model)
    link_buildings = _build_linker(inputs, store, model)
    if not store.exists(table):
        store.replace(
            table,
            link_buildings(with_edit_metadata(inputs.table("buildings"))),
            build_link_metadata(model),
        )

    def write_batch(batch_df: DataFrame, notes: CommitMetadata) -> None:
        changes_df = materialize(
            filter_newer_rows(
                latest_edits(batch_df), store.read(table), "gid", EDIT_ORDER
            )
        )
        store.upsert(table, changes_df.select("gid"), link_buildings(changes_df), notes)

    edits_df = stream_table(spark, data_dir, "building_edits")
    write_stream_idempotently(
        store, table, edits_df, write_batch, every, notes=build_link_metadata(model)
    )
    buildings_df = active_buildings(store.read(table))
    return buildings_df.select(
        "gid", "edit_id", "address", "address_gid", "match_confidence"
    )


def stream_daily_link_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LinkModel | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count edits, upserts, linked upserts and late edits by edit date.

    Edits can be redelivered after any delay, so they are deduplicated by ID without a watermark.
    """
    store = TableStore(spark, output_dir)
    table = "daily_link_rate"
    model = resolve_model_for_links(store, table, model)
    link_buildings = _build_linker(Inputs(spark, data_dir), store, model)

    def write_batch(batch_df: DataFrame, notes: CommitMetadata) -> None:
        is_upsert = col("edit_kind") == UPSERT
        counts_df = (
            link_buildings(materialize(batch_df.withColumn("gid", col("edit_id"))))
            .groupBy(to_date("edited_at").alias("edit_day"))
            .agg(
                count("*"),
                count_if(is_upsert),
                count_if(is_upsert & col("address_gid").isNotNull()),
                count_if(
                    col("published_at") > col("edited_at") + expr(LATENESS_THRESHOLD)
                ),
            )
            .toDF("edit_day", *_DAILY_COUNTS)
        )
        if store.exists(table):
            totals = (F.sum(name).alias(name) for name in _DAILY_COUNTS)
            counts_df = (
                counts_df.unionByName(store.read(table))
                .groupBy("edit_day")
                .agg(*totals)
            )
        store.replace(table, counts_df, notes)

    edits_df = (
        stream_table(spark, data_dir, "building_edits")
        .drop("geom")
        .dropDuplicates(["edit_id"])
    )
    write_stream_idempotently(
        store, table, edits_df, write_batch, every, notes=build_link_metadata(model)
    )
    return store.read(table)
