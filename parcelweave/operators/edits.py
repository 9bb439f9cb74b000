"""Apply edits that may be late, duplicated or out of order.

An editable building table stores the timestamp and id of the latest edit applied to each gid.
Deleted buildings are kept as tombstones (``deleted`` rows), so an older upsert cannot restore them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number, struct

from parcelweave.operators.skew import materialize_if_large, prefilter_right_side
from parcelweave.schemas import INPUT_TABLES

EDIT_ORDER = ("edited_at", "edit_id")
UPSERT, DELETE = "upsert", "delete"
_BUILDING_COLUMNS = tuple(INPUT_TABLES["buildings"])


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Each task shuffles only one row per key, even for hot keys."""
    window = Window.partitionBy(key).orderBy(*map(desc, order_by))
    ranked_df = df.withColumn("_recency", row_number().over(window))
    return ranked_df.where(col("_recency") == 1).drop("_recency")


def filter_newer_rows(
    updates: DataFrame, stored_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return rows that have a new key or are newer than the stored row. Keys must be unique."""
    updates = materialize_if_large(updates)
    stored_versions = prefilter_right_side(updates, stored_df, [key]).select(
        key, struct(*order_by).alias("_stored")
    )
    is_newer = col("_stored").isNull() | (struct(*order_by) > col("_stored"))
    return (
        updates.join(stored_versions, key, "left")
        .where(is_newer)
        .select(*updates.columns)
    )


def with_edit_metadata(buildings: DataFrame) -> DataFrame:
    """Add edit metadata columns, initialized so that any edit supersedes the existing row."""
    return buildings.select(
        *_BUILDING_COLUMNS,
        lit(None).cast("timestamp_ntz").alias("edited_at"),
        lit(None).cast("bigint").alias("edit_id"),
        lit(False).alias("deleted"),
    )


def latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each building, in the editable table's schema."""
    valid_edits = edits.where(col("edit_kind").isin(UPSERT, DELETE))
    is_deleted = (col("edit_kind") == DELETE).alias("deleted")
    return latest_per_key(valid_edits, "gid", EDIT_ORDER).select(
        *_BUILDING_COLUMNS, *EDIT_ORDER, is_deleted
    )


def active_buildings(buildings: DataFrame) -> DataFrame:
    """Return the buildings in an editable table, excluding tombstones."""
    return buildings.where(~col("deleted")).drop("deleted", "edited_at")
