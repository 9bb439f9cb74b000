"""Find ambiguous links: buildings with multiple addresses scoring above the threshold.

Matching pairs are aggregated as they are scored and never materialized. Scoring runs on
deduplicated records, so hundreds of co-located unit points in a high-rise become one candidate
with a count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from parcelweave.operators.matching import (
    find_top_matches,
    fold_copies,
    find_pairs_above_threshold,
)
from parcelweave.operators.model import LINK_THRESHOLD, LinkModel
from parcelweave.operators.skew import lookup_join, materialize_if_large
from parcelweave.session import run_concurrently
from parcelweave.sources.scratch import materialize


def find_ambiguous_links(
    messy: DataFrame,
    canonical: DataFrame,
    pins: DataFrame,
    model: LinkModel,
    threshold: float = LINK_THRESHOLD,
) -> DataFrame:
    """Return messy records with multiple ``contenders``, their top two and a ``pins`` count."""
    messy_groups, canonical_groups = run_concurrently(
        messy.sparkSession,
        lambda: fold_copies(messy, model),
        lambda: materialize(_groups_with_counts(canonical, pins, model)),
    )
    pin_count = F.sum("own_pins") + count_distinct("shared_pin")
    ambiguous_counts = materialize(
        find_pairs_above_threshold(
            messy_groups.representatives, canonical_groups, model, threshold
        )
        .select("messy_id", "canonical_id.*")
        .groupBy("messy_id")
        .agg(F.sum("copies").alias("contenders"), pin_count.alias("pins"))
        .where("contenders > 1")
    )
    ambiguous_records = messy_groups.representatives.join(
        ambiguous_counts, col("gid") == col("messy_id"), "semi"
    )
    ranked_matches = find_top_matches(
        materialize_if_large(ambiguous_records), canonical, model, 2, threshold
    )
    top_two = ranked_matches.groupBy("messy_id").agg(
        *(
            F.max(when(col("match_rank") == rank, col(source_column))).alias(
                f"{prefix}_{suffix}"
            )
            for rank, prefix in ((1, "best"), (2, "second"))
            for suffix, source_column in (
                ("id", "canonical_id"),
                ("confidence", "confidence"),
            )
        )
    )
    report = ambiguous_counts.join(top_two, "messy_id")
    report = report.select("messy_id", "contenders", *top_two.columns[1:], "pins")
    return messy_groups.unfold(materialize_if_large(report), "messy_id")


def _groups_with_counts(
    canonical: DataFrame, pins: DataFrame, model: LinkModel
) -> DataFrame:
    """Group identical records, replacing ``gid`` with a struct of the group's counts.

    Counts of PINs unique to one group can be summed directly. Records whose PIN spans several
    groups are grouped separately by ``shared_pin``, so that the PIN is counted only once.
    """
    records = model.view_of(canonical).join(pins, "gid")
    group_pin_counts = materialize_if_large(
        records.groupBy(*model.columns, "pin").count()
    )
    shared_pins = (
        group_pin_counts.groupBy("pin")
        .count()
        .where("count > 1")
        .selectExpr("pin", "pin shared_pin")
    )
    return (
        lookup_join(
            group_pin_counts, materialize_if_large(shared_pins), ["pin"], "left"
        )
        .groupBy(*model.columns, "shared_pin")
        .agg(
            F.sum("count").alias("copies"),
            (count("pin") - count("shared_pin")).alias("own_pins"),
        )
        .select(struct("copies", "own_pins", "shared_pin").alias("gid"), *model.columns)
    )
