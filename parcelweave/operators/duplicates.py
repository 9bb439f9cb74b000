"""Find duplicate records by linking a table to itself.

Clustering needs only enough edges to connect each cluster. Exact duplicates are therefore scored
once, and in dense groups of near-duplicates, pairs already known to be connected are skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from parcelweave.functions.points import containing_cell
from parcelweave.operators.blocking import CANONICAL, MESSY, as_side, is_candidate
from parcelweave.operators.components import connected_components
from parcelweave.operators.labels import PAIR_KEYS
from parcelweave.operators.matching import (
    BlockJoin,
    fold_copies,
    find_pairs_above_threshold,
    plan_threshold_join,
    scores_above,
)
from parcelweave.operators.model import LINK_THRESHOLD, LinkModel
from parcelweave.operators.skew import salted_join, count_rows_per_key, lookup_join
from parcelweave.sources.scratch import materialize

# Records with identical text in a grid cell of this size are likely duplicates.
_COLOCATION_KM = 0.005


def duplicate_clusters(
    records: DataFrame, model: LinkModel, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Return ``gid, cluster_id, cluster_size``, clustering pairs above ``threshold`` transitively.

    Exact duplicates share a cluster if they match any record, including each other. Duplicates
    that the model cannot compare remain singletons.
    """
    groups = fold_copies(records, model)
    block_join = plan_threshold_join(
        groups.representatives, groups.representatives, model, threshold
    )
    if block_join.crowded_rules:
        seed_edges = _seed_edges(
            groups.representatives.drop("copies"), model, threshold
        )
        remaining_pairs = _join_across_components(
            block_join, connected_components(seed_edges)
        )
        edges = materialize(
            seed_edges.union(
                scores_above(remaining_pairs, model, threshold).select(*PAIR_KEYS)
            )
        )
    else:
        edges = materialize(
            scores_above(block_join.joined(), model, threshold).select(*PAIR_KEYS)
        )

    clusters = (
        edges.select(explode(array(*PAIR_KEYS)).alias("gid"))
        .distinct()
        .join(connected_components(edges), "gid", "left")
        .selectExpr("gid AS representative", "coalesce(component, gid) AS cluster")
    )
    assignments = lookup_join(groups.members, clusters, ["representative"], "left")
    members = materialize(
        assignments.selectExpr("gid", "coalesce(cluster, gid) AS cluster_id")
    )
    sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return lookup_join(members, sizes, ["cluster_id"]).select(
        "gid", "cluster_id", "cluster_size"
    )


def _seed_edges(records: DataFrame, model: LinkModel, threshold: float) -> DataFrame:
    """Find a cheap initial set of matches by grouping co-located records with identical text.

    Records are scored against their group's representative, and representatives against each other.
    """
    group_columns = [name for name in model.columns if name not in ("lng", "lat")]
    if "lng" in model.columns:
        group_columns.append(containing_cell(col("lng"), col("lat"), _COLOCATION_KM))
    keyed_df = records.withColumn("pile", xxhash64(*group_columns))
    min_record = F.min(struct("gid", *model.columns)).alias("first")
    representatives = materialize(
        keyed_df.groupBy("pile").agg(min_record).select("first.*", "pile")
    )
    sides = (
        as_side(df, side).withColumnRenamed(f"{side}_pile", "pile")
        for side, df in ((MESSY, keyed_df), (CANONICAL, representatives))
    )
    scored_pairs = model.classifier.score(
        lookup_join(*sides, ["pile"]).where(is_candidate(model.rules))
    )
    intra_group_edges = scored_pairs.where(col("confidence") > threshold).select(
        *PAIR_KEYS
    )
    return materialize(
        intra_group_edges.union(
            find_pairs_above_threshold(
                representatives, representatives, model, threshold
            ).select(*PAIR_KEYS)
        )
    )


def _join_across_components(block_join: BlockJoin, components: DataFrame) -> DataFrame:
    """Join block entries, skipping pairs within each block's largest component."""

    def with_component(entries: DataFrame, side: str) -> DataFrame:
        joined_df = entries.join(
            components.toDF(f"{side}_id", "component"), f"{side}_id", "left"
        )
        return materialize(joined_df)

    messy = with_component(block_join.messy, MESSY)
    canonical = with_component(block_join.canonical, CANONICAL)
    largest_components = materialize(
        canonical.groupBy("block", "component")
        .count()
        .where("component IS NOT NULL AND count > 1")
        .groupBy("block")
        .agg(F.max(struct("count", "component"))["component"].alias("largest"))
    )

    def with_routing_key(
        entries: DataFrame, largest_keys: list[str], other_keys: list[str]
    ) -> DataFrame:
        in_largest = col("component") == col("largest")
        routing_key = explode(
            when(in_largest, lit(largest_keys)).otherwise(lit(other_keys))
        )
        keyed_df = lookup_join(
            entries, largest_components, ["block"], "left"
        ).withColumn("lane", routing_key)
        return materialize(keyed_df.drop("component", "largest"))

    sides = with_routing_key(messy, ["others"], ["all"]), with_routing_key(
        canonical, ["all"], ["all", "others"]
    )
    join_keys = ["block", "lane"]
    return salted_join(
        *sides, join_keys, "inner", count_rows_per_key(*sides, join_keys)
    )
