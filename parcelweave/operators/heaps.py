"""Branch-and-bound top-N search over heaps: large groups of records that differ only in position.

For a given messy record, text features are constant across a heap, so confidence is monotonic in
distance for any model weights. Each heap is recursively split into smaller bounding boxes, and a
box is pruned unless its nearest or farthest point could outrank the record's best matches so far.
Ties are broken in favor of the boxes with the lowest ids.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    nth_value,
    struct,
    to_json,
    xxhash64,
)

from parcelweave.functions import with_pushdown_barrier
from parcelweave.functions.points import KM_PER_DEGREE, haversine_km, min_km_to_box
from parcelweave.operators.model import Classifier
from parcelweave.operators.nearest import (
    BBOX_COLUMNS,
    bounding_box,
    cut_cells,
    add_tolerance,
)
from parcelweave.operators.skew import balanced_join, lookup_join
from parcelweave.sources.scratch import materialize

# Groups with more than MIN_HEAP records are split until each box has at most MAX_LEAF.
MIN_HEAP, MAX_LEAF = 128, 32


def join_top_n_candidates(
    messy: DataFrame,
    canonical: DataFrame,
    classifier: Classifier,
    n: int,
    threshold: float | None,
) -> DataFrame | None:
    """Join block entries on ``block``, pruning pairs that cannot be in a record's top ``n``.

    Return None if there are no heaps to prune.
    """
    feature_spec = classifier.evidence
    if "lng" not in feature_spec.columns:
        return None
    text_columns = [
        f"canonical_{name}"
        for name in feature_spec.columns
        if name not in ("lng", "lat")
    ]
    lng = col("canonical_lng")
    lat = col("canonical_lat")
    group_key = xxhash64(to_json(struct("block", *text_columns, (lng + lat).isNull())))
    points = canonical.withColumns({"cell": group_key, "lng": lng, "lat": lat})
    cell_aggs = count("*").alias("spots"), *bounding_box()
    bboxes = points.groupBy("cell", "block", *text_columns).agg(*cell_aggs)
    bboxes = materialize(bboxes.where(_is_splittable(MIN_HEAP)))
    if bboxes.isEmpty():
        return None

    corner = col("west").alias("canonical_lng"), col("south").alias("canonical_lat")
    root_pairs = balanced_join(
        messy, bboxes.select("cell", "block", *text_columns, *corner), ["block"]
    )
    probes = feature_spec.add_to(root_pairs).select(
        *messy.columns, *feature_spec.features, "cell"
    )
    probes = probes.withColumn("heap", col("cell"))
    queries = messy
    join_key = "block"
    candidate_dfs = []
    while True:
        points_with_bbox = materialize(
            lookup_join(points, bboxes.select("cell", *BBOX_COLUMNS), ["cell"], "left")
        )
        leaf_points = points_with_bbox.where("west IS NULL").select(
            join_key, *canonical.drop("block").columns
        )
        candidate_dfs.append(
            balanced_join(queries, leaf_points, [join_key]).drop("cell")
        )
        if bboxes.isEmpty():
            return reduce(DataFrame.unionByName, candidate_dfs)
        points = cut_cells(points_with_bbox.where("west IS NOT NULL"))
        representative = F.min(struct("canonical_id", "lng", "lat")).alias("lowest")
        child_cells = materialize(
            points.groupBy("parent", "cell").agg(*cell_aggs, representative)
        )
        probes = materialize(
            _route_probes(probes, child_cells, classifier, n, threshold)
        )
        queries = probes.select(*messy.columns, "cell")
        join_key = "cell"
        bboxes = child_cells.where(_is_splittable(MAX_LEAF))


def _is_splittable(max_points: int) -> Column:
    return expr(f"spots > {max_points} AND (west < east OR south < north)")


def _route_probes(
    probes: DataFrame,
    child_cells: DataFrame,
    classifier: Classifier,
    n: int,
    threshold: float | None,
) -> DataFrame:
    """Route each probe to the child cells that could contain a top-``n`` match.

    The pruning cutoff is the ``n``-th best of the cells' representatives (their lowest-id records).
    """
    position = col("messy_lng"), col("messy_lat")
    cell_span_km = expr("north - south + east - west") * KM_PER_DEGREE
    representative_km = haversine_km(*position, col("lowest.lng"), col("lowest.lat"))
    min_km = min_km_to_box(*position, *map(col, BBOX_COLUMNS)) * (1 - 1e-9)
    distances = {
        "seen": representative_km,
        "near": min_km,
        "far": add_tolerance(representative_km + cell_span_km),
    }
    candidates = lookup_join(
        probes.withColumnRenamed("cell", "parent"), child_cells, ["parent"]
    )
    for name, km in distances.items():
        features_df = classifier.evidence.moved_apart(candidates, km)
        candidates = features_df.withColumn(
            name, with_pushdown_barrier(classifier.confidence())
        )

    def sort_key(confidence: Column) -> Column:
        return struct((-confidence).alias("doubt"), "lowest.canonical_id")

    representative_key = sort_key(col("seen"))
    upper_bound = greatest("seen", "near", "far")
    probe_window = Window.partitionBy("messy_id", "heap").orderBy(representative_key)
    unbounded_window = probe_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        candidates.withColumn(
            "to_beat", nth_value(representative_key, n).over(unbounded_window)
        )
        .where(col("to_beat").isNull() | (sort_key(upper_bound) <= col("to_beat")))
        .where(upper_bound > (threshold or 0))
        .select(*probes.columns)
    )
