"""Exact nearest-neighbor search within a radius, using an equi-join on grid cells.

Cells with few points or few queries are searched by brute force. All others are subdivided
recursively, and each query probes only the subcells that could still contain its nearest neighbor.
This avoids an all-pairs comparison in dense clusters.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from parcelweave.functions.points import (
    KM_PER_DEGREE,
    MIN_CELL_RADII,
    cells_within,
    haversine_km,
    containing_cell,
    min_km_to_box,
)
from parcelweave.operators.blocking import MESSY, as_side
from parcelweave.operators.skew import (
    balanced_join,
    lookup_join,
    materialize_if_large,
    prefilter_by_keys,
)
from parcelweave.sources.scratch import materialize, materialize_result

MAX_POINTS_PER_CELL = 256
_SPLITS_PER_AXIS = 4
# Up to this many queries, brute force is cheaper than the extra passes needed to subdivide a cell.
_HOT_CELL_QUERY_THRESHOLD = _SPLITS_PER_AXIS**2
BBOX_COLUMNS = ("west", "south", "east", "north")
# Most records have a neighbor within this fraction of the radius, which has far fewer candidates.
_INITIAL_RADIUS_FACTOR = 0.25
# With cells this many radii wide, three in four queries probe only one cell instead of four.
_WIDE_CELL_RADII = 8 * MIN_CELL_RADII


def prefilter_by_proximity(
    records: DataFrame, reference: DataFrame, radius_km: float
) -> DataFrame:
    """Drop ``records`` without coordinates, and most of those far from every ``reference`` point.

    Records with a reference point within the radius are always kept. ``records`` is not shuffled.
    """
    position = _point_position()
    cell_km = MIN_CELL_RADII * radius_km
    records, reference = (
        df.where(col("lng").isNotNull()) for df in (records, reference)
    )
    nearby_cells = reference.select(
        explode(cells_within(*position, radius_km, cell_km))
    )
    return prefilter_by_keys(records, containing_cell(*position, cell_km), nearby_cells)


def find_nearest_within(
    messy: DataFrame, canonical: DataFrame, radius_km: float, alike: Sequence[str] = ()
) -> DataFrame:
    """Find the nearest canonical record within ``radius_km`` of each messy record.

    Takes ``gid, lng, lat`` records and returns ``messy_id, canonical_id, km``, breaking ties by
    lowest gid. Only records with equal values in the ``alike`` columns can be neighbors.
    """
    has_position = col("lng").isNotNull()
    columns = "lng", "lat", xxhash64(lit(0), *alike).alias("kind")
    queries = materialize(
        as_side(messy.where(has_position).select("gid", *columns), MESSY)
    )
    spots = materialize_if_large(
        canonical.where(has_position)
        .groupBy(*columns)
        .agg(F.min("gid").alias("canonical_id"))
    )
    initial_radius_km = _INITIAL_RADIUS_FACTOR * radius_km

    if alike:
        # Usually so few records share their ``alike`` values that one join covers the full radius.
        probes, indexed_points = _assign_grid_cells(
            queries, spots, radius_km, _WIDE_CELL_RADII * radius_km
        )
        if _find_dense_cells(indexed_points).isEmpty():
            matches = _select_nearest(
                balanced_join(probes, indexed_points, ["cell"]), radius_km
            )
            # Stay consistent with the two-pass search below: a null id survives the anti join, so
            # its match within the initial radius is emitted once per pass.
            repeat_count = when(
                isnull("messy_id") & (col("km") <= initial_radius_km), 2
            ).otherwise(1)
            return matches.withColumn("km", explode(array_repeat("km", repeat_count)))

    def search(query_subset: DataFrame, km: float) -> DataFrame:
        return materialize_result(
            messy.sparkSession, partial(_search_neighbors, query_subset, spots, km)
        )

    initial_matches = search(queries, initial_radius_km)
    unmatched = materialize_if_large(
        queries.join(initial_matches, "messy_id", "left_anti")
    )
    return (
        initial_matches
        if unmatched.isEmpty()
        else initial_matches.unionByName(search(unmatched, radius_km))
    )


def _assign_grid_cells(
    queries: DataFrame, spots: DataFrame, radius_km: float, cell_km: float
) -> tuple[DataFrame, DataFrame]:
    """Explode queries to one row per ``cell`` to probe, and assign each point to its own cell."""
    nearby_cells = cells_within(*_query_position(), radius_km, cell_km)
    probes = queries.withColumn("cell", explode(nearby_cells))
    return (
        probes.withColumn("cell", xxhash64("cell", "messy_kind")),
        spots.withColumn(
            "cell", xxhash64(containing_cell(*_point_position(), cell_km), "kind")
        ),
    )


def _search_neighbors(
    queries: DataFrame, spots: DataFrame, radius_km: float
) -> DataFrame:
    probes, spots = _assign_grid_cells(
        queries, spots, radius_km, MIN_CELL_RADII * radius_km
    )
    candidate_dfs = []
    while not (dense_cells := _find_dense_cells(spots)).isEmpty():
        dense_cells = _filter_hot_cells(dense_cells, probes)
        if dense_cells.isEmpty():
            break
        points_with_bbox = materialize(
            lookup_join(spots, dense_cells, ["cell"], "left")
        )
        leaf_points = points_with_bbox.where(col("west").isNull()).drop(*BBOX_COLUMNS)
        candidate_dfs.append(balanced_join(probes, leaf_points, ["cell"]))
        spots = cut_cells(points_with_bbox.where(col("west").isNotNull()))
        probes = materialize(_route_probes(probes, spots, radius_km))
        spots = spots.drop("parent")
    candidate_dfs.append(balanced_join(probes, spots, ["cell"]))
    return _select_nearest(reduce(DataFrame.unionByName, candidate_dfs), radius_km)


def _select_nearest(candidates: DataFrame, radius_km: float) -> DataFrame:
    query = _query_position()
    point = _point_position()
    within_lat_band = (
        F.abs(point[1] - query[1]) <= add_tolerance(radius_km) / KM_PER_DEGREE
    )
    return (
        candidates.where(within_lat_band)
        .select("messy_id", "canonical_id", haversine_km(*query, *point).alias("km"))
        .where(col("km") <= radius_km)
        .groupBy("messy_id")
        .agg(F.min(struct("km", "canonical_id")).alias("nearest"))
        .select("messy_id", "nearest.canonical_id", "nearest.km")
    )


def _query_position() -> tuple[Column, Column]:
    return col("messy_lng"), col("messy_lat")


def _point_position() -> tuple[Column, Column]:
    return col("lng"), col("lat")


def add_tolerance(km):
    """Pad a distance bound so that floating-point error never excludes a tie."""
    return km * (1 + 1e-9) + 1e-12


def bounding_box() -> list[Column]:
    edges = F.min("lng"), F.min("lat"), F.max("lng"), F.max("lat")
    return [edge.alias(name) for edge, name in zip(edges, BBOX_COLUMNS)]


def _find_dense_cells(spots: DataFrame) -> DataFrame:
    cells = spots.groupBy("cell").agg(count("*").alias("spots"), *bounding_box())
    return materialize_if_large(
        cells.where(col("spots") > MAX_POINTS_PER_CELL).drop("spots")
    )


def _filter_hot_cells(cells: DataFrame, probes: DataFrame) -> DataFrame:
    """Keep the ``cells`` probed by more than ``_HOT_CELL_QUERY_THRESHOLD`` queries."""
    probe_counts = (
        prefilter_by_keys(probes, "cell", cells.select("cell")).groupBy("cell").count()
    )
    hot_cells = probe_counts.where(col("count") > _HOT_CELL_QUERY_THRESHOLD)
    return materialize_if_large(cells.join(hot_cells, "cell", "left_semi"))


def cut_cells(points_with_bbox: DataFrame) -> DataFrame:
    """Subdivide each cell and assign its points to the resulting subcells.

    The split uses the bounding box of the cell's points, so they never all land in one subcell.
    """

    def bucket_index(axis: str, low: str, high: str) -> Column:
        fraction = try_divide(col(axis) - col(low), col(high) - col(low))
        return least(floor(_SPLITS_PER_AXIS * fraction), lit(_SPLITS_PER_AXIS - 1))

    subcell = xxhash64(
        "cell",
        bucket_index("lng", "west", "east"),
        bucket_index("lat", "south", "north"),
    )
    return points_with_bbox.withColumns({"parent": col("cell"), "cell": subcell}).drop(
        *BBOX_COLUMNS
    )


def _route_probes(probes: DataFrame, spots: DataFrame, radius_km: float) -> DataFrame:
    """Route each query to the subcells that could contain its nearest neighbor.

    One sample point per subcell gives an upper bound on the nearest distance. Subcells beyond that
    bound or the search radius are pruned.
    """
    subcells = materialize(
        spots.groupBy("parent", "cell").agg(
            *bounding_box(), F.min(struct("lng", "lat")).alias("seen")
        )
    )
    query = _query_position()
    sample_km = haversine_km(*query, col("seen.lng"), col("seen.lat"))
    best_km = least(
        F.min(sample_km).over(Window.partitionBy("messy_id")), lit(radius_km)
    )
    return (
        lookup_join(probes.withColumnRenamed("cell", "parent"), subcells, ["parent"])
        .withColumn("best_km", best_km)
        .where(
            min_km_to_box(*query, *map(col, BBOX_COLUMNS))
            <= add_tolerance(col("best_km"))
        )
        .select(*probes.columns)
    )
