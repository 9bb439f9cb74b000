"""Spatial joins between address points and footprints, and grouping of footprints into sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    sequence,
    sha2,
    struct,
    xxhash64,
)

from parcelweave.functions import with_pushdown_barrier
from parcelweave.functions.outlines import bounds, polygon_contains
from parcelweave.functions.overlap import overlap
from parcelweave.functions.points import is_finite
from parcelweave.functions.projection import (
    ILLINOIS_EAST,
    TransverseMercator,
    with_plane_point,
)
from parcelweave.functions.wkb import BBOX_COLUMNS, decode_outline, outline_bbox
from parcelweave.operators.components import connected_components
from parcelweave.operators.copies import DuplicateGroups
from parcelweave.operators.skew import balanced_join, lookup_join, repartition_if_small
from parcelweave.session import run_concurrently
from parcelweave.sources.scratch import materialize

# Cell width at grid level 0, in projected units, and the factor by which it grows at each level.
_FINEST_CELL = 256.0
_LEVEL_FACTOR = 4.0
_POSITION_COLUMNS = ["lng", "lat"]


def positions_in_footprints(
    footprints: DataFrame,
    points: DataFrame,
    projection: TransverseMercator = ILLINOIS_EAST,
) -> DataFrame:
    """Return ``gid, lng, lat`` for each distinct position inside each ``gid, geom`` footprint.

    Each polygon is indexed at the finest grid level where it covers at most four cells, and each
    position at every level in use. A very large polygon therefore adds one row per position
    instead of millions of cells.
    """
    positions = (
        points.select(*_POSITION_COLUMNS).where(col("lng").isNotNull()).distinct()
    )
    polygons, positions = run_concurrently(
        footprints.sparkSession,
        lambda: materialize(_polygons_with_bounds(footprints)),
        lambda: materialize(
            with_plane_point(positions, col("lng"), col("lat"), projection)
        ),
    )
    position_cells = positions.withColumn(
        "level", explode(_collect_grid_levels(polygons))
    )
    position_cells = position_cells.withColumn(
        "cell", _cell_id(col("x"), col("y"))
    ).drop("level")
    polygons = _explode_to_cells(polygons)

    x, y = col("x"), col("y")
    in_bbox = x.between(col("min_x"), col("max_x")) & y.between(
        col("min_y"), col("max_y")
    )
    return (
        balanced_join(polygons, position_cells, ["cell"])
        .where(in_bbox & polygon_contains(col("polygon"), x, y))
        .select("gid", *_POSITION_COLUMNS)
        .distinct()
    )


def _polygons_with_bounds(footprints: DataFrame) -> DataFrame:
    outlines = repartition_if_small(footprints.select("gid", "geom"), "gid")
    polygons = outlines.select("gid", explode(decode_outline("geom")).alias("polygon"))
    return _with_grid_level(polygons.select("*", *bounds(get("polygon", 0))))


def _with_grid_level(bboxes: DataFrame) -> DataFrame:
    extent = greatest(col("max_x") - col("min_x"), col("max_y") - col("min_y"))
    level = ceil(log(_LEVEL_FACTOR, greatest(extent / _FINEST_CELL, lit(1.0))))
    return bboxes.where(is_finite(extent)).withColumn("level", level)


def _collect_grid_levels(bboxes: DataFrame) -> Column:
    return lit(bboxes.agg(collect_set("level")).first()[0]).cast("array<bigint>")


def _grid_index(coordinate: Column) -> Column:
    return floor(coordinate / (_FINEST_CELL * F.pow(_LEVEL_FACTOR, "level")))


def _cell_id(x: Column, y: Column) -> Column:
    return xxhash64("level", _grid_index(x), _grid_index(y))


def _explode_to_cells(bboxes: DataFrame) -> DataFrame:
    for axis in "xy":
        cell_indices = sequence(
            *(_grid_index(col(f"{bound}_{axis}")) for bound in ("min", "max"))
        )
        bboxes = bboxes.withColumn(f"cell_{axis}", explode(cell_indices))
    return bboxes.withColumn("cell", xxhash64("level", "cell_x", "cell_y"))


def overlapping_pairs(footprints: DataFrame, min_area: float) -> DataFrame:
    """Return footprint pairs (``gid_a < gid_b``) whose intersection area (``shared``) exceeds
    ``min_area``, along with their union area (``either``).

    Only bounding boxes are indexed. Each pair is joined at the larger box's grid level and
    deduplicated by keeping the cell that contains the lower-left corner of the intersection.
    Geometries are then joined onto these candidate pairs only.
    """
    outlines = repartition_if_small(footprints.select("gid", "geom"), "gid")
    bboxes = outlines.select(
        "gid", with_pushdown_barrier(outline_bbox("geom")).alias("box")
    )
    bboxes = materialize(_with_grid_level(bboxes.select("gid", "box.*")))
    bbox_index = _explode_to_cells(bboxes).select(
        "cell", struct("gid", *BBOX_COLUMNS).alias("home")
    )
    probes = bboxes.withColumn("own_level", col("level"))
    probes = probes.withColumn("level", explode(_collect_grid_levels(bboxes))).where(
        "level >= own_level"
    )
    west, south = (greatest(bound, f"home.{bound}") for bound in BBOX_COLUMNS[:2])
    east, north = (least(bound, f"home.{bound}") for bound in BBOX_COLUMNS[2:])
    pairs = materialize(
        balanced_join(_explode_to_cells(probes), bbox_index, ["cell"])
        .where("own_level < level OR gid < home.gid")
        .where((east > west) & ((east - west) * (north - south) > min_area))
        .where(col("cell") == _cell_id(west, south))
        .selectExpr("least(gid, home.gid) AS gid_a", "greatest(gid, home.gid) AS gid_b")
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, outlines.toDF(f"gid_{side}", f"geom_{side}"), [f"gid_{side}"]
        )
    areas = with_pushdown_barrier(overlap("geom_a", "geom_b")).alias("areas")
    pair_areas = pairs.select("gid_a", "gid_b", areas).select(
        "gid_a", "gid_b", "areas.*"
    )
    return pair_areas.where(col("shared") > min_area)


def points_in_footprints(footprints: DataFrame, points: DataFrame) -> DataFrame:
    """Return ``messy_id, canonical_id`` for each footprint and ``gid, lng, lat`` point in it."""
    contained_positions = materialize(positions_in_footprints(footprints, points))
    pairs = balanced_join(
        contained_positions.withColumnRenamed("gid", "messy_id"),
        points.select(col("gid").alias("canonical_id"), *_POSITION_COLUMNS),
        _POSITION_COLUMNS,
    )
    return pairs.select("messy_id", "canonical_id")


def group_into_sites(footprints: DataFrame, parcel_points: DataFrame) -> DataFrame:
    """Group footprints into sites when they contain ``pin, lng, lat`` points of the same parcel.

    To avoid generating every footprint-PIN pair, each position and then each PIN is mapped to its
    minimum footprint id. This preserves connectivity with one edge per row. Identical geometries
    are deduplicated before the point-in-polygon test.
    """
    digests = footprints.select("gid", sha2("geom", 256).alias("digest"))
    duplicates = materialize(
        DuplicateGroups(digests, ["digest"]).members.where("gid != representative")
    )
    distinct_footprints = footprints.join(duplicates, "gid", "left_anti")
    contained_positions = materialize(
        positions_in_footprints(distinct_footprints, parcel_points)
    )
    anchors = contained_positions.groupBy(*_POSITION_COLUMNS).agg(
        F.min("gid").alias("anchor")
    )
    pin_anchors = materialize(
        lookup_join(parcel_points, anchors, _POSITION_COLUMNS).select("pin", "anchor")
    )
    pins = pin_anchors.groupBy("pin").agg(F.min("anchor").alias("gid"))
    matched_representatives = contained_positions.select(
        col("gid").alias("representative")
    ).distinct()
    components = connected_components(
        lookup_join(duplicates, matched_representatives, ["representative"])
        .union(
            lookup_join(contained_positions, anchors, _POSITION_COLUMNS).select(
                "gid", "anchor"
            )
        )
        .union(lookup_join(pin_anchors, pins, ["pin"]).select("anchor", "gid"))
    )
    members = materialize(
        footprints.select("gid")
        .join(components, "gid", "left")
        .join(pins.groupBy("gid").agg(count("*").alias("pins")), "gid", "left")
        .select("gid", coalesce("component", "gid").alias("site_id"), "pins")
    )
    site_sizes = members.groupBy("site_id").agg(
        count("*").alias("site_buildings"),
        coalesce(F.sum("pins"), lit(0)).alias("site_pins"),
    )
    return lookup_join(members, site_sizes, ["site_id"]).select(
        "gid", *site_sizes.columns
    )
