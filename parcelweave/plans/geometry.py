"""Geospatial jobs on footprints and points: reprojection, measures, spatial joins and export."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nanvl, posexplode, struct, to_json, when

from parcelweave.functions.outlines import geojson_geometry, outline_measures
from parcelweave.functions.points import LNG_LAT_SRID
from parcelweave.functions.projection import (
    BUILDINGS_SRID,
    TransverseMercator,
    coordinate_system,
    with_plane_point,
)
from parcelweave.functions.text import normalize_parcel_number
from parcelweave.functions.wkb import (
    BBOX_COLUMNS,
    convert_outline,
    decode_outline,
    ring_measures,
)
from parcelweave.operators.blocking import CANONICAL, MESSY
from parcelweave.operators.containment import (
    overlapping_pairs,
    points_in_footprints,
    group_into_sites,
)
from parcelweave.operators.labels import PAIR_KEYS
from parcelweave.operators.layers import to_link_records
from parcelweave.operators.misplaced import (
    find_misplaced_addresses,
    with_distance_outside,
)
from parcelweave.operators.model import DEFAULT_MODEL, LinkModel
from parcelweave.operators.nearest import find_nearest_within
from parcelweave.operators.parcels import normalize_pins
from parcelweave.operators.skew import lookup_join
from parcelweave.plans.inputs import Inputs, union_sides
from parcelweave.session import run_concurrently
from parcelweave.sources.scratch import materialize
from parcelweave.sources.store import TableStore


def reproject_footprints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the footprints in longitude/latitude and return their vertices, numbered in order."""
    inputs = Inputs(spark, data_dir)
    converted = inputs.footprints.select(
        "gid", convert_outline("geom", inputs.plane).alias("to")
    )
    converted = materialize(converted.select("gid", "to.wkb", "to.whole"))
    layer = converted.selectExpr(
        "gid", "if(whole, wkb, NULL) geom", f"{LNG_LAT_SRID} geom_srid"
    )
    TableStore(spark, output_dir).replace("footprints_lng_lat", layer)

    exploded, part, index_cols = converted, decode_outline("wkb"), []
    for index_col in ("polygon_no", "ring_no", "vertex_no"):
        exploded = exploded.select(
            "gid", *index_cols, posexplode(part).alias(index_col, "part")
        )
        part, index_cols = col("part"), [*index_cols, index_col]
    return exploded.select(
        "gid",
        *((col(index_col) + 1).alias(index_col) for index_col in index_cols),
        nanvl(part["x"], lit(None)).alias("lng"),
        nanvl(part["y"], lit(None)).alias("lat"),
    )


def convert_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    srids: tuple[int, ...] = (26916, 2966),
    buildings_srid: int = BUILDINGS_SRID,
) -> DataFrame:
    """Write both layers in each of the registered ``srids`` and return points and bounding boxes.

    The tables are named ``buildings_<srid>`` and ``addresses_<srid>``. Records with no position, or
    too far from the projection's central meridian, get nulls.
    """
    inputs = Inputs(spark, data_dir, buildings_srid)
    store = TableStore(spark, output_dir)

    def reproject_and_write(target_crs: TransverseMercator) -> DataFrame:
        def project_points(records: DataFrame) -> DataFrame:
            points = with_plane_point(records, col("lng"), col("lat"), target_crs)
            return points.drop("lng", "lat").withColumn("srid", lit(target_crs.srid))

        buildings = (
            project_points(to_link_records(inputs.buildings, MESSY, "geom"))
            .withColumn("to", convert_outline("geom", inputs.plane, target_crs))
            .withColumns({bbox_col: col("to")[bbox_col] for bbox_col in BBOX_COLUMNS})
            .withColumn("geom", when(col("to.whole"), col("to.wkb")))
        )
        layers = {
            f"buildings_{target_crs.srid}": buildings.drop("to"),
            f"addresses_{target_crs.srid}": project_points(
                to_link_records(inputs.addresses, CANONICAL)
            ),
        }
        buildings, addresses = store.replace_all(layers).values()
        with_null_bbox = addresses.withColumns(
            dict.fromkeys(BBOX_COLUMNS, lit(None).cast("double"))
        )
        combined = union_sides(buildings.drop("geom"), with_null_bbox)
        return combined.select("dataset", "gid", "srid", "x", "y", *BBOX_COLUMNS)

    tasks = [
        partial(reproject_and_write, coordinate_system(srid))
        for srid in dict.fromkeys(srids)
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def misplaced_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find swapped or displaced address coordinates and building points outside their footprint."""
    inputs = Inputs(spark, data_dir)
    standardize = inputs.vocabulary.standardize
    columns = ("gid", "house", "street", "lng", "lat")
    footprints = to_link_records(inputs.buildings, MESSY, "geom", "x_coord", "y_coord")
    buildings, addresses = run_concurrently(
        spark,
        lambda: materialize(
            standardize(with_distance_outside(footprints)).select(*columns, "outside")
        ),
        lambda: materialize(
            standardize(inputs.link_records(CANONICAL)).select(*columns)
        ),
    )
    swapped = inputs.addresses.selectExpr(
        "gid", "address", "latitude lng", "longitude lat"
    )
    reference_points = buildings.where("outside IS NULL")
    meters = col("outside") * inputs.plane.meters_per_unit
    return union_sides(
        buildings.where("outside IS NOT NULL").select(
            "gid", lit("outside_footprint").alias("problem"), meters.alias("meters")
        ),
        find_misplaced_addresses(
            addresses, to_link_records(swapped, CANONICAL), reference_points
        ),
    )


def overlapping_footprints(
    spark: SparkSession,
    data_dir: str,
    model: LinkModel = DEFAULT_MODEL,
    min_sqft: float = 1.0,
) -> DataFrame:
    """Find pairs of overlapping footprints and flag those linked to the same address."""
    inputs = Inputs(spark, data_dir)
    pairs, links = run_concurrently(
        spark,
        lambda: materialize(overlapping_pairs(inputs.table("buildings"), min_sqft)),
        lambda: inputs.links(model).select(*PAIR_KEYS),
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, links.toDF(f"gid_{side}", side), [f"gid_{side}"], "left"
        )
    return pairs.selectExpr(
        "gid_a",
        "gid_b",
        "shared AS overlap_sqft",
        "least(shared / either, 1) AS overlap_share",
        "coalesce(a = b, false) AS same_address",
    )


def footprint_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area, perimeter and centroid of each footprint, in state plane feet."""
    rings = Inputs(spark, data_dir).footprints.select(
        "gid", ring_measures("geom").alias("rings")
    )
    measures = rings.withColumns(outline_measures(col("rings"))).drop("rings")
    return measures.withColumnsRenamed(
        {"area": "area_sqft", "perimeter": "perimeter_ft"}
    )


def nearest_address(
    spark: SparkSession, data_dir: str, radius_km: float = 0.1
) -> DataFrame:
    """Link each building to its nearest address point within ``radius_km``, by position only."""
    inputs = Inputs(spark, data_dir)
    return find_nearest_within(
        inputs.positions(MESSY), inputs.positions(CANONICAL), radius_km
    )


def addresses_in_footprints(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Find the address points inside each footprint and flag the pairs that the model links."""
    inputs = Inputs(spark, data_dir)
    points = inputs.positions(CANONICAL)
    contained_points, links = run_concurrently(
        spark,
        lambda: points_in_footprints(inputs.table("buildings"), points),
        lambda: inputs.links(model),
    )
    linked_pairs = links.select(*PAIR_KEYS, lit(True).alias("linked"))
    return contained_points.join(linked_pairs, list(PAIR_KEYS), "left").fillna(False)


def property_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buildings and parcels into sites of connected footprints and parcels."""
    inputs = Inputs(spark, data_dir)
    points = normalize_pins(to_link_records(inputs.addresses, CANONICAL, "pin"))
    return group_into_sites(
        inputs.table("buildings"),
        points.where(col("pin") != "").select("pin", "lng", "lat"),
    )


def export_linked_geojson(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LinkModel = DEFAULT_MODEL,
) -> DataFrame:
    """Write linked footprints with their address and parcel number as newline-delimited GeoJSON."""
    inputs = Inputs(spark, data_dir)
    addresses = inputs.addresses.select(
        col("gid").alias("canonical_id"),
        "address",
        normalize_parcel_number().alias("pin"),
    )
    links = lookup_join(inputs.links(model), addresses, ["canonical_id"])
    feature = struct(
        lit("Feature").alias("type"),
        geojson_geometry(col("outline")).alias("geometry"),
        struct("gid", "address", "pin", "year_built", "stories").alias("properties"),
    )
    features = materialize(
        inputs.footprints.join(links.withColumnRenamed("messy_id", "gid"), "gid")
        .withColumn("outline", decode_outline("geom", inputs.plane))
        .select(
            "gid",
            "address",
            "pin",
            to_json(feature, {"ignoreNullFields": "false"}).alias("feature"),
        )
    )
    TableStore(spark, output_dir).replace(
        "geojson", features.select("feature"), file_format="text"
    )
    return features
