"""Parcel valuation reports that count each parcel once.

To avoid the property table's join fan-out, buildings and tax records are each reduced to one row
per parcel before they are joined.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from parcelweave.operators.blocking import CANONICAL
from parcelweave.operators.layers import to_link_records
from parcelweave.operators.matching import apply_links
from parcelweave.operators.median import exact_median
from parcelweave.operators.model import DEFAULT_MODEL, LinkModel
from parcelweave.operators.parcels import (
    get_latest_assessments,
    aggregate_linked_parcels,
    normalize_pins,
)
from parcelweave.plans.inputs import Inputs
from parcelweave.session import run_concurrently
from parcelweave.sources.scratch import materialize
from parcelweave.sources.tables import read_table

_AREA_KEYS = ("area_level", "township", "neighborhood")


def latest_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tax record for each parcel, by assessment year and then pass."""
    return get_latest_assessments(read_table(spark, data_dir, "taxes"))


def _linked_buildings(inputs: Inputs, model: LinkModel) -> DataFrame:
    return apply_links(inputs.table("buildings"), inputs.links(model))


def _assessed_parcels(inputs: Inputs, linked_buildings: DataFrame) -> DataFrame:
    parcels = aggregate_linked_parcels(linked_buildings, inputs.table("addresses"))
    return parcels.join(get_latest_assessments(inputs.table("taxes")), "pin")


def parcel_summary(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Return one row per parcel in the property table, with building stats and current value."""
    inputs = Inputs(spark, data_dir)
    return _assessed_parcels(inputs, _linked_buildings(inputs, model)).select(
        "pin",
        "buildings",
        "addresses",
        "oldest_year",
        "max_stories",
        "tax_rows",
        "current_market_value",
    )


def building_age_conflicts(
    spark: SparkSession,
    data_dir: str,
    model: LinkModel = DEFAULT_MODEL,
    tolerance: int = 10,
) -> DataFrame:
    """Find parcels whose footprint and assessor build years differ by more than ``tolerance``.

    A conflict suggests an incorrect link or a stale record.
    """
    inputs = Inputs(spark, data_dir)
    return (
        _assessed_parcels(inputs, _linked_buildings(inputs, model))
        .withColumn(
            "assessor_year", col("assessment_year").cast("bigint") - col("building_age")
        )
        .withColumn("years_apart", col("assessor_year") - col("oldest_year"))
        .where(F.abs("years_apart") > tolerance)
        .select("pin", "oldest_year", "assessor_year", "years_apart")
    )


def building_stock(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Aggregate building counts and market value by decade and condition.

    Each parcel's value is allocated evenly across its buildings.
    """
    inputs = Inputs(spark, data_dir)
    buildings = _linked_buildings(inputs, model)
    value_shares = _assessed_parcels(inputs, buildings).select(
        "pin", (col("current_market_value") / col("buildings")).alias("share")
    )
    year = col("year_built")
    count = col("count")
    group_keys = ("decade", "building_condition")
    counts_by_address = buildings.groupBy(
        when(year > 0, year - year % 10).alias("decade"),
        col("bldg_condi").alias("building_condition"),
        col("address_gid").alias("gid"),
    ).count()
    allocated_values = (
        counts_by_address.join(normalize_pins(inputs.table("addresses")), "gid")
        .groupBy(*group_keys, "pin")
        .agg(F.sum(count).alias("count"))
        .join(value_shares.dropna(), "pin")
        .select(
            *group_keys, count.alias("valued"), (count * col("share")).alias("value")
        )
    )
    return (
        counts_by_address.unionByName(allocated_values, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("buildings"),
            zeroifnull(F.sum("valued")).alias("valued_buildings"),
            F.sum("value").alias("market_value"),
        )
    )


def neighborhood_values(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Roll up parcel value, value change and link coverage by neighborhood, township and overall."""
    inputs = Inputs(spark, data_dir)
    buildings, assessments = run_concurrently(
        spark,
        lambda: _linked_buildings(inputs, model),
        lambda: materialize(get_latest_assessments(inputs.table("taxes"))),
    )
    current = col("current_market_value")
    prior = col("prior_market_value")
    current_sum, prior_sum = (
        F.sum(when(current.isNotNull() & prior.isNotNull(), v))
        for v in (current, prior)
    )
    totals = (
        _explode_area_levels(
            assessments.join(
                aggregate_linked_parcels(buildings, inputs.table("addresses")),
                "pin",
                "left",
            )
        )
        .groupBy("area")
        .agg(
            F.count("*").alias("parcels"),
            F.count("buildings").alias("linked_parcels"),
            F.sum(current).alias("total_value"),
            try_divide(current_sum, prior_sum).alias("value_ratio"),
        )
    )
    medians = exact_median(
        _explode_area_levels(assessments),
        ["area"],
        "current_market_value",
        "median_value",
    )
    return totals.join(medians, "area", "left").select(
        "area.*",
        "parcels",
        "linked_parcels",
        "total_value",
        "median_value",
        "value_ratio",
    )


def _explode_area_levels(parcels: DataFrame) -> DataFrame:
    """Explode each parcel into one row per ``area`` level: neighborhood, township and overall."""
    township = col("township")
    neighborhood = col("neighborhood")
    null_string = lit(None).cast("string")
    levels = (
        ("neighborhood", township, neighborhood),
        ("township", township, null_string),
        ("all", null_string, null_string),
    )
    areas = (
        struct(*(lit(value).alias(name) for value, name in zip(level, _AREA_KEYS)))
        for level in levels
    )
    return parcels.withColumn("area", explode(array(*areas)))


def value_grid(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 500
) -> DataFrame:
    """Aggregate parcel counts and market values by grid cell.

    Each parcel is assigned to the cell of its lowest-``gid`` address that has coordinates.
    """
    inputs = Inputs(spark, data_dir)
    points = normalize_pins(to_link_records(inputs.addresses, CANONICAL, "pin"))
    cell_y, cell_x = (
        floor(cells_per_degree * col(axis)).cast("int") for axis in ("lat", "lng")
    )
    return (
        points.where(col("lng").isNotNull())
        .groupBy("pin")
        .agg(
            min_by(cell_y, "gid").alias("cell_y"), min_by(cell_x, "gid").alias("cell_x")
        )
        .join(get_latest_assessments(inputs.table("taxes")), "pin")
        .groupBy("cell_y", "cell_x")
        .agg(
            F.count("*").alias("parcels"),
            F.sum("current_market_value").alias("total_value"),
            F.max("current_market_value").alias("max_value"),
        )
    )
