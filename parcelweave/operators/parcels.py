"""Join linked buildings, addresses and tax records on the parcel number ``pin``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rtrim, struct, when

from parcelweave.functions.points import lng_lat
from parcelweave.functions.text import normalize_parcel_number
from parcelweave.operators.skew import balanced_join, lookup_join, materialize_if_large

# Maps each tax column of the combined table to its source column in the tax roll.
PROPERTY_TAX_COLUMNS = {
    "pin": "pin",
    "property_class": "property_class",
    "tax_code": "tax_code",
    "property_class_description": "property_class_description",
    "current_land_value": "current_land",
    "current_building_value": "current_building",
    "current_total_value": "current_total",
    "current_market_value": "current_market_value",
    "building_age": "building_age",
    "assessment_year": "assessment_year",
    "building_use": "building_use",
    "neighborhood": "neighborhood",
    "exterior_construction": "exterior_construction",
}

# Sort key for selecting a parcel's latest record. The columns after year and pass are only
# tie-breakers that make the result deterministic.
_RECENCY_ORDER = (
    "assessment_year",
    "pass",
    "current_market_value",
    "prior_market_value",
    "building_age",
    "property_class",
    "township",
    "neighborhood",
)


def normalize_pins(df: DataFrame) -> DataFrame:
    """Drop rows with a null pin and strip the padding from the remaining pins."""
    return df.where(col("pin").isNotNull()).withColumn("pin", normalize_parcel_number())


def with_address_details(links: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add a ``place`` struct with the text, coordinates and pin of each link's address.

    Joining while the link rows are still narrow avoids shuffling building footprints by address.
    """
    details = struct("address", "latlng", normalize_parcel_number().alias("pin")).alias(
        "place"
    )
    address_lookup = addresses.select(col("gid").alias("canonical_id"), details)
    return lookup_join(materialize_if_large(links), address_lookup, ["canonical_id"])


def select_addressed_buildings(linked_buildings: DataFrame) -> DataFrame:
    """Select the buildings linked to an address, using the combined table's column names.

    Requires the ``place`` column added by ``with_address_details``.
    """
    return linked_buildings.where("address_gid IS NOT NULL").select(
        col("gid").alias("building_gid"),
        "address_gid",
        "match_confidence",
        "place.address",
        "place.latlng",
        struct(col("geom").alias("wkb"), col("geom_srid").alias("srid")).alias(
            "footprint"
        ),
        "year_built",
        "stories",
        col("bldg_condi").alias("building_condition"),
        "place.pin",
    )


def property_rows(
    buildings: DataFrame, taxes: DataFrame, with_link: bool = False
) -> DataFrame:
    """Build the combined table, with one row per addressed building and tax record of its parcel.

    Rows are not deduplicated, so two buildings on a parcel with two tax records produce four rows.
    ``with_link`` keeps the link's ids and confidence before the 19 standard columns.
    """
    assessments = (
        normalize_pins(taxes)
        .withColumn("tax_code", rtrim("tax_code"))
        .select(
            *(col(source).alias(name) for name, source in PROPERTY_TAX_COLUMNS.items())
        )
    )
    if not with_link:
        buildings = buildings.drop("building_gid", "address_gid", "match_confidence")
    building_columns = [name for name in buildings.columns if name != "pin"]
    return balanced_join(buildings, assessments, ["pin"]).select(
        *building_columns, *PROPERTY_TAX_COLUMNS
    )


def flatten_properties(properties: DataFrame) -> DataFrame:
    """Flatten the combined table's geometries into plain ``lng``, ``lat`` and WKB columns."""
    flat_columns = {
        "latlng": lng_lat(),
        "footprint": [col("footprint.wkb").alias("footprint")],
    }
    return properties.select(
        *(
            column
            for name in properties.columns
            for column in flat_columns.get(name, [name])
        )
    )


def get_latest_assessments(taxes: DataFrame) -> DataFrame:
    """Return the latest tax record for each parcel, with its record count as ``tax_rows``.

    The maximum uses map-side partial aggregation, so a parcel with millions of records shuffles
    only one row per task.
    """
    return (
        normalize_pins(taxes)
        .groupBy("pin")
        .agg(
            F.max(struct(*_RECENCY_ORDER)).alias("latest"), count("*").alias("tax_rows")
        )
        .select("pin", "latest.*", "tax_rows")
    )


def aggregate_linked_parcels(
    linked_buildings: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Aggregate linked buildings by pin.

    Returns the ``buildings`` and ``addresses`` counts, ``oldest_year`` and ``max_stories``.
    Non-positive years and story counts are treated as missing.
    """
    valid_values = {
        name: when(col(name) > 0, col(name)) for name in ("year_built", "stories")
    }
    per_address = linked_buildings.groupBy(col("address_gid").alias("gid")).agg(
        count("*").alias("buildings"),
        F.min(valid_values["year_built"]).alias("oldest_year"),
        F.max(valid_values["stories"]).alias("max_stories"),
    )
    return (
        per_address.join(normalize_pins(addresses.select("gid", "pin")), "gid")
        .groupBy("pin")
        .agg(
            F.sum("buildings").alias("buildings"),
            count("*").alias("addresses"),
            F.min("oldest_year").alias("oldest_year"),
            F.max("max_stories").alias("max_stories"),
        )
    )
