"""Prepare the source tables with the address strings, coordinates and IDs used downstream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from parcelweave.functions.points import lng_lat
from parcelweave.functions.projection import BUILDINGS_SRID, coordinate_system
from parcelweave.operators.blocking import CANONICAL, MESSY
from parcelweave.operators.layers import prepare_address_layer, prepare_building_layer
from parcelweave.operators.numbering import with_row_ids
from parcelweave.operators.standardize import COMPONENTS
from parcelweave.plans.inputs import Inputs, union_sides
from parcelweave.sources.store import TableStore
from parcelweave.sources.tables import read_table

_TAX_ORDER = ("pin", "assessment_year", "pass", "current_total")


def prepare_buildings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    buildings_srid: int = BUILDINGS_SRID,
) -> DataFrame:
    """Build each footprint's address string and reproject its coordinates from state plane feet."""
    source_crs = coordinate_system(buildings_srid)
    prepared = prepare_building_layer(
        read_table(spark, data_dir, "buildings"), strict, source_crs
    )
    stored = TableStore(spark, output_dir).replace("buildings", prepared)
    return stored.select("gid", "address", "too_long", "x_coord", "y_coord", *lng_lat())


def prepare_addresses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build each address point's address string and coordinates, using (0, 0) when missing."""
    prepared = prepare_address_layer(read_table(spark, data_dir, "addresses"), strict)
    stored = TableStore(spark, output_dir).replace("addresses", prepared)
    return stored.select("gid", "address", "too_long", *lng_lat(), "pin")


def link_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union buildings and addresses in a common schema, treating placeholders as missing values."""
    inputs = Inputs(spark, data_dir)
    return union_sides(inputs.link_records(MESSY), inputs.link_records(CANONICAL))


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the addresses of both layers into components (house, unit, direction, street, etc.)."""
    return union_sides(*Inputs(spark, data_dir).standardized()).select(
        "dataset", "gid", *COMPONENTS
    )


def number_tax_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to tax records, regardless of partitioning or row order."""
    records = read_table(spark, data_dir, "taxes").select(*_TAX_ORDER)
    return with_row_ids(records, [asc_nulls_last(name) for name in _TAX_ORDER])
