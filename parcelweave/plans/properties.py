"""Build the main output: a property table joining addresses, footprints and tax assessments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelweave.functions.points import lng_lat
from parcelweave.functions.projection import BUILDINGS_SRID
from parcelweave.functions.text import normalize_parcel_number
from parcelweave.operators.matching import apply_links, link
from parcelweave.operators.model import DEFAULT_MODEL, LinkModel
from parcelweave.operators.parcels import (
    select_addressed_buildings,
    flatten_properties,
    property_rows,
    normalize_pins,
    with_address_details,
)
from parcelweave.operators.skew import balanced_join
from parcelweave.plans.inputs import Inputs
from parcelweave.plans.learning import TRAIN_THROUGH, learn_and_store_links
from parcelweave.plans.linking import resolve_model
from parcelweave.sources.store import TableStore

# High-cardinality property columns: values repeat only within the few rows of one building.
_PER_BUILDING_COLUMNS = (
    *("building_gid", "address_gid", "match_confidence", "pin"),
    *("address", "latlng.x", "latlng.y", "footprint.wkb"),
)


def property_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LinkModel | None = None,
    buildings_srid: int = BUILDINGS_SRID,
) -> DataFrame:
    """Link the buildings with the saved model, and join each to its address and its tax records.

    Writes the linked ``buildings`` table and the joined ``properties`` table.
    """
    inputs = Inputs(spark, data_dir, buildings_srid)
    store = TableStore(spark, output_dir)
    model = resolve_model(store, model)
    return _store_properties(inputs, link(*inputs.records(model.columns), model), store)


def property_table_learned(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_through: int = TRAIN_THROUGH,
) -> DataFrame:
    """Build the property table with link columns, training a model first if none is saved."""
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, output_dir)
    links = learn_and_store_links(inputs, store, train_through)
    return _store_properties(inputs, links, store, with_link=True)


def _store_properties(
    inputs: Inputs, links: DataFrame, store: TableStore, with_link: bool = False
) -> DataFrame:
    linked = apply_links(
        inputs.buildings, with_address_details(links, inputs.addresses)
    )
    addressed_buildings = select_addressed_buildings(store.replace("buildings", linked))
    properties = property_rows(addressed_buildings, inputs.table("taxes"), with_link)
    return flatten_properties(
        store.replace("properties", properties, varied=_PER_BUILDING_COLUMNS)
    )


def addressed_footprints(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Return linked footprints with their canonical address and PIN, including unassessed ones."""
    inputs = Inputs(spark, data_dir)
    linked = apply_links(
        inputs.buildings, with_address_details(inputs.links(model), inputs.addresses)
    )
    return flatten_properties(select_addressed_buildings(linked))


def address_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join addresses to tax records, keeping addresses with no building or assessment."""
    inputs = Inputs(spark, data_dir)
    addresses = inputs.addresses.select(
        "gid", "address", *lng_lat(), normalize_parcel_number().alias("pin")
    )
    tax_columns = ("assessment_year", "pass", "property_class", "current_market_value")
    taxes = normalize_pins(inputs.table("taxes")).select(
        "pin", lit(True).alias("assessed"), *tax_columns
    )
    joined = balanced_join(addresses, taxes, ["pin"], "left")
    return joined.select(*addresses.columns, "assessed", *tax_columns).fillna(False)
