"""Read the tax, building and address datasets from their archives."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from parcelweave.functions.points import LNG_LAT_SRID
from parcelweave.functions.text import LATIN1, UTF8
from parcelweave.operators.numbering import with_exclusive_running_total
from parcelweave.operators.skew import lookup_join
from parcelweave.schemas import ADDRESS_ATTRIBUTES, BUILDING_ATTRIBUTES, TAX_FIELDS
from parcelweave.sources.archives import (
    USABLE,
    ColumnBatch,
    UnusableDeliveryError,
    read_usable,
)
from parcelweave.sources.delimited import Parsed, parse_records, split_records
from parcelweave.sources.shapefile import (
    FIELDS_TYPE,
    POINT,
    POLYGON,
    RECORDS_PER_RANGE,
    Layer,
    raw_schema,
    read_dbf_header,
    shape_to_point,
    shape_to_wkb,
    decode_attributes,
)


@dataclass(frozen=True)
class Delivery:
    """Successfully loaded rows, and the unusable archives with their rejection reasons."""

    rows: DataFrame
    unusable_archives: DataFrame


def filter_by_dataset(archives: DataFrame, *datasets: str) -> DataFrame:
    return archives.where(col("dataset").isin(*datasets))


def read_tax_delivery(archives: DataFrame) -> tuple[Parsed, DataFrame]:
    """Return tax records keyed by ``archive_id`` and ``record_no``, and the unusable archives."""

    def read_csv(csv: BinaryIO) -> Iterator[ColumnBatch]:
        return ({"record": records} for records in split_records(csv))

    unpacked = read_usable(
        filter_by_dataset(archives, "taxes"), read_csv, "record binary"
    )
    records_df = unpacked.sound_rows().withColumnRenamed("row_no", "record_no")
    return parse_records(records_df, TAX_FIELDS), unpacked.unusable


def read_building_delivery(archives: DataFrame) -> Delivery:
    """Read building footprints, with their geometry as WKB in ``geom``."""
    layers = _read_layers(
        filter_by_dataset(archives, "buildings"), POLYGON, BUILDING_ATTRIBUTES, LATIN1
    )
    buildings_df = layers.rows.withColumn("geom", shape_to_wkb("shape")).drop("shape")
    return Delivery(buildings_df, layers.unusable_archives)


def read_address_delivery(archives: DataFrame) -> Delivery:
    """Read addresses, with the shapefile's point geometry in ``shape``."""
    layers = _read_layers(
        filter_by_dataset(archives, "addresses"), POINT, ADDRESS_ATTRIBUTES, UTF8
    )
    addresses_df = layers.rows.withColumn(
        "shape", shape_to_point("shape", LNG_LAT_SRID)
    )
    return Delivery(addresses_df, layers.unusable_archives)


def _read_layers(
    archives: DataFrame, shape_type: int, attributes: Mapping[str, str], encoding: str
) -> Delivery:
    """Read the records of all usable layers, assigning a sequential ``gid`` across archives."""

    def read_layer(**members: BinaryIO) -> Iterator[ColumnBatch]:
        layer = Layer(shape_type, **members)
        for start in range(0, layer.header.records, RECORDS_PER_RANGE):
            yield layer.read(start, attributes)

    unpacked = read_usable(archives, read_layer, raw_schema(attributes))
    usable_df = unpacked.audit.where(col("status") == USABLE).select(
        "archive_id", "row_count"
    )
    offsets_df = with_exclusive_running_total(
        usable_df, ["archive_id"], col("row_count"), "rows_before"
    )
    joined_df = lookup_join(unpacked.rows, offsets_df, ["archive_id"])
    gid = (col("rows_before") + col("row_no")).alias("gid")
    decoded_df = decode_attributes(joined_df, attributes, encoding)
    return Delivery(
        decoded_df.select(gid, "archive_id", "record_no", *attributes, "shape"),
        unpacked.unusable,
    )


def read_layer_fields(archives: DataFrame) -> DataFrame:
    """Return each usable layer's ``dataset`` and DBF ``fields`` (empty for an invalid header)."""

    def read_fields(dbf: BinaryIO, **_: BinaryIO) -> Iterator[ColumnBatch]:
        try:
            yield {"fields": [read_dbf_header(dbf).fields]}
        except UnusableDeliveryError:
            yield {"fields": [[]]}

    unpacked = read_usable(
        filter_by_dataset(archives, "buildings", "addresses"),
        read_fields,
        f"fields {FIELDS_TYPE}",
    )
    usable_df = unpacked.audit.where(col("status") == USABLE).select(
        "archive_id", "dataset"
    )
    return unpacked.rows.join(usable_df, "archive_id")
