"""Prepare the footprint and address layers and convert both to the linking input schema."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, raise_error, when

from parcelweave.functions.points import (
    LNG_LAT_SRID,
    lng_lat,
    make_point,
    point_or_origin,
)
from parcelweave.functions.projection import (
    ILLINOIS_EAST,
    TransverseMercator,
    with_lng_lat,
)
from parcelweave.functions.text import stored_length
from parcelweave.operators.validation import require_columns
from parcelweave.schemas import (
    BUILDING_ADDRESS_PARTS,
    BUILDING_ADDRESS_WIDTH,
    BUILDING_CITY,
    CANONICAL_ADDRESS_PARTS,
    CANONICAL_ADDRESS_WIDTH,
)

_CONVERTED_COLUMNS = ("_lng", "_lat")


def prepare_building_layer(
    buildings: DataFrame,
    strict: bool = False,
    plane: TransverseMercator = ILLINOIS_EAST,
    city: str = BUILDING_CITY,
) -> DataFrame:
    """Add ``address``, ``too_long``, the points ``stateplane`` and ``latlng``, and ``geom_srid``.

    With ``strict``, an address over its declared width fails the job instead of being flagged.
    """
    df = with_lng_lat(
        buildings, col("x_coord"), col("y_coord"), plane, _CONVERTED_COLUMNS
    )
    return df.withColumns(_building_columns(strict, plane.srid, city)).drop(
        *_CONVERTED_COLUMNS
    )


def prepare_address_layer(addresses: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``address``, ``too_long`` and the point ``latlng``, which is (0, 0) where unknown."""
    return addresses.withColumns(_address_point_columns(strict))


@cache
def _building_columns(strict: bool, srid: int, city: str) -> dict[str, Column]:
    address = concat_ws(" ", *BUILDING_ADDRESS_PARTS, lit(city))
    return _validated_address_columns(address, BUILDING_ADDRESS_WIDTH, strict) | {
        "geom_srid": lit(srid),
        "stateplane": make_point(col("x_coord"), col("y_coord"), srid),
        "latlng": make_point(*map(col, _CONVERTED_COLUMNS), LNG_LAT_SRID),
    }


@cache
def _address_point_columns(strict: bool) -> dict[str, Column]:
    address = concat_ws(" ", *CANONICAL_ADDRESS_PARTS)
    return _validated_address_columns(address, CANONICAL_ADDRESS_WIDTH, strict) | {
        "latlng": point_or_origin(col("longitude"), col("latitude"), LNG_LAT_SRID)
    }


def _validated_address_columns(
    address: Column, width: int, strict: bool
) -> dict[str, Column]:
    too_long = stored_length(address) > width
    if strict:
        error = raise_error(concat(lit(f"address over {width} characters: "), address))
        address = when(too_long, error).otherwise(address)
    return {"address": address, "too_long": too_long}


def to_link_records(
    layer: DataFrame, role: str, *extra_cols: Column | str, city: str = BUILDING_CITY
) -> DataFrame:
    """Select ``gid, address, lng, lat`` from a prepared layer, replacing placeholders with null.

    A city name alone does not identify a building, and records defaulted to (0, 0) would otherwise
    look like close neighbors. Coordinates come from ``lng`` and ``lat``, or else from ``latlng``.
    """
    position = ("lng", "lat") if {"lng", "lat"} <= set(layer.columns) else ("latlng",)
    require_columns(layer, ("gid", "address", *position), role)
    return layer.select("gid", *_nullify_placeholders(position, city), *extra_cols)


@cache
def _nullify_placeholders(position: tuple[str, ...], city: str) -> list[Column]:
    lng, lat = lng_lat() if "latlng" in position else map(col, position)
    has_valid_coords = (
        lng.between(-180, 180) & lat.between(-90, 90) & ((lng != 0) | (lat != 0))
    )
    return [
        when(~col("address").isin("", city), col("address")).alias("address"),
        when(has_valid_coords, lng).alias("lng"),
        when(has_valid_coords, lat).alias("lat"),
    ]


def to_text_link_records(df: DataFrame, column: str) -> DataFrame:
    """Convert distinct strings to link records, with the string as id and null coordinates."""
    null_coord = lit(None).cast("double")
    return df.select(
        col(column).alias("gid"),
        col(column).alias("address"),
        null_coord.alias("lng"),
        null_coord.alias("lat"),
    )
