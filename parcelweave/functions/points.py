"""Points as ``struct<x, y, srid>`` (x is longitude or easting), and great-circle distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    cos,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    regexp_extract,
    sin,
    sqrt,
    struct,
    when,
    xxhash64,
)

from parcelweave.functions.text import DECIMAL_NUMBER

LNG_LAT_SRID = 4326
EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)

_POINT_TEXT = rf"(?i)^\s*POINT\s*\(\s*({DECIMAL_NUMBER})\s+({DECIMAL_NUMBER})\s*\)\s*\z"

# Near a pole, a distance can span more longitude than along the parallel, by up to this factor.
_POLAR_MARGIN = 1.2
MIN_CELL_RADII = 2 * _POLAR_MARGIN


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities. Relies on Spark ordering NaN above all other values."""
    return F.abs(value) < math.inf


def make_point(x: Column, y: Column, srid: int | Column) -> Column:
    """Return a point struct, or null if either coordinate is null."""
    point = struct(x.alias("x"), y.alias("y"), lit(srid).alias("srid"))
    return when(x.isNotNull() & y.isNotNull(), point)


def point_or_origin(x: Column, y: Column, srid: int) -> Column:
    """Return a point struct, defaulting to (0, 0) if either coordinate is null."""
    return coalesce(make_point(x, y, srid), make_point(lit(0.0), lit(0.0), srid))


def lng_lat(point_col: str = "latlng") -> list[Column]:
    """Extract the coordinates of a point column as the columns ``lng`` and ``lat``."""
    return [col(point_col)["x"].alias("lng"), col(point_col)["y"].alias("lat")]


def point_to_text(x: Column, y: Column) -> Column:
    """Well-known text such as ``POINT(-87.6 41.9)``, in full; null unless both are finite."""
    coords = concat_ws(" ", x.cast("string"), y.cast("string"))
    return when(is_finite(x) & is_finite(y), concat(lit("POINT("), coords, lit(")")))


def point_from_text(wkt: Column, srid: int) -> Column:
    """Parse WKT, returning null for anything other than a 2D point."""
    x, y = (
        regexp_extract(wkt, _POINT_TEXT, group).try_cast("double") for group in (1, 2)
    )
    return make_point(x, y, srid)


def mean_position(lng_col: str = "lng", lat_col: str = "lat") -> list[Column]:
    """Return aggregate expressions for a group's centroid, ignoring null coordinates."""
    return [avg(lng_col).alias("lng"), avg(lat_col).alias("lat")]


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)


def _arc_km(haversine: Column) -> Column:
    return 2 * EARTH_RADIUS_KM * asin(least(sqrt(haversine), lit(1.0)))


def haversine_km(lng1: Column, lat1: Column, lng2: Column, lat2: Column) -> Column:
    """Return the great-circle distance between two points, or null if any coordinate is null."""
    lng_term = cos(radians(lat1)) * cos(radians(lat2)) * _haversine(lng2 - lng1)
    has_coords = (lng1 + lat1 + lng2 + lat2).isNotNull()
    return when(has_coords, _arc_km(_haversine(lat2 - lat1) + lng_term))


def min_km_to_box(
    lng: Column, lat: Column, west: Column, south: Column, east: Column, north: Column
) -> Column:
    """Return a lower bound on the distance from a point to a bounding box."""
    hav_lat = _haversine(greatest(south - lat, lat - north, lit(0.0)))
    hav_lng = when(lng.between(west, east), 0.0).otherwise(
        least(_haversine(lng - west), _haversine(lng - east))
    )
    min_cos_lat = cos(radians(greatest(F.abs(south), F.abs(north))))
    return _arc_km(hav_lat + cos(radians(lat)) * min_cos_lat * hav_lng)


def _search_cell(
    lng: Column, lat: Column, cell_km: float, north_offset: float, east_offset: float
) -> Column:
    """Return the grid cell id of a point after offsetting it by the given fractions of a cell.

    The grid splits the globe into latitude bands, and each band into columns at least ``cell_km``
    wide. Columns wrap around, so the antimeridian and the poles need no special handling.
    """
    cell_degrees = cell_km / KM_PER_DEGREE
    band = floor(lat / cell_degrees + north_offset)
    max_abs_lat = least((F.abs(band + 0.5) + 1) * cell_degrees, lit(90.0))
    num_cols = greatest(floor(cos(radians(max_abs_lat)) * (360 / cell_degrees)), lit(1))
    return xxhash64(band, pmod(floor(lng / 360 * num_cols + east_offset), num_cols))


def containing_cell(lng: Column, lat: Column, cell_km: float) -> Column:
    """Return the id of the grid cell that contains a point."""
    return _search_cell(lng, lat, cell_km, 0.0, 0.0)


def cells_within(lng: Column, lat: Column, radius_km: float, cell_km: float) -> Column:
    """Return one to four cell ids covering the ``containing_cell`` of every point in the radius."""
    if cell_km < MIN_CELL_RADII * radius_km:
        raise ValueError(
            f"cells must be at least {MIN_CELL_RADII} times as wide as the radius"
        )
    offset = _POLAR_MARGIN * radius_km / cell_km
    corners = [
        (north, east) for north in (-offset, offset) for east in (-offset, offset)
    ]
    return array_distinct(
        array(*(_search_cell(lng, lat, cell_km, *c) for c in corners))
    )
