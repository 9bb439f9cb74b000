"""Transverse Mercator projection using the Krueger series, accurate to well under a micrometer.

See Karney, "Transverse Mercator with an accuracy of a few nanometers", J. Geodesy 85 (2011).
The forward and inverse transforms are short chains of steps that take a ``maths`` backend: Spark
SQL functions for columns, or NumPy for outline vertices.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, when

# Series coefficients: one row per harmonic, one column per power of the third flattening.
_SPHERE_TO_PLANE = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_PLANE_TO_SPHERE = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360),
    (0, -1 / 48, -1 / 15, 437 / 1440),
    (0, 0, -17 / 480, 37 / 840),
    (0, 0, 0, -4397 / 161280),
)
_GEODETIC_TO_CONFORMAL = (
    (-2, 2 / 3, 4 / 3, -82 / 45, 32 / 45),
    (0, 5 / 3, -16 / 15, -13 / 9, 904 / 315),
    (0, 0, -26 / 15, 34 / 21, 8 / 5),
    (0, 0, 0, 1237 / 630, -12 / 5),
    (0, 0, 0, 0, -734 / 315),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45, 2704 / 315),
    (0, 0, 56 / 15, -136 / 35, -1262 / 105),
    (0, 0, 0, 4279 / 630, -332 / 35),
    (0, 0, 0, 0, 4174 / 315),
)

# The series lose accuracy beyond this distance from the central meridian.
_MAX_DEGREES_OFF_CENTER = 30.0
_METERS_PER_US_FOOT = 1200 / 3937


@dataclass(frozen=True)
class TransverseMercator:
    """A projected coordinate reference system (CRS). Angles are in degrees and lengths in meters,
    except for ``extent``, the valid range of both coordinates in CRS units."""

    srid: int
    origin_lat: float
    origin_lng: float
    scale: float
    false_easting: float
    false_northing: float
    meters_per_unit: float = 1.0
    extent: tuple[float, float] = (-1e8, 1e8)
    semi_major_axis: float = 6378137.0
    inverse_flattening: float = 298.257222101

    def vertices_to_lng_lat(self, vertices: np.ndarray) -> np.ndarray:
        """Unproject ``(x, y)`` rows like ``with_lng_lat``, returning NaN instead of null."""
        is_valid = ((vertices >= self.extent[0]) & (vertices <= self.extent[1])).all(
            axis=1
        )
        coords = np.where(is_valid, vertices.T, np.nan)
        for step in self.inverse_steps():
            coords = step(*coords, np)
        return np.column_stack(coords)

    def vertices_to_plane(self, positions: np.ndarray) -> np.ndarray:
        """Project ``(lng, lat)`` rows like ``with_plane_point``, returning NaN instead of null."""
        coords = np.where(self.reaches(positions[:, 0]), positions.T, np.nan)
        for step in self.forward_steps():
            coords = step(*coords, np)
        return np.column_stack(coords)

    def reaches(self, lng):
        """Test whether longitudes are close enough to the central meridian to be projected."""
        limit = _MAX_DEGREES_OFF_CENTER
        return (lng - self.origin_lng + limit + 360) % 360 <= 2 * limit

    def forward_steps(self) -> tuple[Callable, ...]:
        return (
            self._from_degrees,
            _project_spherical,
            self._warp(_SPHERE_TO_PLANE),
            self._to_units,
        )

    def inverse_steps(self) -> tuple[Callable, ...]:
        return (
            self._from_units,
            self._warp(_PLANE_TO_SPHERE),
            _unproject_spherical,
            self._to_degrees,
        )

    @property
    def _third_flattening(self) -> float:
        return 1 / (2 * self.inverse_flattening - 1)

    @property
    def _meters_per_radian(self) -> float:
        n = self._third_flattening
        return self.scale * self.semi_major_axis / (1 + n) * (1 + n**2 / 4 + n**4 / 64)

    @property
    def _equator_northing(self) -> float:
        _, conformal_lat = self._from_degrees(self.origin_lng, self.origin_lat, math)
        _, north = self._warp(_SPHERE_TO_PLANE)(0.0, conformal_lat, math)
        return self.false_northing - north * self._meters_per_radian

    def _harmonics(self, series: Sequence[Sequence[float]]) -> list[tuple[int, float]]:
        n = self._third_flattening
        return [
            (2 * harmonic, sum(coeff * n**power for power, coeff in enumerate(row, 1)))
            for harmonic, row in enumerate(series, 1)
        ]

    def _shift_latitude(self, lat, series, maths):
        return sum((c * maths.sin(k * lat) for k, c in self._harmonics(series)), lat)

    def _warp(self, series: Sequence[Sequence[float]]) -> Callable:
        terms = self._harmonics(series)

        def apply_series(east, north, maths):
            return (
                sum(
                    (c * maths.cos(k * north) * maths.sinh(k * east) for k, c in terms),
                    east,
                ),
                sum(
                    (c * maths.sin(k * north) * maths.cosh(k * east) for k, c in terms),
                    north,
                ),
            )

        return apply_series

    def _from_units(self, x, y, maths):
        return (
            (x * self.meters_per_unit - self.false_easting) / self._meters_per_radian,
            (y * self.meters_per_unit - self._equator_northing)
            / self._meters_per_radian,
        )

    def _to_units(self, east, north, maths):
        return (
            (east * self._meters_per_radian + self.false_easting)
            / self.meters_per_unit,
            (north * self._meters_per_radian + self._equator_northing)
            / self.meters_per_unit,
        )

    def _from_degrees(self, lng, lat, maths):
        conformal_lat = self._shift_latitude(
            maths.radians(lat), _GEODETIC_TO_CONFORMAL, maths
        )
        return maths.radians(lng - self.origin_lng), conformal_lat

    def _to_degrees(self, off_center, conformal_lat, maths):
        lat = self._shift_latitude(conformal_lat, _CONFORMAL_TO_GEODETIC, maths)
        return maths.degrees(off_center) + self.origin_lng, maths.degrees(lat)


def _project_spherical(off_center, lat, maths):
    east = maths.atanh(maths.cos(lat) * maths.sin(off_center))
    return east, maths.atan2(maths.sin(lat), maths.cos(lat) * maths.cos(off_center))


def _unproject_spherical(east, north, maths):
    off_center = maths.atan2(maths.sinh(east), maths.cos(north))
    return off_center, maths.asin(maths.sin(north) / maths.cosh(east))


def with_lng_lat(
    df: DataFrame,
    x: Column,
    y: Column,
    plane: TransverseMercator,
    names: tuple[str, str] = ("lng", "lat"),
) -> DataFrame:
    """Add longitude and latitude columns, null if x or y is null, NaN or outside the extent."""
    is_valid = x.between(*plane.extent) & y.between(*plane.extent)
    stages = _column_stages(TransverseMercator.inverse_steps, plane, names)
    return _with_stages(df, [(when(is_valid, x), when(is_valid, y)), *stages], names)


def with_plane_point(
    df: DataFrame,
    lng: Column,
    lat: Column,
    plane: TransverseMercator,
    names: tuple[str, str] = ("x", "y"),
) -> DataFrame:
    """Add projected coordinate columns, null for points too far from the central meridian."""
    is_valid = plane.reaches(lng)
    stages = _column_stages(TransverseMercator.forward_steps, plane, names)
    return _with_stages(
        df, [(when(is_valid, lng), when(is_valid, lat)), *stages], names
    )


@cache
def _column_stages(
    steps_of: Callable, plane: TransverseMercator, names: tuple[str, str]
) -> list[Sequence[Column]]:
    return [step(*map(col, names), F) for step in steps_of(plane)]


def _with_stages(
    df: DataFrame, stages: Sequence[Sequence[Column]], names: tuple[str, str]
) -> DataFrame:
    """Compute two columns in stages, each using the output of the previous stage.

    Predicate pushdown would inline all stages into one huge expression. The last stage therefore
    uses a generator, which blocks pushdown of filters on its output.
    """
    *earlier_stages, last_stage = stages
    for stage in earlier_stages:
        df = df.withColumns(dict(zip(names, stage)))
    other_cols = (name for name in df.columns if name not in names)
    return df.select(*other_cols, stack(lit(1), *last_stage).alias(*names))


# NAD83 Illinois East in US feet, the source CRS of the footprint layer.
ILLINOIS_EAST = TransverseMercator(
    srid=97634,
    origin_lat=36 + 40 / 60,
    origin_lng=-(88 + 20 / 60),
    scale=0.999975,
    false_easting=300_000.0,
    false_northing=0.0,
    meters_per_unit=_METERS_PER_US_FOOT,
    extent=(0.0, 2_000_000.0),
)
# NAD83 UTM zone 16 north in meters, and NAD83 Indiana West in US feet.
UTM_16_NORTH = TransverseMercator(26916, 0.0, -87.0, 0.9996, 500_000.0, 0.0)
INDIANA_WEST = TransverseMercator(
    2966, 37.5, -(87 + 5 / 60), 0.999966667, 900_000.0, 250_000.0, _METERS_PER_US_FOOT
)
BUILDINGS_SRID = ILLINOIS_EAST.srid

_CRS_REGISTRY = {
    plane.srid: plane for plane in (ILLINOIS_EAST, UTM_16_NORTH, INDIANA_WEST)
}


def register_crs(plane: TransverseMercator) -> None:
    """Register ``plane`` for lookup by SRID. Raise if the SRID already maps to a different CRS."""
    plane = replace(plane, extent=tuple(plane.extent))
    if _CRS_REGISTRY.setdefault(plane.srid, plane) != plane:
        raise ValueError(f"SRID {plane.srid} has another definition already")


def coordinate_system(srid: int) -> TransverseMercator:
    if srid not in _CRS_REGISTRY:
        raise ValueError(
            f"SRID {srid} is not registered, only {sorted(_CRS_REGISTRY)} are"
        )
    return _CRS_REGISTRY[srid]
