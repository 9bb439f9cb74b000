"""Compute model features for record pairs."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    levenshtein,
    lit,
    upper,
    when,
)

from parcelweave.functions.alignment import (
    gap_cost,
    gap_distance,
    least_gap_distance,
    normalize_by_length,
    total_gap_cost,
)
from parcelweave.functions.points import KM_PER_DEGREE, haversine_km
from parcelweave.operators.blocking import CANONICAL, MESSY
from parcelweave.operators.standardize import COMPONENTS

# A wrong digit in a house number means a different house; a wrong letter in a street is a typo.
HOUSE_EDIT_COST = 2
# The distance that normalizes to 0.5, roughly the width of a lot.
_NEIGHBORING_KM = 0.01
# The gap distance between an empty string and a single character.
_MAX_GAP_DISTANCE = 2.0
_FULL_ADDRESS_COLUMNS = ("address", *COMPONENTS)


@dataclass(frozen=True)
class Comparator:
    """A non-negative ``distance`` that takes the messy ``columns``, then the canonical ones.

    ``at_least`` and ``at_most`` are optional cheap lower and upper bounds for an expensive
    distance, and ``limit`` is its maximum value. For spatial comparators, ``of_km`` expresses the
    distance as an increasing function of kilometers. The distance is missing if any ``needed``
    column is null; by default, all ``columns`` are required.
    """

    columns: tuple[str, ...]
    distance: Callable[..., Column]
    at_least: Callable[..., Column] | None = None
    at_most: Callable[..., Column] | None = None
    limit: float = 1e9
    of_km: Callable | None = None
    needed: tuple[str, ...] = ()

    def missing(self) -> Column:
        required_columns = _columns_for_both_sides(self.needed or self.columns)
        return expr(" OR ".join(f"{name} IS NULL" for name in required_columns))

    def measure(self, bound_fn: Callable[..., Column] | None = None) -> Column:
        """Return a pair's distance or the given bound on it, or 0 if a required input is null."""
        value = (bound_fn or self.distance)(
            *map(col, _columns_for_both_sides(self.columns))
        )
        return when(self.missing(), 0).otherwise(value)


def _columns_for_both_sides(columns: tuple[str, ...]) -> list[str]:
    return [f"{side}_{name}" for side in (MESSY, CANONICAL) for name in columns]


def _address_edit_distance(
    house: Column, street: Column, to_house: Column, to_street: Column
) -> Column:
    return HOUSE_EDIT_COST * _edit_distance(house, to_house) + _edit_distance(
        street, to_street
    )


def _edit_distance(left: Column, right: Column) -> Column:
    return when(left == right, 0).otherwise(levenshtein(left, right))


def _address_edit_lower_bound(
    house: Column, street: Column, to_house: Column, to_street: Column
) -> Column:
    return HOUSE_EDIT_COST * _differs(house, to_house) + _differs(street, to_street)


def _differs(left: Column, right: Column) -> Column:
    return (left != right).cast("int")


def _km_north_south(
    _lng: Column, lat: Column, _to_lng: Column, to_lat: Column
) -> Column:
    return F.abs(lat - to_lat) * KM_PER_DEGREE


def _normalize_distance(km):
    """Scale a distance to [0, 1) so that a misplaced point cannot outweigh the text features."""
    return 1 - _NEIGHBORING_KM / (km + _NEIGHBORING_KM)


def _gap_distance_comparator(column: str) -> Comparator:
    def lower_bound(left: Column, right: Column) -> Column:
        return normalize_by_length(2 * _differs(left, right), left, right)

    def upper_bound(left: Column, right: Column) -> Column:
        # Substituting the entire shorter string, with a gap for the rest, costs total length + 1.
        return _differs(left, right) + normalize_by_length(
            _differs(left, right), left, right
        )

    return Comparator(
        (column,), gap_distance, lower_bound, upper_bound, _MAX_GAP_DISTANCE
    )


def _full_address_distance(*values: Column) -> Column:
    """Compare the components present on both sides, or the full text if either street is null."""
    left, right = (
        dict(zip(_FULL_ADDRESS_COLUMNS, values[offset:]))
        for offset in (0, len(_FULL_ADDRESS_COLUMNS))
    )
    is_parsed = left["street"].isNotNull() & right["street"].isNotNull()
    components = [(when(is_parsed, left[name]), right[name]) for name in COMPONENTS]
    texts = [when(~is_parsed, upper(side["address"])) for side in (left, right)]
    cost = total_gap_cost(components) + coalesce(gap_cost(*texts), lit(0))
    length = sum(
        coalesce(F.length(a) + F.length(b), lit(0)) for a, b in (*components, texts)
    )
    return cost / greatest(length, lit(1))


ADDRESS_FIELDS = ("house", "direction", "street", "street_type")
COMPARATORS = {
    "addr": Comparator(
        ("house", "street"), _address_edit_distance, at_least=_address_edit_lower_bound
    ),
    "km": Comparator(
        ("lng", "lat"), haversine_km, at_least=_km_north_south, of_km=lambda km: km
    ),
    "separation": Comparator(
        ("lng", "lat"),
        lambda *coords: _normalize_distance(haversine_km(*coords)),
        limit=1,
        of_km=_normalize_distance,
    ),
    "other_house": Comparator(("house",), _differs, limit=1),
    **{field: _gap_distance_comparator(field) for field in (*ADDRESS_FIELDS, "unit")},
    "whole_address": Comparator(
        _FULL_ADDRESS_COLUMNS,
        _full_address_distance,
        at_least=lambda *_: lit(0.0),
        at_most=lambda *_: lit(_MAX_GAP_DISTANCE),
        limit=_MAX_GAP_DISTANCE,
        needed=("address",),
    ),
}


@dataclass(frozen=True)
class FeatureSpec:
    """The ``COMPARATORS`` and pairwise interaction terms that a model uses.

    Each field produces the features ``<field>_distance`` and ``<field>_missing``. If either record
    lacks a required input, the flag is 1 and the distance is 0, so every pair can be scored.
    """

    fields: tuple[str, ...]
    interactions: tuple[tuple[str, str], ...] = ()

    def __post_init__(self):
        if unknown := set(self.fields) - COMPARATORS.keys():
            raise ValueError(f"no comparator for {sorted(unknown)}")
        if unknown := set().union(*self.interactions) - set(self.fields):
            raise ValueError(
                f"interactions name fields that are not compared: {sorted(unknown)}"
            )

    @property
    def columns(self) -> list[str]:
        """The record columns required to compute the features."""
        return sorted(
            {name for field in self.fields for name in COMPARATORS[field].columns}
        )

    @property
    def features(self) -> list[str]:
        return [
            *(f"{field}_distance" for field in self.fields),
            *(f"{first}_by_{second}" for first, second in self.interactions),
            *(f"{field}_missing" for field in self.fields),
        ]

    def add_to(self, pairs: DataFrame) -> DataFrame:
        """Add the ``features`` columns, which are never null."""
        feature_exprs = {}
        for field in self.fields:
            feature_exprs[f"{field}_distance"] = COMPARATORS[field].measure()
            feature_exprs[f"{field}_missing"] = COMPARATORS[field].missing().cast("int")
        return self._with_products(pairs.withColumns(feature_exprs))

    def moved_apart(self, features_df: DataFrame, km: Column) -> DataFrame:
        """Recompute features as if each pair were ``km`` apart. Missing positions stay missing."""
        spatial_exprs = {
            f"{field}_distance": when(col(f"{field}_missing") == 1, 0).otherwise(
                distance_fn(km)
            )
            for field in self.fields
            if (distance_fn := COMPARATORS[field].of_km)
        }
        return self._with_products(features_df.withColumns(spatial_exprs))

    def _with_products(self, features_df: DataFrame) -> DataFrame:
        interaction_exprs = {
            f"{first}_by_{second}": expr(f"{first}_distance * {second}_distance")
            for first, second in self.interactions
        }
        return features_df.withColumns(interaction_exprs)

    def add_bounds_to(
        self, pairs: DataFrame, upper_bound_features: Collection[str]
    ) -> DataFrame:
        """Add cheap feature bounds: upper for ``upper_bound_features``, lower for the rest.

        Gap distances get a tighter lower bound if both records have a ``<field>_letters`` mask.
        """

        def compute_bound(field: str, bound_type: str) -> Column:
            comparator = COMPARATORS[field]
            mask_columns = _columns_for_both_sides((f"{field}_letters",))
            if bound_type == "at_least" and set(mask_columns) <= set(pairs.columns):
                return comparator.measure(
                    partial(least_gap_distance, masks=list(map(col, mask_columns)))
                )
            return comparator.measure(getattr(comparator, bound_type))

        factors = {f"{field}_distance": (field,) for field in self.fields}
        factors |= {"_by_".join(fields): fields for fields in self.interactions}
        bound_specs, feature_exprs = {}, {}
        for name, fields in factors.items():
            bound_type = "at_most" if name in upper_bound_features else "at_least"
            feature_exprs[name] = expr(
                " * ".join(f"{field}_{bound_type}" for field in fields)
            )
            bound_specs |= {
                f"{field}_{bound_type}": (field, bound_type) for field in fields
            }
        bound_exprs = {name: compute_bound(*spec) for name, spec in bound_specs.items()}
        missing_flags = {
            f"{name}_missing": COMPARATORS[name].missing().cast("int")
            for name in self.fields
        }
        return (
            pairs.withColumns(bound_exprs)
            .withColumns(feature_exprs | missing_flags)
            .drop(*bound_exprs)
        )


def _with_position_interactions(fields: tuple[str, ...]) -> FeatureSpec:
    return FeatureSpec(
        (*fields, "separation"), tuple((field, "separation") for field in fields)
    )


EDIT_FEATURES = FeatureSpec(("addr", "km"), (("addr", "km"),))
COMPONENT_FEATURES = FeatureSpec(
    (*ADDRESS_FIELDS, "km"), tuple((field, "km") for field in ADDRESS_FIELDS)
)
TEXT_FEATURES = FeatureSpec(("other_house", *ADDRESS_FIELDS))
POSITION_FEATURES = FeatureSpec(("separation",))
TEXT_AND_POSITION_FEATURES = _with_position_interactions(TEXT_FEATURES.fields)
WHOLE_ADDRESS_FEATURES = _with_position_interactions(
    (*TEXT_FEATURES.fields, "unit", "whole_address")
)
