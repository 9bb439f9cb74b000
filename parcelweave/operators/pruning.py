"""Split oversized blocks without losing any pair that could exceed a confidence threshold.

If a model only penalizes edit distance and geographic distance, a threshold bounds both. For a
learned model with arbitrary weights, it may bound the geographic distance or require equal house
numbers. Records are assigned signatures such that any two within the bounds share at least one.
Each block is then joined on signature, which avoids an all-pairs comparison.
"""

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

from parcelweave.functions.points import cells_within, containing_cell
from parcelweave.operators.blocking import MESSY, Rule, rule_columns
from parcelweave.operators.features import COMPARATORS, EDIT_FEATURES, HOUSE_EDIT_COST
from parcelweave.operators.model import MIN_LOG_ODDS, Classifier

# Thresholds for resolving the best pairs first, as log-odds margins below a perfect match.
_LOG_ODDS_MARGINS = (9.9, 5.9, 1.9, 0.25, 0.03, 0.004)
_ROUNDING_TOLERANCE = 1e-4
_RADII = [0.001 * 2**exponent for exponent in range(12)]
_NEXT_STREET_KM = _RADII[7]
_CELL_RADII = 8
# A blocking grid cell is only worth splitting spatially below this distance bound.
_FINE_KM = 0.005
_FINE_GRIDS = {"cell", "shifted_cell"}
# Sentinel signatures for null values. _ANY joins a messy record with a null to all canonical
# records, and _LACKING joins a canonical record with a null to the messy records that have a value.
_ANY, _LACKING = 0, 1


@dataclass(frozen=True)
class PruningBounds:
    """The maximum distances and the missing values allowed in a pair that exceeds a threshold."""

    km: float
    edits: float
    may_lack_position: bool
    may_lack_text: bool
    same_house: bool = False


def derive_pruning_bounds(
    classifier: Classifier, threshold: float | None
) -> PruningBounds | None:
    """Return the bounds implied by ``threshold``, or None if there are none."""
    if threshold is None or not 0 < threshold < 1:
        return None
    cutoff = math.log(threshold / (1 - threshold)) - _ROUNDING_TOLERANCE
    weights = classifier.weights
    if not _has_only_penalty_weights(classifier):
        km = min(
            (km for km in _RADII if _max_log_odds_beyond(classifier, km) < cutoff),
            default=math.inf,
        )
        same_house = _max_log_odds_house_mismatch(classifier) < cutoff
        return (
            PruningBounds(km, math.inf, True, True, same_house)
            if same_house or km < math.inf
            else None
        )
    max_penalty = max(classifier.intercept - cutoff, _ROUNDING_TOLERANCE)
    return PruningBounds(
        km=max_penalty / -weights["km_distance"],
        edits=max_penalty / -weights["addr_distance"],
        may_lack_position=-weights["km_missing"] < max_penalty,
        may_lack_text=-weights["addr_missing"] < max_penalty,
    )


def next_stricter_threshold(
    classifier: Classifier, threshold: float | None
) -> float | None:
    """Return the next higher threshold that significantly tightens the pruning bounds, if any."""
    if _has_only_penalty_weights(classifier):
        cutoffs = [classifier.intercept - margin for margin in _LOG_ODDS_MARGINS]
    else:
        upper_bounds = _max_log_odds_house_mismatch(classifier), _max_log_odds_beyond(
            classifier, _NEXT_STREET_KM
        )
        cutoffs = sorted(
            bound + 2 * _ROUNDING_TOLERANCE
            for bound in upper_bounds
            if bound < classifier.intercept
        )
    candidates = (1 / (1 + math.exp(min(-cutoff, 700))) for cutoff in cutoffs)
    return next(
        (candidate for candidate in candidates if (threshold or 0) < candidate < 1),
        None,
    )


def best_confidence(
    classifier: Classifier, field_bounds: Mapping[str, Sequence[float]]
) -> float:
    """Return a confidence upper bound for pairs whose distances lie within ``field_bounds``."""
    return 1 / (
        1 + math.exp(-_max_log_odds(classifier, field_bounds) - _ROUNDING_TOLERANCE)
    )


def _max_log_odds_beyond(classifier: Classifier, km: float) -> float:
    field_bounds = {
        field: (comp.of_km(km), comp.limit)
        for field, comp in COMPARATORS.items()
        if comp.of_km
    }
    return _max_log_odds(classifier, field_bounds)


def _max_log_odds_house_mismatch(classifier: Classifier) -> float:
    return _max_log_odds(classifier, {"other_house": [1]})


def _max_log_odds(
    classifier: Classifier, field_bounds: Mapping[str, Sequence[float]]
) -> float:
    """Return the maximum log-odds of any pair within ``field_bounds``, where NaN means missing.

    The log-odds are linear in each distance, so they peak where each is missing or at an extreme.
    """
    feature_spec = classifier.evidence
    weights = classifier.weights
    if any(first == second for first, second in feature_spec.interactions):
        return math.inf
    extremes = (
        field_bounds.get(field, [COMPARATORS[field].limit, 0, math.nan])
        for field in feature_spec.fields
    )
    distance_grid = dict(zip(feature_spec.fields, np.meshgrid(*extremes, sparse=True)))
    log_odds = classifier.intercept
    for field, distance in distance_grid.items():
        distance_term = weights[f"{field}_distance"] * distance
        log_odds = log_odds + np.nan_to_num(
            distance_term, nan=weights[f"{field}_missing"]
        )
    for first, second in feature_spec.interactions:
        product = np.nan_to_num(distance_grid[first] * distance_grid[second])
        log_odds = log_odds + weights[f"{first}_by_{second}"] * product
    return max(float(np.max(log_odds)), MIN_LOG_ODDS)


def _has_only_penalty_weights(classifier: Classifier) -> bool:
    weights = classifier.weights
    return (
        classifier.evidence == EDIT_FEATURES
        and max(weights.values()) <= 0
        and max(weights["addr_distance"], weights["km_distance"]) < 0
    )


def split_blocks(
    entries: DataFrame,
    side: str,
    rules: Sequence[Rule],
    reach: PruningBounds,
    skewed_rule_indexes: Collection[int],
) -> DataFrame:
    """Explode entries to one ``block`` per signature, for the rules at ``skewed_rule_indexes``."""

    def signatures_by_rule(
        signature_fn: Callable[[Rule, PruningBounds, str], Column],
    ) -> Column:
        case_expr = _constant_signature(_ANY)
        for index in sorted(skewed_rule_indexes):
            rule_signatures = signature_fn(rules[index], reach, side)
            case_expr = when(col(f"{side}_rule") == index, rule_signatures).otherwise(
                case_expr
            )
        return case_expr

    signatures_col = f"{side}_signatures"
    return (
        entries.withColumn("place", explode(signatures_by_rule(_spatial_signatures)))
        .withColumn(signatures_col, signatures_by_rule(_text_signatures))
        .withColumn(f"{side}_signature", explode(signatures_col))
        .withColumn("block", xxhash64("block", "place", f"{side}_signature"))
        .drop("place")
    )


def deduplicate_by_first_signature(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs from split blocks, keeping the row for their smallest shared signature."""
    if "messy_signature" not in pairs.columns:
        return pairs
    first_shared = "array_min(array_intersect(messy_signatures, canonical_signatures))"
    return pairs.where(
        f"size(messy_signatures) = 1 OR messy_signature = {first_shared}"
    )


def _constant_signature(signature: int) -> Column:
    return expr(f"array({signature}L)")


@cache
def _spatial_signatures(rule: Rule, reach: PruningBounds, side: str) -> Column:
    is_spatial_rule = "lng" in rule_columns([rule])
    if reach.km == math.inf or (
        reach.km > _FINE_KM and not _FINE_GRIDS.isdisjoint(rule)
    ):
        return _constant_signature(_ANY)
    lng = col(f"{side}_lng")
    lat = col(f"{side}_lat")
    cell_km = _CELL_RADII * reach.km
    if side == MESSY:
        cells = cells_within(lng, lat, reach.km, cell_km)
    else:
        cells = array(containing_cell(lng, lat, cell_km))
    allow_missing = reach.may_lack_position and not is_spatial_rule
    return _null_safe_signatures((lng + lat).isNotNull(), cells, allow_missing, side)


@cache
def _text_signatures(rule: Rule, reach: PruningBounds, side: str) -> Column:
    house = col(f"{side}_house")
    street = col(f"{side}_street")
    if reach.same_house and "house" not in rule:
        return _null_safe_signatures(
            house.isNotNull(), array(xxhash64(house)), True, side
        )
    if reach.edits < 1:
        signatures = array(xxhash64(house, street))
    elif "house" in rule or reach.edits >= 2 * HOUSE_EDIT_COST + 1:
        return _constant_signature(_ANY)
    elif reach.edits < HOUSE_EDIT_COST + 1:
        # The house numbers are equal, or they are one edit apart and the streets are equal.
        signatures = array_append(_one_edit_signatures(house, street), xxhash64(house))
    else:
        # The house numbers are at most one edit apart, or the streets are equal.
        signatures = array_append(_one_edit_signatures(house), xxhash64(lit(0), street))
    allow_missing = reach.may_lack_text and not {"house", "street"} <= set(
        rule_columns([rule])
    )
    return _null_safe_signatures(
        house.isNotNull() & street.isNotNull(), signatures, allow_missing, side
    )


def _one_edit_signatures(text: Column, *extra_keys: Column) -> Column:
    """Hash ``text`` and each of its single-character deletions together with ``extra_keys``.

    Strings one edit apart become equal after deleting at most one character from each.
    """

    def hash_deletion(index: Column) -> Column:
        return xxhash64(concat(left(text, index), substr(text, index + 2)), *extra_keys)

    return array_distinct(transform(sequence(lit(0), length(text)), hash_deletion))


def _null_safe_signatures(
    has_value: Column, signatures: Column, allow_missing: bool, side: str
) -> Column:
    if not allow_missing:
        return when(has_value, signatures)
    if side == MESSY:
        return when(
            has_value, concat(signatures, _constant_signature(_LACKING))
        ).otherwise(_constant_signature(_ANY))
    return concat(
        when(has_value, signatures).otherwise(_constant_signature(_LACKING)),
        _constant_signature(_ANY),
    )
