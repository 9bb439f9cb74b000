"""Similarity-based candidate generation for when the blocking rules produce too many pairs.

A rule such as "same direction and street type" pairs a fixed fraction of both tables, but a trained
classifier only scores records highly if they share a house number or are close together. Dedicated
block keys find those pairs, and the model weights give an upper bound on the score of all others.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnull,
    lit,
    nullif,
    size,
    when,
    xxhash64,
)

from parcelweave.functions import with_pushdown_barrier
from parcelweave.functions.alignment import least_gap_distance, letter_mask
from parcelweave.functions.points import cells_within, containing_cell
from parcelweave.operators.blocking import CANONICAL, MESSY, as_side
from parcelweave.operators.features import COMPARATORS
from parcelweave.operators.model import Classifier
from parcelweave.operators.pruning import best_confidence
from parcelweave.operators.skew import materialize_if_large, prefilter_by_keys

# Pair types: same house number and street, same house number only, and all others.
_SAME_TEXT, _SAME_HOUSE, _OTHER = range(3)
# Initial search radii for any pair, and for pairs with the same house number.
_NEAR_KM = (0.004, 0.008, 0.012, 0.016, 0.024, 0.032, 0.048)
_SAME_HOUSE_KM = 0.25
# Longer street names get a street distance lower bound of zero.
_MAX_STREET_LENGTH = 64
# Number of street distance steps between 0 and 1 at which score upper bounds are precomputed.
_STREET_STEPS = 40
# Gap distance between a one-character and a two-character string with nothing in common.
_MAX_GAP_UNLESS_BLANK = 4 / 3
_MISSING_HOUSE_BOUNDS = {"house": [math.nan], "other_house": [math.nan]}


@dataclass(frozen=True)
class SimilarityBlocker:
    """Builds block keys for similar records and bounds the ``classifier`` score of other pairs.

    A pair is *close* if it shares a house number and street, is within ``km``, or is a *neighbor*
    pair (same house number within ``_SAME_HOUSE_KM``). Score bounds are tighter when
    ``blank_houses`` is false. With ``neighbors_seen``, ``close_entries`` omits the neighbor keys.
    """

    classifier: Classifier
    km: float
    blank_houses: bool
    neighbors_seen: bool = False

    @classmethod
    def under(
        cls, classifier: Classifier, threshold: float | None, blank_houses: bool = True
    ) -> Self | None:
        """Build a blocker with the smallest ``km`` for ``threshold``, or None if not applicable."""
        evidence = classifier.evidence
        uses_house = not {"house", "other_house"}.isdisjoint(evidence.fields)
        if not threshold or not (
            uses_house
            and "street" in evidence.fields
            or evidence.columns == ["lat", "lng"]
        ):
            return None
        blockers = [cls(classifier, km, blank_houses) for km in _NEAR_KM]
        return next(
            (b for b in blockers if b.best_elsewhere() < threshold), blockers[-1]
        )

    @property
    def knows_neighbors(self) -> bool:
        return self._reads("house") and self._reads("lng")

    def neighbor_entries(self, records: DataFrame, side: str) -> DataFrame:
        """Build block entries that cover all neighbor pairs."""
        return _to_block_entries(self._keyed(records, side, _SAME_HOUSE), side)

    def neighbors_only(self, joined: DataFrame) -> DataFrame:
        """Prefilter joined ``neighbor_entries`` by latitude difference and house number."""
        return self.close_enough(joined).where(f"{MESSY}_house = {CANONICAL}_house")

    def near_houseless(self, queries: DataFrame, targets: DataFrame) -> DataFrame:
        """Return a superset of the queries within ``km`` of a target with no house number."""
        lng = col("lng")
        lat = col("lat")
        cell_km = 3 * self.km
        queries, targets = (
            df.dropna(subset=["lng", "lat"]) for df in (queries, targets)
        )
        nearby_cell = explode(cells_within(lng, lat, self.km, cell_km))
        cells = targets.where("house IS NULL").select(nearby_cell)
        keyed = queries.withColumn(
            "cell", with_pushdown_barrier(containing_cell(lng, lat, cell_km))
        )
        return prefilter_by_keys(keyed, "cell", cells).drop("cell")

    def close_entries(self, records: DataFrame, side: str) -> DataFrame:
        """Build block entries that cover all close pairs not yet compared."""
        enabled = {
            _SAME_TEXT: self._reads("house"),
            _OTHER: self._reads("lng"),
            _SAME_HOUSE: self.knows_neighbors and not self.neighbors_seen,
        }
        # Computing the keys for all pair types in one select exceeds the JVM's code size limit.
        dfs = (
            self._keyed(records, side, pair_type)
            for pair_type in enabled
            if enabled[pair_type]
        )
        return _to_block_entries(reduce(DataFrame.union, dfs), side)

    def _keyed(self, records: DataFrame, side: str, pair_type: int) -> DataFrame:
        """Explode records into one row per block ``key`` for the given pair type."""
        house, street, lng, lat = map(col, ("house", "street", "lng", "lat"))

        def cell_keys(km: float, radii_per_cell: int) -> Column:
            if side == MESSY:
                return cells_within(lng, lat, km, radii_per_cell * km)
            return array(containing_cell(lng, lat, radii_per_cell * km))

        def explode_keys(keys: Column, *required_cols: str) -> DataFrame:
            df = records.where(
                " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
            )
            df = df.select(
                "*", lit(pair_type).alias("rule"), explode(keys).alias("key")
            )
            return (
                df
                if pair_type == _OTHER
                else df.withColumn("key", xxhash64("key", house))
            )

        if pair_type == _SAME_TEXT:
            return explode_keys(array(xxhash64(street)), "house", "street")
        if pair_type == _SAME_HOUSE:
            return explode_keys(cell_keys(_SAME_HOUSE_KM, 12), "house", "lng", "lat")
        return explode_keys(cell_keys(self.km, 5), "lng", "lat")

    def close_enough(self, joined: DataFrame) -> DataFrame:
        """Drop joined ``close_entries`` whose latitude difference rules out a close pair."""
        if not self._reads("lng"):
            return joined
        pair_type = col("messy_rule")
        metric = COMPARATORS["km"]
        max_km = when(pair_type == _OTHER, self.km).otherwise(_SAME_HOUSE_KM)
        return joined.where(
            (pair_type == _SAME_TEXT) | (metric.measure(metric.at_least) <= max_km)
        )

    def house_entries(self, queries: DataFrame, targets: DataFrame) -> list[DataFrame]:
        """Build both sides' block entries, with letter masks, for house-number-only pairs.

        These pairs usually pass the threshold because of missing fields. Targets are therefore
        blocked by house number and null bitmask (``gaps``), and each query joins only the blocks
        in which it could reach its ``to_beat`` score.
        """
        queries, targets = (
            records.where("house IS NOT NULL") for records in (queries, targets)
        )
        key_cols = {"rule": lit(_SAME_HOUSE), "key": xxhash64("house", "gaps")}
        targets = targets.withColumn("gaps", self._gaps()).withColumns(key_cols)
        blocks = materialize_if_large(targets.select("key", "gaps").distinct())
        null_masks = sorted(
            row.gaps for row in blocks.select("gaps").distinct().collect()
        )
        queries = queries.withColumn(
            "gaps", explode(lit(null_masks).cast("array<int>"))
        )
        queries = prefilter_by_keys(
            queries.withColumns(key_cols), "key", blocks.select("key")
        )
        text_cols = filter(self._reads, ("street", "street_type"))
        letter_masks = {f"{name}_letters": letter_mask(col(name)) for name in text_cols}
        sides = {MESSY: self._with_reach(queries), CANONICAL: targets}
        return [
            _to_block_entries(df.withColumns(letter_masks), side)
            for side, df in sides.items()
        ]

    def _with_reach(self, queries: DataFrame) -> DataFrame:
        """Keep rows that can still score ``to_beat``; add the street distance cutoff ``reach``."""
        distances = [step / _STREET_STEPS for step in range(_STREET_STEPS + 1)]
        bounds_by_mask = (
            ", ".join(
                f"{self._best_with_gaps(null_mask, distance)!r}D"
                for distance in distances
            )
            for null_mask in range(2 ** len(self._optional_fields))
        )
        lookup = expr(f"array({', '.join(f'array({row})' for row in bounds_by_mask)})")
        upper_bounds = lookup[col("gaps").bitwiseOR(self._gaps())]
        to_beat = col("to_beat")
        num_viable_steps = size(F.filter(upper_bounds, lambda bound: bound >= to_beat))
        cutoff = nullif(num_viable_steps, lit(len(distances))) / _STREET_STEPS
        is_out_of_range = _min_street_distance(F.length("street")) >= col("reach")
        return (
            queries.where(upper_bounds[0] >= to_beat)
            .withColumn("reach", with_pushdown_barrier(cutoff))
            .where(~is_out_of_range.eqNullSafe(True))
        )

    def once_per_pair(self, joined: DataFrame) -> DataFrame:
        """Deduplicate joined entries, keeping each pair only under the key for its pair type."""
        if not self._reads("house"):
            return joined
        house, street = (
            expr(f"{MESSY}_{n} = {CANONICAL}_{n}") for n in ("house", "street")
        )
        pair_type = when(
            house, when(street, _SAME_TEXT).otherwise(_SAME_HOUSE)
        ).otherwise(_OTHER)
        return joined.where(col("messy_rule") == pair_type)

    def within_street_reach(self, joined: DataFrame) -> DataFrame:
        """Drop joined ``house_entries`` whose letter-mask distance bound is at least ``reach``."""
        streets, letter_masks = (
            [col(f"{side}_{name}") for side in (MESSY, CANONICAL)]
            for name in ("street", "street_letters")
        )
        is_out_of_range = least_gap_distance(*streets, letter_masks) >= col(
            "messy_reach"
        )
        return joined.where(~is_out_of_range.eqNullSafe(True))

    def best_at_same_house(self) -> Column:
        """Return each record's score upper bound for non-close pairs sharing its house number."""
        if not self._reads("house"):
            return lit(0.0)

        def max_score(min_distance: float) -> float:
            return self._best_with_streets(
                (min_distance, COMPARATORS["street"].limit, math.nan)
            )

        lengths = range(1, _MAX_STREET_LENGTH + 1)
        by_length = lit([max_score(_min_street_distance(length)) for length in lengths])
        upper_bound = coalesce(
            get(by_length, F.length("street") - 1), lit(max_score(0))
        )
        return when(col("house").isNotNull(), upper_bound).otherwise(0.0)

    def best_elsewhere(self) -> float:
        """Return the score upper bound for non-close pairs that do not share a house number."""
        return max(
            best_confidence(
                self.classifier, house_bounds | _distance_bounds_beyond(self.km)
            )
            for house_bounds in (self._differing_houses, _MISSING_HOUSE_BOUNDS)
        )

    def best_without_house(self) -> float:
        """Return the score upper bound for pairs with a missing house number."""
        return best_confidence(self.classifier, _MISSING_HOUSE_BOUNDS)

    def best_beyond_neighbors(self) -> Column:
        """Return each record's non-neighbor score upper bound; not valid if ``near_houseless``."""
        upper_bound = max(
            self._best_with_streets((0, COMPARATORS["street"].limit, math.nan)),
            best_confidence(self.classifier, self._differing_houses),
            self.best_elsewhere(),
        )
        return when(isnull("house"), self.best_without_house()).otherwise(upper_bound)

    @property
    def _differing_houses(self) -> dict[str, list[float]]:
        max_distance = (
            COMPARATORS["house"].limit if self.blank_houses else _MAX_GAP_UNLESS_BLANK
        )
        return {"house": [0, max_distance], "other_house": [1]}

    def _best_with_streets(self, street_bounds: tuple[float, ...]) -> float:
        bounds = {"house": [0], "other_house": [0], "street": street_bounds}
        return best_confidence(
            self.classifier, bounds | _distance_bounds_beyond(_SAME_HOUSE_KM)
        )

    def _best_with_gaps(self, null_mask: int, min_distance: float) -> float:
        """Return the same-house score upper bound for a null mask and minimum street distance."""
        minimums = {
            field: limits[0]
            for field, limits in _distance_bounds_beyond(_SAME_HOUSE_KM).items()
        }
        minimums["street"] = min_distance
        bounds = {"house": [0], "other_house": [0]}
        for bit, field in enumerate(self._optional_fields):
            non_null_bounds = minimums.get(field, 0), COMPARATORS[field].limit
            bounds[field] = [math.nan] if null_mask >> bit & 1 else non_null_bounds
        return best_confidence(self.classifier, bounds)

    @property
    def _optional_fields(self) -> list[str]:
        """The fields that can be missing from a record that has a house number."""
        fields = self.classifier.evidence.fields
        return [field for field in fields if COMPARATORS[field].columns != ("house",)]

    def _gaps(self) -> Column:
        """Return a bitmask of the ``_optional_fields`` that have a null input column."""
        inputs = (
            c.needed or c.columns for c in map(COMPARATORS.get, self._optional_fields)
        )
        checks = (" OR ".join(f"{name} IS NULL" for name in names) for names in inputs)
        return expr(
            " | ".join(
                f"if({check}, {1 << bit}, 0)" for bit, check in enumerate(checks)
            )
        )

    def _reads(self, column: str) -> bool:
        return column in self.classifier.evidence.columns


def _min_street_distance(length):
    """Return the smallest nonzero distance for a street of this length: one inserted character."""
    return 2 / (2 * length + 1)


def _distance_bounds_beyond(km: float) -> dict[str, tuple[float, ...]]:
    """Return distance feature bounds for coordinates that are over ``km`` apart or missing."""
    metrics = ((field, metric) for field, metric in COMPARATORS.items() if metric.of_km)
    return {
        field: (metric.of_km(km), metric.limit, math.nan) for field, metric in metrics
    }


def _to_block_entries(keyed: DataFrame, side: str) -> DataFrame:
    block = xxhash64(f"{side}_rule", f"{side}_key")
    return as_side(keyed, side).withColumn("block", block).drop(f"{side}_key")
