"""The link model: blocking rules and a logistic regression classifier over pairwise features."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, lit

from parcelweave.functions import with_pushdown_barrier
from parcelweave.operators.blocking import (
    PREDICATES,
    Rule,
    parse_rule,
    rule_columns,
    rule_name,
)
from parcelweave.operators.features import COMPARATORS, EDIT_FEATURES, FeatureSpec

# A link is accepted if its confidence is strictly above this.
LINK_THRESHOLD = 0.8
MIN_LOG_ODDS = -50.0
# Allows for floating-point error when comparing an upper bound with a threshold.
_MAX_PROBABILITY = 1 - 1e-9


@dataclass(frozen=True)
class Classifier:
    """Logistic classifier whose match log-odds are ``intercept`` plus the weighted features."""

    evidence: FeatureSpec
    intercept: float
    weights: Mapping[str, float]

    def __post_init__(self):
        if set(self.weights) != set(self.evidence.features):
            raise ValueError(f"weights are needed for exactly {self.evidence.features}")
        if not all(map(math.isfinite, (self.intercept, *self.weights.values()))):
            raise ValueError("weights must be finite")

    def confidence(self) -> Column:
        """Return the match probability. The feature columns must already be present."""
        terms = (self.weights[name] * col(name) for name in self.evidence.features)
        log_odds = greatest(sum(terms, lit(self.intercept)), lit(MIN_LOG_ODDS))
        return 1 / (1 + exp(-log_odds))

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the features and the ``confidence`` of each pair."""
        with_features = self.evidence.add_to(pairs)
        return with_features.withColumn(
            "confidence", with_pushdown_barrier(self.confidence())
        )

    def may_exceed(self, pairs: DataFrame, threshold: float | Column) -> DataFrame:
        """Drop pairs whose confidence upper bound cannot exceed ``threshold``.

        This prunes most candidates without computing any expensive distances.
        """
        positive_features = [
            name for name, weight in self.weights.items() if weight > 0
        ]
        with_bounds = self.evidence.add_bounds_to(pairs, positive_features)
        best_case = with_bounds.select(
            *pairs.columns, with_pushdown_barrier(self.confidence()).alias("_at_best")
        )
        return best_case.where(col("_at_best") > threshold * _MAX_PROBABILITY).drop(
            "_at_best"
        )

    def to_document(self) -> dict[str, Any]:
        return {
            "fields": list(self.evidence.fields),
            "interactions": [list(pair) for pair in self.evidence.interactions],
            "intercept": self.intercept,
            "weights": dict(self.weights),
        }

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Self:
        feature_spec = FeatureSpec(
            tuple(document["fields"]), tuple(map(tuple, document["interactions"]))
        )
        return cls(feature_spec, document["intercept"], document["weights"])


@dataclass(frozen=True)
class LinkModel:
    """Blocking ``rules`` that generate candidate pairs, and a ``classifier`` that scores them."""

    rules: tuple[Rule, ...]
    classifier: Classifier

    def __post_init__(self):
        if not self.rules:
            raise ValueError("a model needs at least one blocking rule")
        if unknown := set().union(*self.rules) - PREDICATES.keys():
            raise ValueError(f"no blocking predicate called {sorted(unknown)}")

    @property
    def columns(self) -> list[str]:
        """The record columns that the model reads."""
        return sorted({*rule_columns(self.rules), *self.classifier.evidence.columns})

    def view_of(self, records: DataFrame) -> DataFrame:
        """Select ``gid`` and the model's input columns, setting unusable values to null.

        A value is unusable if every rule and comparator that reads it is missing another required
        input. Records that the model cannot distinguish therefore end up with equal values.
        """
        comparators = [COMPARATORS[field] for field in self.classifier.evidence.fields]
        dependencies = [(rule_columns([rule]), ()) for rule in self.rules]
        dependencies += [
            (comparator.columns, comparator.needed) for comparator in comparators
        ]

        def null_if_unused(name: str) -> str:
            input_groups = (
                required or columns
                for columns, required in dependencies
                if name in columns
            )
            conditions = (
                " AND ".join(f"{column} IS NOT NULL" for column in group)
                for group in input_groups
            )
            return f"CASE WHEN {' OR '.join(conditions)} THEN {name} END AS {name}"

        return records.selectExpr("gid", *map(null_if_unused, self.columns))

    def to_document(self) -> dict[str, Any]:
        return {
            "rules": [rule_name(rule) for rule in self.rules],
            **self.classifier.to_document(),
        }

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Self:
        rules = tuple(map(parse_rule, document["rules"]))
        return cls(rules, Classifier.from_document(document))


# The model that ships with the library, for linking before any pair has been labelled.
DEFAULT_MODEL = LinkModel(
    rules=(("house", "prefix3"), ("cell",)),
    classifier=Classifier(
        EDIT_FEATURES,
        intercept=6.0,
        weights={
            "addr_distance": -2.0,
            "km_distance": -80.0,
            "addr_by_km": -10.0,
            "addr_missing": -3.5,
            "km_missing": -1.5,
        },
    ),
)
