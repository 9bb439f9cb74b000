"""Diagnostics for the scoring step: distances, features and confidence of candidate pairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, upper, when

from parcelweave.functions import array_where
from parcelweave.functions.alignment import gap_cost, normalize_by_length
from parcelweave.operators.blocking import pair_candidates, rule_columns
from parcelweave.operators.features import (
    ADDRESS_FIELDS,
    COMPARATORS,
    COMPONENT_FEATURES,
)
from parcelweave.operators.labels import PAIR_KEYS
from parcelweave.operators.matching import find_top_matches, find_pairs_above_threshold
from parcelweave.operators.model import DEFAULT_MODEL, LINK_THRESHOLD, LinkModel
from parcelweave.operators.standardize import COMPONENTS
from parcelweave.plans.inputs import Inputs


def address_gap_distance(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Compute each candidate pair's full-address gap distance, which tolerates abbreviations."""
    records = Inputs(spark, data_dir).records(["address", *rule_columns(model.rules)])
    upper_cased = (side.withColumn("address", upper("address")) for side in records)
    addresses = col("messy_address"), col("canonical_address")
    return (
        pair_candidates(*upper_cased, model.rules)
        .withColumn("gap_cost", gap_cost(*addresses))
        .select(
            *PAIR_KEYS,
            "gap_cost",
            normalize_by_length(col("gap_cost"), *addresses).alias("distance"),
        )
    )


def compare_whole_addresses(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Compare each candidate pair on all components, or on address text if a street is missing.

    To use this distance as a training feature, set the fields to ``whole_address+position``.
    """
    comparator = COMPARATORS["whole_address"]
    records = Inputs(spark, data_dir).records(
        [*comparator.columns, *rule_columns(model.rules)]
    )
    is_parsed = expr("messy_street IS NOT NULL AND canonical_street IS NOT NULL")
    basis = (
        when(comparator.missing(), "missing")
        .when(is_parsed, "components")
        .otherwise("text")
    )

    def filter_components(condition_template: str) -> Column:
        conditions = (expr(condition_template.format(name)) for name in COMPONENTS)
        return when(is_parsed, array_where(map(lit, COMPONENTS), conditions))

    return pair_candidates(*records, model.rules).select(
        *PAIR_KEYS,
        basis.alias("basis"),
        when(~comparator.missing(), comparator.measure()).alias("distance"),
        filter_components("messy_{0} != canonical_{0}").alias("differing"),
        filter_components("isnull(messy_{0}) != isnull(canonical_{0})").alias(
            "one_sided"
        ),
    )


def pair_features(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Compute component distances, missing-value flags and interaction terms per candidate pair."""
    columns = sorted({*COMPONENT_FEATURES.columns, *rule_columns(model.rules)})
    pairs = pair_candidates(*Inputs(spark, data_dir).records(columns), model.rules)
    feature_columns = (
        f"{field}_{feature}"
        for field in ADDRESS_FIELDS
        for feature in ("distance", "missing", "by_km")
    )
    return COMPONENT_FEATURES.add_to(pairs).select(
        *PAIR_KEYS, *feature_columns, col("km_distance").alias("km"), "km_missing"
    )


def score_pairs(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Score each candidate pair, returning its confidence, distances and missing-value flags."""
    pairs = pair_candidates(
        *Inputs(spark, data_dir).records(model.columns), model.rules
    )
    fields = model.classifier.evidence.fields
    return model.classifier.score(pairs).select(
        *PAIR_KEYS,
        *(col(f"{field}_distance").alias(field) for field in fields),
        *(f"{field}_missing" for field in fields),
        "confidence",
    )


def confident_pairs(
    spark: SparkSession,
    data_dir: str,
    model: LinkModel = DEFAULT_MODEL,
    threshold: float = LINK_THRESHOLD,
) -> DataFrame:
    """Return all pairs strictly above the threshold, before picking each building's best match."""
    return find_pairs_above_threshold(
        *Inputs(spark, data_dir).records(model.columns), model, threshold
    )


def top_matches(
    spark: SparkSession,
    data_dir: str,
    model: LinkModel = DEFAULT_MODEL,
    n: int = 3,
    threshold: float = LINK_THRESHOLD,
) -> DataFrame:
    """Rank the top ``n`` candidate addresses for each building and flag the accepted match."""
    ranked = find_top_matches(*Inputs(spark, data_dir).records(model.columns), model, n)
    is_accepted = (col("match_rank") == 1) & (col("confidence") > threshold)
    return ranked.select(
        "messy_id",
        "match_rank",
        "canonical_id",
        "confidence",
        is_accepted.alias("accepted"),
    )
