"""Evaluate link quality and report which stages drop buildings from the properties table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from parcelweave.functions.text import normalize_parcel_number
from parcelweave.operators.blocking import count_candidates, is_candidate
from parcelweave.operators.contenders import find_ambiguous_links
from parcelweave.operators.labels import PAIR_KEYS, is_match
from parcelweave.operators.matching import find_top_matches, link
from parcelweave.operators.model import DEFAULT_MODEL, LINK_THRESHOLD, LinkModel
from parcelweave.operators.parcels import normalize_pins
from parcelweave.operators.skew import lookup_join
from parcelweave.plans.inputs import Inputs
from parcelweave.session import run_concurrently
from parcelweave.sources.scratch import materialize

SWEEP_PERCENTS = range(5, 100, 5)
CONFIDENCE_BANDS = 10


def link_outcomes(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Report each building's property row count, or the stage at which it was dropped."""
    inputs = Inputs(spark, data_dir)
    messy, canonical = inputs.records(model.columns)
    tax_counts = normalize_pins(inputs.table("taxes")).groupBy("pin").count()
    pins = inputs.table("addresses").select(
        col("gid").alias("canonical_id"), normalize_parcel_number().alias("pin")
    )
    top_matches, parcels = run_concurrently(
        spark,
        lambda: materialize(
            find_top_matches(messy, canonical, model).withColumnRenamed(
                "messy_id", "gid"
            )
        ),
        lambda: materialize(lookup_join(pins, tax_counts, ["pin"], "left")),
    )
    outcome = (
        when(col("candidates").isNull(), "no_key")
        .when(col("candidates") == 0, "no_candidate")
        .when(col("confidence") <= LINK_THRESHOLD, "low_confidence")
        .when(col("pin").isNull(), "no_pin")
        .when(col("count").isNull(), "no_tax_row")
        .otherwise("combined")
    )
    return (
        messy.select("gid")
        .join(count_candidates(messy, canonical, model.rules), "gid", "left")
        .join(lookup_join(top_matches, parcels, ["canonical_id"]), "gid", "left")
        .select(
            "gid",
            zeroifnull("candidates").alias("candidates"),
            col("confidence").alias("best_confidence"),
            outcome.alias("outcome"),
            when(outcome == "combined", col("count"))
            .otherwise(0)
            .alias("property_rows"),
        )
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Compute link counts, precision and recall at each acceptance threshold.

    A building's best candidate is the same at every threshold, so the tables are linked only once.
    """
    inputs = Inputs(spark, data_dir)
    records = inputs.records(model.columns)
    links = link(*records, model, min(SWEEP_PERCENTS) / 100)
    labelled_pairs = inputs.judged(records).select(*PAIR_KEYS, "label")

    def count_at_threshold(percent: int) -> Column:
        is_linked = zeroifnull("confidence") > percent / 100
        return struct(
            lit(percent).alias("threshold_percent"),
            count_if(is_linked).alias("links"),
            count_if(is_linked & is_match()).alias("true_links"),
            count_if(is_linked & ~is_match()).alias("false_links"),
            count_if(~is_linked & is_match()).alias("missed_matches"),
        )

    true_positives = col("true_links")
    return (
        links.join(labelled_pairs, list(PAIR_KEYS), "full")
        .agg(array(*map(count_at_threshold, SWEEP_PERCENTS)).alias("sweep"))
        .select(inline("sweep"))
        .withColumn(
            "link_precision",
            try_divide(true_positives, true_positives + col("false_links")),
        )
        .withColumn(
            "link_recall",
            try_divide(true_positives, true_positives + col("missed_matches")),
        )
    )


def confidence_calibration(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Set the model's confidences, in ten bands, against the share of pairs labelled as matches."""
    inputs = Inputs(spark, data_dir)
    scored = model.classifier.score(inputs.judged())
    band = least(floor(CONFIDENCE_BANDS * col("confidence")), lit(CONFIDENCE_BANDS - 1))
    return scored.groupBy(band.cast("int").alias("band")).agg(
        count("*").alias("pairs"),
        count_if(is_match()).alias("matches"),
        avg(is_match().cast("double")).alias("match_share"),
        avg("confidence").alias("mean_confidence"),
    )


def label_disagreements(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """List pairs whose label and link disagree, attributed to blocking, scoring or ranking."""
    inputs = Inputs(spark, data_dir)
    records = inputs.records(model.columns)
    labelled_pairs, links = run_concurrently(
        spark,
        lambda: materialize(model.classifier.score(inputs.judged(records))),
        lambda: link(*records, model).select(
            "messy_id", col("canonical_id").alias("linked_id")
        ),
    )
    reason = (
        when(~is_match(), "false_link")
        .when(~is_candidate(model.rules), "not_blocked")
        .when(col("confidence") <= LINK_THRESHOLD, "low_confidence")
        .otherwise("outranked")
    )
    return (
        lookup_join(labelled_pairs, links, ["messy_id"], "left")
        .where(col("canonical_id").eqNullSafe(col("linked_id")) != is_match())
        .select(*PAIR_KEYS, reason.alias("reason"), "confidence", "linked_id")
    )


def ambiguous_links(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Find buildings with multiple addresses above the threshold, whose parcel may be wrong."""
    inputs = Inputs(spark, data_dir)
    pins = inputs.table("addresses").select(
        "gid", normalize_parcel_number().alias("pin")
    )
    return find_ambiguous_links(*inputs.records(model.columns), pins, model)
