"""Manual pair labels: ``match``, ``distinct`` or ``unsure``, each with a ``label_round``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when

from parcelweave.operators.blocking import attach_records
from parcelweave.sources.store import TableStore

MATCH = "match"
DISTINCT = "distinct"
UNSURE = "unsure"
PAIR_KEYS = ("messy_id", "canonical_id")


def resolve_latest_labels(verdicts: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each pair's label from its latest ``label_round``, or ``unsure`` on a conflict.

    Only the maximum round per label value is kept, so incremental and streaming merges give the
    same result as a single batch merge. ``extra_aggs`` are additional per-pair aggregations.
    """
    label = col("label")
    conditions = {
        MATCH: label == MATCH,
        DISTINCT: label == DISTINCT,
        UNSURE: ~label.isin(MATCH, DISTINCT),
    }
    max_rounds = [
        F.max(when(cond, col("label_round"))).alias(name)
        for name, cond in conditions.items()
    ]
    latest = greatest(*conditions)
    match, distinct, unsure = (col(name).eqNullSafe(latest) for name in conditions)
    resolved = (
        when(unsure | (match & distinct), UNSURE).when(match, MATCH).otherwise(DISTINCT)
    )
    return (
        verdicts.groupBy(*PAIR_KEYS)
        .agg(*max_rounds, *(agg.alias(name) for name, agg in extra_aggs.items()))
        .select(
            *PAIR_KEYS,
            resolved.alias("label"),
            latest.alias("label_round"),
            *extra_aggs,
        )
    )


def update_label_store(store: TableStore, verdicts: DataFrame) -> DataFrame:
    """Upsert verdicts into the JSON labels table in ``store``."""
    if store.exists("labels"):
        verdicts = verdicts.unionByName(store.read("labels").select(*verdicts.columns))
    return store.replace("labels", resolve_latest_labels(verdicts), file_format="json")


def filter_unapplied_verdicts(verdicts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the verdicts that would change ``labels``, including late-arriving ones."""
    existing = labels.select(*PAIR_KEYS, struct("label", "label_round").alias("known"))
    is_newer = "known IS NULL OR label_round > known.label_round"
    is_conflict = (
        f"label_round = known.label_round AND known.label NOT IN (label, '{UNSURE}')"
    )
    joined = verdicts.join(existing, list(PAIR_KEYS), "left")
    return joined.where(f"{is_newer} OR {is_conflict}").drop("known")


def judged_pairs(
    labels: DataFrame, messy: DataFrame, canonical: DataFrame
) -> DataFrame:
    """Join ``match`` and ``distinct`` pairs to their records, dropping pairs missing either one."""
    return attach_records(
        labels.where(col("label").isin(MATCH, DISTINCT)), messy, canonical
    )


def is_match() -> Column:
    return col("label") == MATCH
