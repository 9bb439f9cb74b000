"""Select pairs for manual labelling and persist the resulting labels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from parcelweave.operators.active_learning import (
    QUEUE_SIZE,
    Annotators,
    Candidates,
    label_actively,
)
from parcelweave.operators.blocking import CANONICAL, MESSY, rule_columns
from parcelweave.operators.features import TEXT_AND_POSITION_FEATURES
from parcelweave.operators.labels import (
    PAIR_KEYS,
    filter_unapplied_verdicts,
    update_label_store,
)
from parcelweave.operators.model import DEFAULT_MODEL, LinkModel
from parcelweave.operators.sampling import SAMPLE_SIZE, sample_pairs
from parcelweave.plans.inputs import Inputs
from parcelweave.sources.store import TableStore
from parcelweave.sources.tables import read_table

# A sampled pair counts as a likely match if its records share a street or a default block key.
LIKELY_RULES = (("street",), *DEFAULT_MODEL.rules)
# Columns an annotator needs to label a pair.
READABLE_PAIR_COLUMNS = (
    *PAIR_KEYS,
    *(
        f"{side}_{name}"
        for side in (MESSY, CANONICAL)
        for name in ("address", "lng", "lat")
    ),
)
SAMPLED_COLUMNS = ("address", *rule_columns(LIKELY_RULES))


def store_training_sample(
    messy: DataFrame,
    canonical: DataFrame,
    store: TableStore,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
    costs: Mapping[str, int] | None = None,
) -> DataFrame:
    """Write a sample of pairs with the address text and position of both records."""
    records = (side.select("gid", *SAMPLED_COLUMNS) for side in (messy, canonical))
    sample = sample_pairs(*records, LIKELY_RULES, size, seed, costs)
    return store.replace(
        "training_sample", sample.select(*READABLE_PAIR_COLUMNS, "likely")
    )


def sample_training_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Sample building-address pairs for labelling, half of them likely matches."""
    records = Inputs(spark, data_dir).records(SAMPLED_COLUMNS)
    sample = store_training_sample(*records, TableStore(spark, output_dir), size, seed)
    return sample.select(*PAIR_KEYS, "likely")


def merge_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new verdicts into the JSON label store, keeping one label per pair."""
    return update_label_store(
        TableStore(spark, output_dir), read_table(spark, data_dir, "pair_labels")
    )


def review_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LinkModel = DEFAULT_MODEL,
    size: int = QUEUE_SIZE,
) -> DataFrame:
    """Write the model's most uncertain unlabelled candidate pairs for manual review."""
    inputs = Inputs(spark, data_dir)
    records = inputs.records(["address", *model.columns])
    queue = Candidates(*records, model.columns).least_sure(
        model, inputs.table("pair_labels"), size
    )
    return TableStore(spark, output_dir).replace("review_queue", queue)


def replay_label_rounds(verdicts: DataFrame, store: TableStore) -> Annotators:
    """Build a callback that returns the earliest ``label_round`` of unapplied verdicts."""

    def get_next_round(_queue: DataFrame) -> DataFrame | None:
        pending = (
            filter_unapplied_verdicts(verdicts, store.read("labels"))
            if store.exists("labels")
            else verdicts
        )
        next_round = pending.agg(F.min("label_round")).first()[0]
        return (
            None
            if next_round is None
            else pending.where(col("label_round") == next_round)
        )

    return get_next_round


def active_labelling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LinkModel = DEFAULT_MODEL,
    size: int = QUEUE_SIZE,
) -> DataFrame:
    """Run the active learning loop: queue uncertain pairs, ingest verdicts and retrain.

    Annotators work from the stored ``review_queue`` and add their verdicts to ``pair_labels``. The
    job ingests all new verdicts, one ``label_round`` at a time, and ends with a fresh queue.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, output_dir)
    columns = "address", *TEXT_AND_POSITION_FEATURES.columns, *model.columns
    messy, canonical = inputs.records(columns)
    annotators = replay_label_rounds(inputs.table("pair_labels"), store)
    progress = label_actively(
        messy, canonical, model, annotators, store, queue_size=size
    )
    return store.replace("labelling_progress", progress)
