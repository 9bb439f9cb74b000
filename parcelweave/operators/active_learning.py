"""Active learning by uncertainty sampling: send annotators the model's most uncertain pairs.

See Sarawagi and Bhamidipaty, "Interactive Deduplication Using Active Learning" (KDD 2002).
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, floor, row_number

from parcelweave.operators.blocking import Rule, attach_records, once_per_pair
from parcelweave.operators.copies import DuplicateGroups
from parcelweave.operators.features import TEXT_AND_POSITION_FEATURES, FeatureSpec
from parcelweave.operators.labels import (
    PAIR_KEYS,
    is_match,
    judged_pairs,
    update_label_store,
)
from parcelweave.operators.matching import find_pairs_above_threshold, plan_block_join
from parcelweave.operators.model import Classifier, LinkModel
from parcelweave.operators.skew import (
    balanced_join,
    fits_broadcast,
    lookup_join,
    materialize_if_large,
)
from parcelweave.operators.training import (
    InsufficientLabelsError,
    build_training_examples,
    fit_classifier,
)
from parcelweave.session import run_concurrently
from parcelweave.sources.scratch import materialize, scratch_scope
from parcelweave.sources.store import TableStore
from parcelweave.sources.tables import create_local_df

QUEUE_SIZE = 500
QUEUE_COLUMNS = (*PAIR_KEYS, "confidence", "messy_address", "canonical_address")
_PROGRESS_SCHEMA = (
    "sitting_no int, queued bigint, mean_queue_margin double, verdicts bigint, "
    "judged_pairs bigint, matches bigint, accuracy_before double, retrained boolean"
)
_EMPTY_LABELS_SCHEMA = "messy_id bigint, canonical_id bigint"
# Search for uncertain pairs within each of these distances from 0.5, then fall back to all pairs.
_MARGINS = (0.2, 0.45)
_STEPS_PER_MARGIN = 20_000

# Presents a review queue to annotators and returns their labels, for those or other pairs, or None
# when they stop.
Annotators = Callable[[DataFrame], DataFrame | None]


def margin() -> Column:
    """Return the distance between a pair's confidence and the 0.5 decision boundary."""
    return F.abs(col("confidence") - 0.5)


def least_sure(scored: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` pairs with the smallest margin, breaking ties by lowest ids."""
    return scored.orderBy(margin(), *PAIR_KEYS).limit(size)


class Candidates:
    """Candidate pairs between two tables, with duplicate records grouped by ``columns``."""

    def __init__(self, messy: DataFrame, canonical: DataFrame, columns: Sequence[str]):
        def deduplicate(records: DataFrame) -> tuple[DataFrame, DataFrame]:
            groups = DuplicateGroups(records, columns)
            return groups.representatives, materialize(groups.members)

        self._records = (messy, canonical)
        self._known = {}
        tasks = (partial(deduplicate, records) for records in self._records)
        self._groups, self._members = zip(*run_concurrently(messy.sparkSession, *tasks))

    def remember(self, rules: tuple[Rule, ...], evidence: FeatureSpec) -> None:
        """Cache all candidates' features for reuse across classifiers, unless blocks are oversized."""
        untrained = Classifier(evidence, 0.0, dict.fromkeys(evidence.features, 0.0))
        blocks = plan_block_join(*self._groups, LinkModel(rules, untrained))
        if not blocks.crowded_rules:
            features_df = evidence.add_to(once_per_pair(blocks.joined(), rules))
            self._known[rules, evidence] = materialize(
                features_df.select(*PAIR_KEYS, *evidence.features)
            )

    def least_sure(self, model: LinkModel, labelled: DataFrame, size: int) -> DataFrame:
        """Return the ``size`` most uncertain unlabelled pairs, with both addresses for review."""
        labelled = labelled.select(*PAIR_KEYS)
        expand_pairs = self.unfolder(labelled, size)
        for uncertain_pairs in self._ever_less_doubtful(model):
            record_pairs = expand_pairs(
                _shortlist_group_pairs(uncertain_pairs, labelled, size)
            )
            queue = materialize(
                least_sure(
                    record_pairs.join(labelled, list(PAIR_KEYS), "left_anti"), size
                )
            )
            if queue.count() == size:
                break
        return attach_records(queue, *self._records).select(*QUEUE_COLUMNS)

    def _ever_less_doubtful(self, model: LinkModel) -> Iterator[DataFrame]:
        """Yield scored pairs within increasing margins, ending with all pairs.

        Nearly all pairs are classified confidently, so narrow margins are tried first.
        """
        if features_df := self._known.get((model.rules, model.classifier.evidence)):
            yield features_df.select(
                *PAIR_KEYS, model.classifier.confidence().alias("confidence")
            )
            return
        for max_margin in _MARGINS:
            scored = find_pairs_above_threshold(
                *self._groups, model, 0.5 - max_margin - 1e-9
            )
            yield materialize(scored.where(margin() < max_margin))
        yield materialize(find_pairs_above_threshold(*self._groups, model, None))

    def unfolder(
        self, labelled: DataFrame, size: int
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that expands group pairs into record pairs.

        It prunes record pairs known to rank behind at least ``size`` unlabelled pairs.
        """
        group_sizes = self._groups[1].selectExpr("gid AS canonical_id", "copies")

        def select_members(
            group_pairs: DataFrame, members: DataFrame, side: str
        ) -> DataFrame:
            representatives = group_pairs.select(col(side).alias("representative"))
            members = members.join(representatives, "representative", "left_semi")
            return _leading_members(members, labelled, side, size)

        def expand_pairs(group_pairs: DataFrame) -> DataFrame:
            tasks = (
                partial(select_members, group_pairs, *side)
                for side in zip(self._members, PAIR_KEYS)
            )
            left, right = run_concurrently(labelled.sparkSession, *tasks)
            left_expanded = materialize_if_large(
                balanced_join(
                    lookup_join(group_pairs, group_sizes, ["canonical_id"]),
                    left,
                    ["messy_id"],
                )
                .selectExpr(
                    "gid messy_id",
                    "canonical_id",
                    "confidence",
                    "free * copies AS ahead",
                )
                .where(col("ahead") < size)
            )
            pairs = balanced_join(left_expanded, right, ["canonical_id"])
            top_pairs = pairs.where(col("ahead") + col("free") < size)
            return top_pairs.selectExpr("messy_id", "gid AS canonical_id", "confidence")

        return expand_pairs


def _shortlist_group_pairs(
    group_pairs: DataFrame, labelled: DataFrame, size: int
) -> DataFrame:
    """Return the group pairs that could contribute to the queue. Each is keyed by its first record
    pair, so unless that pair is labelled, it must rank in the top ``size`` to qualify.
    """
    if not fits_broadcast(labelled):
        group_pairs = _filter_by_margin_cutoff(group_pairs, labelled, size)
    unlabelled = least_sure(
        group_pairs.join(labelled, list(PAIR_KEYS), "left_anti"), size
    )
    return materialize(
        unlabelled.union(group_pairs.join(labelled, list(PAIR_KEYS), "left_semi"))
    )


def _filter_by_margin_cutoff(
    group_pairs: DataFrame, labelled: DataFrame, size: int
) -> DataFrame:
    """Keep pairs up to the largest margin among the ``size`` most uncertain unlabelled pairs.

    A margin histogram gives an upper bound on the cutoff, so only pairs within that bound are
    joined to the labels.
    """
    bucket = floor(margin() * _STEPS_PER_MARGIN)
    remaining = size + labelled.count()
    for bucket_id, num_pairs in sorted(group_pairs.groupBy(bucket).count().collect()):
        if (remaining := remaining - num_pairs) <= 0:
            uncertain_pairs = materialize(group_pairs.where(bucket <= bucket_id))
            unlabelled = least_sure(
                uncertain_pairs.join(labelled, list(PAIR_KEYS), "left_anti"), size
            )
            num_unlabelled, max_margin = unlabelled.agg(
                F.count("*"), F.max(margin())
            ).first()
            return (
                uncertain_pairs.where(margin() <= max_margin)
                if num_unlabelled == size
                else group_pairs
            )
    return group_pairs


def _leading_members(
    members: DataFrame, labelled: DataFrame, side: str, size: int
) -> DataFrame:
    """Return group members preceded by fewer than ``size`` unlabelled ones, counted in ``free``."""
    labelled_ids = labelled.select(col(side).alias("gid"))
    group_window = Window.partitionBy("representative").orderBy("gid")
    unlabelled = members.join(labelled_ids, "gid", "left_anti")
    top_unlabelled = unlabelled.withColumn(
        "nth", row_number().over(group_window)
    ).where(col("nth") <= size)
    labelled_members = members.join(labelled_ids, "gid", "left_semi")
    num_preceding = F.count("nth").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    members = top_unlabelled.unionByName(labelled_members, allowMissingColumns=True)
    members = members.select(
        col("representative").alias(side), "gid", num_preceding.alias("free")
    )
    return materialize(members.where(col("free") < size))


def label_actively(
    messy: DataFrame,
    canonical: DataFrame,
    model: LinkModel,
    annotate: Annotators,
    store: TableStore,
    evidence: FeatureSpec = TEXT_AND_POSITION_FEATURES,
    queue_size: int = QUEUE_SIZE,
) -> DataFrame:
    """Queue the most uncertain candidates, collect labels and retrain until annotators stop.

    ``model`` provides the blocking rules, and scores pairs until there are enough labels to train a
    classifier. That classifier is saved with the version of its training labels, so a later run can
    resume wherever this one stopped. Returns one row per labelling round. ``accuracy_before``
    evaluates the classifier that selected the queue on labels it had not seen, which shows when
    more labels stop helping.
    """
    spark = store.spark
    candidates = Candidates(
        messy, canonical, sorted({*model.columns, *evidence.columns})
    )
    candidates.remember(model.rules, evidence)
    checkpoint = store.load_document("classifier") if store.exists("classifier") else {}
    classifier = (
        Classifier.from_document(checkpoint) if checkpoint else model.classifier
    )
    columns = sorted({*evidence.columns, *classifier.evidence.columns})
    labels = (
        store.read("labels")
        if store.exists("labels")
        else create_local_df(spark, [], _EMPTY_LABELS_SCHEMA)
    )

    def build_examples() -> DataFrame:
        projected = (records.select("gid", *columns) for records in (messy, canonical))
        return build_training_examples(judged_pairs(labels, *projected), evidence)

    def retrain(examples: DataFrame) -> Classifier | None:
        try:
            fitted = fit_classifier(examples, evidence)
        except InsufficientLabelsError:
            return None
        metadata = {"labels": store.version("labels")}
        store.save_document("classifier", fitted.to_document() | metadata)
        return fitted

    if checkpoint.get("labels", 0) != store.version("labels"):
        classifier = retrain(build_examples()) or classifier
    progress = []
    for round_number in count(1):
        with scratch_scope(spark):
            queue = candidates.least_sure(
                LinkModel(model.rules, classifier), labels, queue_size
            )
            queue = store.replace("review_queue", queue)
            if (verdicts := annotate(queue)) is None:
                break
            verdicts = materialize(verdicts)
            labels = update_label_store(store, verdicts)
            training_df = build_examples()
            metrics, retrained = run_concurrently(
                spark,
                partial(
                    _compute_round_metrics,
                    queue,
                    verdicts,
                    training_df,
                    classifier,
                    evidence,
                ),
                partial(retrain, training_df),
            )
        classifier = retrained or classifier
        progress.append((round_number, *metrics, retrained is not None))
    return create_local_df(spark, progress, _PROGRESS_SCHEMA)


def _compute_round_metrics(
    queue: DataFrame,
    verdicts: DataFrame,
    examples: DataFrame,
    before: Classifier,
    evidence: FeatureSpec,
) -> tuple:
    """Compute the progress metrics for one labelling round."""
    new_examples = examples.join(verdicts, list(PAIR_KEYS), "left_semi")
    if before.evidence != evidence:
        new_examples = before.evidence.add_to(new_examples)
    is_correct = ((before.confidence() > 0.5) == is_match()).cast("double")
    queue_stats, num_verdicts, label_stats, accuracy = run_concurrently(
        queue.sparkSession,
        queue.agg(F.count("*"), avg(margin())).first,
        verdicts.count,
        examples.agg(F.count("*"), count_if(is_match())).first,
        new_examples.agg(avg(is_correct)).first,
    )
    return *queue_stats, num_verdicts, *label_stats, *accuracy
