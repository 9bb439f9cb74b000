"""Train a link model on labelled pairs: an MLlib logistic regression and blocking rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    exp,
    log1p,
    pmod,
    when,
    zip_with,
)

from parcelweave.operators import features
from parcelweave.operators.blocking import PREDICATES, Rule, is_candidate, rule_columns
from parcelweave.operators.features import FeatureSpec
from parcelweave.operators.labels import PAIR_KEYS, is_match
from parcelweave.operators.model import Classifier, LinkModel
from parcelweave.operators.rule_learning import (
    SelectedRule,
    RuleLimits,
    measure_rules,
    generate_candidate_rules,
)
from parcelweave.operators.skew import MIN_TASKS
from parcelweave.session import run_concurrently
from parcelweave.sources.scratch import materialize
from parcelweave.sources.tables import create_local_df

DEFAULT_PENALTY = 1e-3
# Feature sets available for blocking and scoring.
FIELD_CHOICES = {
    "text": features.TEXT_FEATURES,
    "position": features.POSITION_FEATURES,
    "text+position": features.TEXT_AND_POSITION_FEATURES,
    "whole_address+position": features.WHOLE_ADDRESS_FEATURES,
}
FOLDS = 3

# Excluded from compound rules: a full-text match cannot be narrowed further, and nearly all texts
# have a word in common.
_STANDALONE_PREDICATES = {"text", "word"}
_EXAMPLES_PER_TASK = 200_000
_TOLERANCE = 1e-3
_WEIGHT_DECIMALS = 6


class InsufficientLabelsError(ValueError):
    """Raised when the labelled pairs are insufficient to train a model."""


@dataclass(frozen=True)
class TrainingSettings:
    """Training options: a ``FIELD_CHOICES`` key, the ``RuleLimits`` values and the L2 penalty."""

    fields: str = "text+position"
    max_pair_share: float = RuleLimits.max_pair_share
    max_uncovered: int = RuleLimits.max_uncovered
    penalty: float = DEFAULT_PENALTY

    def __post_init__(self):
        if self.fields not in FIELD_CHOICES:
            raise ValueError(f"the fields must be one of {', '.join(FIELD_CHOICES)}")

    @property
    def evidence(self) -> FeatureSpec:
        return FIELD_CHOICES[self.fields]

    @property
    def limits(self) -> RuleLimits:
        return RuleLimits(self.max_pair_share, self.max_uncovered)

    @property
    def rules(self) -> list[Rule]:
        """Candidate rules for ``fields``: single predicates, and pairs with different inputs."""
        available_columns = set(self.evidence.columns)
        if "street" in available_columns:
            available_columns.add("wording")
        usable = (
            name
            for name, pred in PREDICATES.items()
            if available_columns.issuperset(pred.columns)
        )

        def is_useful(rule: Rule) -> bool:
            distinct_inputs = len({PREDICATES[name].columns for name in rule}) == len(
                rule
            )
            return (
                len(rule) == 1
                or distinct_inputs
                and _STANDALONE_PREDICATES.isdisjoint(rule)
            )

        return list(filter(is_useful, generate_candidate_rules(usable)))

    @property
    def columns(self) -> list[str]:
        """Record columns required for training and its reports."""
        return sorted(
            {"address", "lng", "lat", *self.evidence.columns, *rule_columns(self.rules)}
        )


@dataclass(frozen=True)
class TrainingResult:
    """A trained model, its rule selection details, and the labelled matches its rules miss."""

    model: LinkModel
    picks: list[SelectedRule]
    uncovered: DataFrame


def build_training_examples(
    labelled_pairs: DataFrame, feature_spec: FeatureSpec
) -> DataFrame:
    """Add features to labelled pairs and materialize the result for reuse across fits."""
    return materialize(feature_spec.add_to(labelled_pairs))


def _feature_array(feature_spec: FeatureSpec) -> Column:
    return array(*feature_spec.features).cast("array<double>")


def _count_labels(examples: DataFrame) -> tuple[int, int]:
    """Return the example and match counts, raising unless both classes are present."""
    total, matches = examples.agg(count("*"), count_if(is_match())).first()
    if not 0 < matches < total:
        raise InsufficientLabelsError(
            f"training needs both labels, but has {matches} match and {total - matches} distinct"
        )
    return total, matches


def fit_classifier(
    examples: DataFrame, feature_spec: FeatureSpec, penalty: float = DEFAULT_PENALTY
) -> Classifier:
    """Fit an L2-regularized logistic regression.

    Examples are ordered deterministically and weights are rounded, so the same labels produce the
    same model regardless of file layout.
    """
    total, _ = _count_labels(examples)
    training_df = (
        examples.repartition(MIN_TASKS + total // _EXAMPLES_PER_TASK, *PAIR_KEYS)
        .sortWithinPartitions(*PAIR_KEYS)
        .select(
            array_to_vector(_feature_array(feature_spec)), is_match().cast("double")
        )
        .toDF("features", "label")
    )
    fitted = LogisticRegression(
        regParam=penalty, elasticNetParam=0.0, tol=_TOLERANCE
    ).fit(training_df)
    intercept, *weights = (
        round(float(value), _WEIGHT_DECIMALS)
        for value in (fitted.intercept, *fitted.coefficients.toArray())
    )
    return Classifier(
        feature_spec, intercept, dict(zip(feature_spec.features, weights))
    )


def train_model(
    messy: DataFrame,
    canonical: DataFrame,
    labelled_pairs: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    costs: Mapping[str, int] | None = None,
) -> TrainingResult:
    """Train a classifier and select blocking rules, raising if none is selected within the limits.

    ``costs`` optionally provides precomputed ``rule_costs`` for ``settings.rules``.
    """
    examples = build_training_examples(labelled_pairs, settings.evidence)
    matches = examples.where(is_match())
    classifier, rule_stats = run_concurrently(
        messy.sparkSession,
        lambda: fit_classifier(examples, settings.evidence, settings.penalty),
        lambda: measure_rules(messy, canonical, matches, settings.rules, costs),
    )
    selected_rules = rule_stats.pick(settings.rules, settings.limits)
    model = build_link_model(rule_stats.indispensable(selected_rules), classifier)
    return TrainingResult(
        model,
        selected_rules,
        matches.where(~is_candidate(model.rules)).select(*labelled_pairs.columns),
    )


def build_link_model(rules: tuple[Rule, ...], classifier: Classifier) -> LinkModel:
    if not rules:
        raise InsufficientLabelsError(
            "no blocking rule was picked: none within the limit on the share of pairs covers a "
            "labelled match, or all matches may stay uncovered"
        )
    return LinkModel(rules, classifier)


def cross_validate(
    examples: DataFrame, feature_spec: FeatureSpec, exponents: Sequence[int]
) -> DataFrame:
    """Compute ``log_loss`` and ``accuracy`` per held-out fold for each penalty ``10 ** exponent``.

    Folds are grouped by ``label_round``, so each model is evaluated on labelling rounds it was not
    trained on. ``chosen`` flags the exponent with the lowest total loss, breaking ties in favour of
    the strongest penalty.
    """
    spark = examples.sparkSession
    with_folds = examples.withColumn("fold", pmod("label_round", FOLDS))
    folds = with_folds.agg(collect_set("fold")).first()[0]

    def fit(exponent: int, fold: int) -> tuple:
        try:
            fitted = fit_classifier(
                with_folds.where(col("fold") != fold), feature_spec, 10.0**exponent
            )
        except InsufficientLabelsError:
            return exponent, fold, None, None
        return exponent, fold, fitted.intercept, list(fitted.weights.values())

    fits = run_concurrently(
        spark, *(partial(fit, e, fold) for e in exponents for fold in folds)
    )
    schema = "penalty_exponent int, fold int, intercept double, weights array<double>"
    terms = zip_with(
        "weights", _feature_array(feature_spec), lambda weight, value: weight * value
    )
    log_odds = col("log_odds")
    margin = when(is_match(), log_odds).otherwise(-log_odds)
    scores = materialize(
        with_folds.join(broadcast(create_local_df(spark, fits, schema)), "fold")
        .withColumn(
            "log_odds", aggregate(terms, "intercept", lambda total, term: total + term)
        )
        .groupBy("penalty_exponent", "fold")
        .agg(
            count("*").alias("pairs"),
            count_if(is_match()).alias("matches"),
            avg(log1p(exp(-F.abs(margin))) + (F.abs(margin) - margin) / 2).alias(
                "log_loss"
            ),
            avg(((log_odds > 0) == is_match()).cast("double")).alias("accuracy"),
        )
    )
    best = (
        scores.groupBy("penalty_exponent")
        .agg(F.sum(col("pairs") * col("log_loss")).alias("loss"))
        .dropna()
        .orderBy("loss", desc("penalty_exponent"))
        .first()
    )
    best_exponent = best.penalty_exponent if best else None
    return scores.withColumn(
        "chosen", col("penalty_exponent").eqNullSafe(best_exponent)
    )
