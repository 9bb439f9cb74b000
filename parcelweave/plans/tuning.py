"""Tune linker hyperparameters and select the model that performs best on held-out pairs."""

from dataclasses import asdict, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from parcelweave.operators.blocking import rule_name
from parcelweave.operators.labels import PAIR_KEYS, is_match
from parcelweave.operators.matching import link
from parcelweave.operators.model import LinkModel
from parcelweave.operators.rule_learning import (
    RULE_SELECTION_SCHEMA,
    SelectedRule,
    measure_rules,
)
from parcelweave.operators.training import (
    InsufficientLabelsError,
    TrainingSettings,
    build_training_examples,
    cross_validate,
    fit_classifier,
    build_link_model,
)
from parcelweave.plans.inputs import Inputs
from parcelweave.plans.learning import PENALTY_EXPONENTS, TRAIN_THROUGH
from parcelweave.plans.linking import build_link_metadata, resolve_model
from parcelweave.session import run_concurrently
from parcelweave.sources.store import TableStore
from parcelweave.sources.tables import create_local_df

# The default features and rules are a superset of every variant's, so they are computed only once.
DEFAULT_SETTINGS = TrainingSettings()
SETTINGS_VARIANTS = {
    "default": DEFAULT_SETTINGS,
    "text": TrainingSettings("text"),
    "position": TrainingSettings("position"),
    "lean": TrainingSettings(max_pair_share=0.001, max_uncovered=50),
}
_REPORT_SCHEMA = (
    "setting string, largest_share double, uncovered bigint, links bigint, true_links bigint, "
    "false_links bigint, missed_matches bigint, f1 double, chosen boolean"
)
_LINKS_SCHEMA = "messy_id bigint, canonical_id bigint, confidence double"


class _Trial(NamedTuple):
    model: LinkModel | None
    picks: list[SelectedRule]
    links: int
    true_links: int
    false_links: int
    missed_matches: int

    @property
    def f1(self) -> float:
        numerator = 2 * self.true_links
        return (
            numerator / (numerator + self.false_links + self.missed_matches)
            if numerator
            else 0.0
        )


def choose_training_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_through: int = TRAIN_THROUGH,
) -> DataFrame:
    """Train with different fields, limits and penalties, and save the model with the best F1.

    In addition to ``SETTINGS_VARIANTS``, a ``tuned`` variant uses the penalty selected by
    cross-validation on the training pairs. Links are evaluated only on label rounds after
    ``train_through``. Writes a matches table per variant, and all variants' rules to
    ``setting_rules``.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, output_dir)
    records = inputs.records(DEFAULT_SETTINGS.columns)
    examples = build_training_examples(
        inputs.judged(records), DEFAULT_SETTINGS.evidence
    )
    is_train = col("label_round") <= train_through
    train = examples.where(is_train)
    held_out = examples.where(~is_train).select(*PAIR_KEYS, "label")
    rule_stats, tuned_settings = run_concurrently(
        spark,
        lambda: measure_rules(
            *records, train.where(is_match()), DEFAULT_SETTINGS.rules
        ),
        lambda: _tune_penalty(train),
    )
    variants = dict(sorted((SETTINGS_VARIANTS | {"tuned": tuned_settings}).items()))

    def run_trial(name: str, settings: TrainingSettings) -> _Trial:
        selected_rules = rule_stats.pick(settings.rules, settings.limits)
        try:
            classifier = fit_classifier(train, settings.evidence, settings.penalty)
            model = build_link_model(
                rule_stats.indispensable(selected_rules), classifier
            )
            links = store.replace(
                f"{name}_matches", link(*records, model), build_link_metadata(model)
            )
        except InsufficientLabelsError:
            model, links = None, store.replace(
                f"{name}_matches", create_local_df(spark, [], _LINKS_SCHEMA)
            )
        return _Trial(model, selected_rules, *_count_outcomes(links, held_out))

    trials = dict(
        zip(
            variants,
            run_concurrently(
                spark, *(partial(run_trial, *v) for v in variants.items())
            ),
        )
    )
    best_name = max(trials, key=lambda name: trials[name].f1)
    rule_rows = [
        (name, *rule) for name, trial in trials.items() for rule in trial.picks
    ]
    store.replace(
        "setting_rules",
        create_local_df(spark, rule_rows, f"setting string, {RULE_SELECTION_SCHEMA}"),
    )
    if trials[best_name].model:
        store.save_document("training_settings", asdict(variants[best_name]))
        resolve_model(store, trials[best_name].model)

    def build_report_row(name: str, trial: _Trial) -> tuple:
        costs = (
            rule_stats.costs[rule_name(rule)]
            for rule in rule_stats.indispensable(trial.picks)
        )
        largest_share = max(
            (pair_count / rule_stats.all_pairs for pair_count in costs), default=0.0
        )
        uncovered = sum(rule_stats.patterns.values()) - sum(
            rule.newly_covered for rule in trial.picks
        )
        return name, largest_share, uncovered, *trial[2:], trial.f1, name == best_name

    return create_local_df(
        spark, (build_report_row(*trial) for trial in trials.items()), _REPORT_SCHEMA
    )


def _tune_penalty(examples: DataFrame) -> TrainingSettings:
    best = (
        cross_validate(examples, DEFAULT_SETTINGS.evidence, PENALTY_EXPONENTS)
        .where("chosen")
        .first()
    )
    return (
        replace(DEFAULT_SETTINGS, penalty=10.0**best.penalty_exponent)
        if best
        else DEFAULT_SETTINGS
    )


def _count_outcomes(links: DataFrame, labeled_pairs: DataFrame) -> tuple[int, ...]:
    is_linked = col("confidence").isNotNull()
    outcomes = (
        is_linked,
        is_linked & is_match(),
        is_linked & ~is_match(),
        ~is_linked & is_match(),
    )
    return tuple(
        links.join(labeled_pairs, list(PAIR_KEYS), "full")
        .agg(*map(count_if, outcomes))
        .first()
    )
