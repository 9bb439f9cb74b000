"""Training jobs for blocking rules, the match classifier and the free-text address tagger."""

import logging
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelweave.functions.projection import BUILDINGS_SRID
from parcelweave.operators.blocking import (
    BASIC_PREDICATES,
    MESSY,
    WORD_PREDICATES,
    is_candidate,
    rule_columns,
    rule_name,
)
from parcelweave.operators.edits import UPSERT
from parcelweave.operators.features import TEXT_AND_POSITION_FEATURES
from parcelweave.operators.labels import (
    PAIR_KEYS,
    is_match,
    judged_pairs,
    update_label_store,
)
from parcelweave.operators.layers import to_text_link_records
from parcelweave.operators.matching import (
    find_top_matches_deduplicated,
    link,
    link_changes,
)
from parcelweave.operators.model import LINK_THRESHOLD, Classifier, LinkModel
from parcelweave.operators.rule_learning import (
    RULE_SELECTION_SCHEMA,
    SelectedRule,
    RuleLimits,
    compute_rule_coverage,
    estimate_pairs,
    measure_rules,
    generate_candidate_rules,
    rule_costs,
)
from parcelweave.operators.skew import materialize_if_large, repartition_if_small
from parcelweave.operators.tagging import WordTagger, tagged_words
from parcelweave.operators.training import (
    DEFAULT_PENALTY,
    InsufficientLabelsError,
    TrainingSettings,
    build_training_examples,
    cross_validate,
    fit_classifier,
    train_model,
)
from parcelweave.plans.inputs import Inputs, comparable
from parcelweave.plans.labelling import (
    LIKELY_RULES,
    READABLE_PAIR_COLUMNS,
    SAMPLED_COLUMNS,
    store_training_sample,
)
from parcelweave.plans.linking import (
    build_link_metadata,
    resolve_model,
    store_block_maps,
    store_links,
)
from parcelweave.schemas import BUILDING_ADDRESS_PARTS
from parcelweave.session import run_concurrently
from parcelweave.sources.scratch import materialize
from parcelweave.sources.store import TableStore
from parcelweave.sources.tables import create_local_df

# Labels with a higher ``label_round`` are held out to evaluate the model on unseen pairs.
TRAIN_THROUGH = 4
PENALTY_EXPONENTS = range(-5, 1)
_WIDENING_SCHEMA = "rule_name string, comparisons bigint, recoverable bigint, pick_no int, newly_covered bigint"

log = logging.getLogger(__name__)


def learn_and_store_links(
    inputs: Inputs,
    store: TableStore,
    train_through: int = TRAIN_THROUGH,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Link with the model in ``store``, training and saving one if none exists."""
    if store.exists("model"):
        log.info("not training, since %s holds a model", store.root)
        model = resolve_model(store)
        return store_links(*inputs.records(model.columns), model, store)

    def prepare_labels() -> DataFrame:
        labels = update_label_store(store, inputs.table("pair_labels"))
        return materialize_if_large(labels.where(col("label_round") <= train_through))

    load_records = partial(inputs.records, [*settings.columns, *SAMPLED_COLUMNS])
    labels, (messy, canonical) = run_concurrently(
        store.spark, prepare_labels, load_records
    )
    # Training and sampling need costs for mostly the same rules, so compute them once.
    compute_costs = partial(
        rule_costs, messy, canonical, [*settings.rules, *LIKELY_RULES]
    )
    join_labels = partial(judged_pairs, labels, messy, canonical)
    labelled_pairs, costs = run_concurrently(store.spark, join_labels, compute_costs)

    def train_then_link() -> tuple[LinkModel, DataFrame]:
        result = train_model(messy, canonical, labelled_pairs, settings, costs)
        links, _ = run_concurrently(
            store.spark,
            partial(store_links, messy, canonical, result.model, store),
            partial(store_rule_report, store, result.picks, result.uncovered),
        )
        return result.model, links

    write_sample = partial(store_training_sample, messy, canonical, store, costs=costs)
    (model, links), _ = run_concurrently(store.spark, train_then_link, write_sample)
    store.save_document("training_settings", asdict(settings))
    resolve_model(store, model)
    return links


def store_rule_report(
    store: TableStore, picks: list[SelectedRule], uncovered: DataFrame
) -> DataFrame:
    """Write the selected rules and the matches they leave uncovered, and return the rules."""
    reports = {
        "rule_picks": create_local_df(store.spark, picks, RULE_SELECTION_SCHEMA),
        "uncovered_matches": uncovered.select(*READABLE_PAIR_COLUMNS),
    }
    return store.replace_all(reports)["rule_picks"]


def train_and_link(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_through: int = TRAIN_THROUGH,
    fields: str = TrainingSettings.fields,
    max_pair_share: float = TrainingSettings.max_pair_share,
    max_uncovered: int = TrainingSettings.max_uncovered,
    penalty: float = TrainingSettings.penalty,
    buildings_srid: int = BUILDINGS_SRID,
) -> DataFrame:
    """Learn blocking rules and a classifier from the labels, save them, and link all buildings.

    ``fields`` is text, position, text+position or whole_address+position. Rules are added until at
    most ``max_uncovered`` labelled matches remain uncovered, excluding any rule that generates more
    than ``max_pair_share`` of all pairs. Training is skipped if the output directory already
    contains a model.
    """
    inputs = Inputs(spark, data_dir, buildings_srid)
    store = TableStore(spark, output_dir)
    settings = TrainingSettings(fields, max_pair_share, max_uncovered, penalty)
    return learn_and_store_links(inputs, store, train_through, settings)


def retrain_link_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on all labels and return the links that would change under the new model.

    The saved model stays active. The new one is saved as ``candidate_model`` for later promotion.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, output_dir)
    active_model = resolve_model(store)
    messy, canonical = inputs.records(
        [*TrainingSettings().columns, *active_model.columns]
    )

    def retrain_and_link() -> DataFrame:
        labels = update_label_store(store, inputs.table("pair_labels"))
        model = train_model(
            messy, canonical, judged_pairs(labels, messy, canonical)
        ).model
        links = store.replace("candidate_matches", link(messy, canonical, model))
        store.save_document("candidate_model", model.to_document())
        return links

    old_links, new_links = run_concurrently(
        spark,
        lambda: store.replace(
            "matches",
            link(messy, canonical, active_model),
            build_link_metadata(active_model),
        ),
        retrain_and_link,
    )
    return store.replace("link_changes", link_changes(old_links, new_links))


def adopt_candidate(spark: SparkSession, output_dir: str) -> DataFrame:
    """Promote the candidate model and matches written by ``retrain_link_changes``."""
    store = TableStore(spark, output_dir)
    model = resolve_model(
        store, LinkModel.from_document(store.load_document("candidate_model"))
    )
    return store.replace(
        "matches", store.read("candidate_matches"), build_link_metadata(model)
    )


def train_match_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_through: int = TRAIN_THROUGH,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit and save the match classifier, and return the match probability of each held-out pair.

    The result is empty if the training labels lack either matches or distinct pairs.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, output_dir)
    features = TEXT_AND_POSITION_FEATURES
    examples = build_training_examples(inputs.judged(), features)
    is_held_out = col("label_round") > train_through
    try:
        classifier = fit_classifier(examples.where(~is_held_out), features, penalty)
    except InsufficientLabelsError:
        return examples.select(
            *PAIR_KEYS, "label", lit(0.0).alias("probability")
        ).limit(0)
    store.save_document("classifier", classifier.to_document())
    probability = Classifier.from_document(
        store.load_document("classifier")
    ).confidence()
    return examples.where(is_held_out).select(
        *PAIR_KEYS, "label", probability.alias("probability")
    )


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regularization strengths by cross-validation and flag the best."""
    inputs = Inputs(spark, data_dir)
    features = TEXT_AND_POSITION_FEATURES
    examples = build_training_examples(inputs.judged(), features)
    return cross_validate(examples, features, PENALTY_EXPONENTS)


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs each candidate blocking rule would generate and the matches it covers."""
    inputs = Inputs(spark, data_dir)
    rules = generate_candidate_rules()
    records = inputs.records(rule_columns(rules))
    return compute_rule_coverage(
        *records, inputs.judged(records).where(is_match()), rules
    )


def estimate_rule_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate blocking rule's pair count in one pass, without shuffling keys."""
    return estimate_pairs(
        *Inputs(spark, data_dir).standardized(), generate_candidate_rules()
    )


def learn_blocking_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_uncovered: int = RuleLimits.max_uncovered,
    max_pair_share: float = RuleLimits.max_pair_share,
) -> DataFrame:
    """Select low-cost rules covering nearly all labelled matches, and write uncovered matches."""
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, output_dir)
    rules = generate_candidate_rules()
    records = inputs.records(["address", *rule_columns(rules)])
    matches = inputs.judged(records).where(is_match())
    limits = RuleLimits(max_pair_share, max_uncovered)
    selections = measure_rules(*records, matches, rules).pick(rules, limits)
    selected_rules = [s.rule for s in selections]
    store.save_document(
        "blocking_rules", {"rules": [rule_name(rule) for rule in selected_rules]}
    )
    return store_rule_report(
        store, selections, matches.where(~is_candidate(selected_rules))
    )


def widen_blocking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_uncovered: int = RuleLimits.max_uncovered,
    max_pair_share: float = RuleLimits.max_pair_share,
) -> DataFrame:
    """Find extra rules, including word-level ones, for the labelled matches that blocking misses.

    Returns each rule's cost and recoverable match count. The saved model plus the selected rules is
    written as ``widened_model``, along with its block maps and the matches that remain uncovered.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, output_dir)
    model = resolve_model(store)
    rules = generate_candidate_rules(BASIC_PREDICATES | WORD_PREDICATES)
    records = inputs.records(["address", *rule_columns([*rules, *model.rules])])
    uncovered = materialize(
        inputs.judged(records).where(is_match() & ~is_candidate(model.rules))
    )
    rule_stats = measure_rules(*records, uncovered, rules)
    selections = rule_stats.pick(rules, RuleLimits(max_pair_share, max_uncovered))
    widened_model = LinkModel(
        (*model.rules, *(s.rule for s in selections)), model.classifier
    )
    run_concurrently(
        spark,
        lambda: store_block_maps(*records, widened_model, store, prefix="widened_"),
        lambda: store_rule_report(
            store, selections, uncovered.where(~is_candidate(widened_model.rules))
        ),
    )
    store.save_document("widened_model", widened_model.to_document())
    selection_by_rule = {s.rule_name: (s.pick_no, s.newly_covered) for s in selections}
    report_rows = (
        (
            name,
            cost if cost < 2**63 else None,
            rule_stats.covered_by(name),
            *selection_by_rule.get(name, ()),
        )
        for name, cost in sorted(rule_stats.costs.items())
    )
    return create_local_df(spark, report_rows, _WIDENING_SCHEMA)


def link_tax_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link the assessor's free-text locations to addresses using a model trained on text only."""
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, output_dir)
    settings = TrainingSettings("text")
    buildings, canonical = inputs.records(settings.columns)
    labelled_pairs = inputs.judged((buildings, canonical))
    model = train_model(buildings, canonical, labelled_pairs, settings).model
    store.save_document("location_model", model.to_document())

    locations = materialize_if_large(
        inputs.table("taxes").select("property_location").dropna().distinct()
    )
    messy = comparable(
        to_text_link_records(locations, "property_location"),
        MESSY,
        inputs.vocabulary,
        model,
    )
    # Deduplicate: units in one building have different text but identical address components.
    top_matches = find_top_matches_deduplicated(
        messy, canonical, model, 1, LINK_THRESHOLD
    )
    links = top_matches.selectExpr(
        "messy_id AS property_location", "canonical_id", "confidence"
    )
    return locations.join(
        store.replace("location_matches", links), "property_location", "left"
    )


def tag_address_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an address component tagger on the buildings and tag the words in upsert edits."""
    inputs = Inputs(spark, data_dir)
    address_cols = BUILDING_ADDRESS_PARTS
    tagger = WordTagger.train(inputs.footprints, address_cols)
    tagger.save(TableStore(spark, output_dir))
    upserts = inputs.table("building_edits").where(col("edit_kind") == UPSERT)
    deduped = repartition_if_small(
        upserts.select("edit_id", *address_cols).distinct(), "edit_id"
    )
    return tagger.tag(
        deduped.select("edit_id", tagged_words(address_cols)["word"].alias("words"))
    )
