"""Tests that evaluate trained models on held-out labels."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import mean

import pytest

from parcelweave.operators.blocking import pair_candidates
from parcelweave.operators.labels import judged_pairs
from parcelweave.operators.model import DEFAULT_MODEL, LinkModel
from parcelweave.operators.tagging import WordTagger
from parcelweave.operators.training import (
    InsufficientLabelsError,
    TrainingSettings,
    train_model,
)
from parcelweave.plans import learning, tuning
from parcelweave.plans.properties import property_table_learned
from parcelweave.schemas import BUILDING_ADDRESS_PARTS
from parcelweave.sources.store import TableStore
from parcelweave.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    run_reference_query,
    read_rows,
    replace_tables,
    collect_rows,
)


def pair_of(row) -> tuple:
    return row["messy_id"], row["canonical_id"]


def accuracy(rows, score_column) -> float:
    return mean((row[score_column] > 0.5) == (row["label"] == "match") for row in rows)


@pytest.fixture(scope="module")
def judged(duck):
    return run_reference_query(duck, "judged_scores")


@pytest.fixture(scope="module")
def held_out(judged):
    return [row for row in judged if row["label_round"] > learning.TRAIN_THROUGH]


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("trained")))
    return store, collect_rows(learning.train_and_link(spark, data_dir, store.root))


@pytest.fixture(scope="module")
def only_matches(tiny_dir, tmp_path_factory):
    labels = [
        row for row in read_rows(tiny_dir, "pair_labels") if row["label"] == "match"
    ]
    return replace_tables(
        tmp_path_factory.mktemp("one label"), tiny_dir, pair_labels=labels
    )


def test_trained_model_f1_is_comparable_to_default_on_held_out_pairs(
    trained, duck, held_out
):
    def f1_score(links) -> float:
        linked = set(map(pair_of, links)) & set(map(pair_of, held_out))
        matches = {pair_of(row) for row in held_out if row["label"] == "match"}
        return 2 * len(linked & matches) / (len(linked) + len(matches))

    _, links = trained
    assert f1_score(links) >= f1_score(run_reference_query(duck, "links")) - 0.02
    assert len({row["messy_id"] for row in links}) == len(links)
    assert all(0.8 < row["confidence"] <= 1 for row in links)


def test_training_saves_selected_rules_labels_and_sample(trained, duck):
    store, links = trained
    first_rule, *_, last_rule = sorted(store.read("rule_picks").collect())
    assert first_rule.pairs < 2 * len(links)
    assert last_rule.left_uncovered == store.read("uncovered_matches").count() <= 5
    assert store.read("training_sample").count() == 75_000
    assert_same_rows(store.read("labels"), run_reference_query(duck, "merge_labels"))


def test_row_order_and_held_out_labels_do_not_affect_model(
    spark, data_dir, trained, tmp_path
):
    flipped = {"match": "distinct", "distinct": "match"}
    labels = [
        (
            row | {"label": flipped.get(row["label"], "unsure")}
            if row["label_round"] > 4
            else row
        )
        for row in read_rows(data_dir, "pair_labels")[::-1]
    ]
    buildings = read_rows(data_dir, "buildings")[::-1]
    input_dir = replace_tables(
        tmp_path, data_dir, pair_labels=labels, buildings=buildings
    )
    assert sorted(
        collect_rows(learning.train_and_link(spark, input_dir)), key=pair_of
    ) == sorted(trained[1], key=pair_of)


def test_property_table_reuses_saved_model(spark, data_dir, duck, trained, tmp_path):
    store, links = trained
    unlabelled_dir = replace_tables(tmp_path, data_dir, pair_labels=[])
    properties_df = property_table_learned(spark, unlabelled_dir, store.root)
    tax_counts = Counter(
        row["gid"]
        for row in run_reference_query(duck, "address_assessments")
        if row["assessed"]
    )
    expected = Counter(
        {tuple(link.values()): tax_counts[link["canonical_id"]] for link in links}
    )
    assert Counter(row[:3] for row in properties_df.collect()) == expected
    assert properties_df.columns[3:] == list(
        run_reference_query(duck, "property_table")[0]
    )
    assert store.version("model") == 1


def test_training_requires_both_label_classes(spark, only_matches, output_dir):
    with pytest.raises(InsufficientLabelsError):
        learning.train_and_link(spark, only_matches, output_dir)
    assert not TableStore(spark, output_dir).exists("model")
    assert learning.train_match_classifier(spark, only_matches).isEmpty()
    scores = learning.cross_validate_classifier(spark, only_matches).collect()
    assert {row[4:] for row in scores} == {(None, None, False)}
    trials = tuning.choose_training_settings(spark, only_matches).collect()
    assert {row.links for row in trials} == {0}


def test_rule_selection_counts_all_records_and_enforces_max_pair_share(spark):
    # 40% of the records share one location, so every position-based rule yields too many pairs.
    records_df = spark.range(500).selectExpr(
        "id AS gid", "-87.0005D + if(id < 200, 0, id) / 100 AS lng", "41.0005D AS lat"
    )
    labels = [(n, n + n % 2, "distinct" if n % 2 else "match") for n in range(300, 340)]
    labels_df = create_local_df(
        spark, labels, "messy_id bigint, canonical_id bigint, label string"
    )
    labelled_pairs = judged_pairs(labels_df, records_df, records_df)
    with pytest.raises(InsufficientLabelsError, match="share of pairs"):
        train_model(
            records_df, records_df, labelled_pairs, TrainingSettings("position")
        )
    (selected,) = train_model(
        records_df,
        records_df,
        labelled_pairs,
        TrainingSettings("position", max_pair_share=0.2),
    ).picks
    assert (
        selected.pairs
        == pair_candidates(records_df, records_df, [selected.rule]).count()
        == 200**2 + 300
    )


def test_model_supports_whole_address_feature(spark, tiny_dir, output_dir):
    options = dict(fields="whole_address+position", max_uncovered=0, penalty=0.01)
    assert learning.train_and_link(spark, tiny_dir, output_dir, **options).count() > 300
    model = TableStore(spark, output_dir).load_document("model")
    assert model["weights"]["whole_address_distance"] < 0


def test_tuning_saves_model_with_best_held_out_f1(
    spark, data_dir, trained, held_out, output_dir
):
    trials = tuning.choose_training_settings(spark, data_dir, output_dir).collect()
    report = {row.setting: row for row in trials}
    store = TableStore(spark, output_dir)
    assert_same_rows(store.read("default_matches"), trained[1])
    matches = {pair_of(row) for row in held_out if row["label"] == "match"}
    for name, row in report.items():
        linked = set(map(pair_of, store.read(f"{name}_matches").collect()))
        assert (row.links, row.true_links) == (len(linked), len(linked & matches))
        assert row.largest_share <= (0.001 if name == "lean" else 0.1)
    best_setting = min(report, key=lambda name: (-report[name].f1, name))
    assert [name for name, row in report.items() if row.chosen] == [best_setting]
    assert (
        store.load_document("model") == store.notes(f"{best_setting}_matches")["model"]
    )
    for name, columns in (("position", {"lng", "lat"}), ("text", set())):
        model_columns = LinkModel.from_document(
            store.notes(f"{name}_matches")["model"]
        ).columns
        assert {"lng", "lat"} & {*model_columns} == columns and (
            name == "text" or len(model_columns) == 2
        )


def test_classifier_is_at_least_as_accurate_as_default_on_held_out_pairs(
    spark, data_dir, held_out
):
    predictions = collect_rows(learning.train_match_classifier(spark, data_dir))
    assert sorted(map(pair_of, predictions)) == sorted(map(pair_of, held_out))
    assert accuracy(predictions, "probability") >= accuracy(held_out, "confidence")


def test_cross_validation_selects_penalty_with_lowest_log_loss(spark, data_dir, judged):
    scores = learning.cross_validate_classifier(spark, data_dir).collect()
    fold_sizes = Counter(row["label_round"] % 3 for row in judged)
    assert sorted(row[:3] for row in scores) == [
        (exponent, fold, fold_sizes[fold])
        for exponent in range(-5, 1)
        for fold in range(3)
    ]
    losses = Counter()
    for row in scores:
        losses[row.penalty_exponent] += row.pairs * row.log_loss / len(judged)
    selected_scores = [row for row in scores if row.chosen]
    assert [row.penalty_exponent for row in selected_scores] == [
        min(losses, key=losses.get)
    ] * 3
    assert 0 < min(losses.values()) < losses[0] < math.log(2)
    correct_count = sum(row.pairs * row.accuracy for row in selected_scores)
    assert correct_count / len(judged) >= accuracy(judged, "confidence")


def test_rules_are_selected_greedily_by_matches_per_pair(
    spark, data_dir, duck, judged, output_dir
):
    coverage = defaultdict(set)
    for row in run_reference_query(duck, "covered_matches"):
        coverage[row["rule_name"]].add(pair_of(row))
    rules = run_reference_query(duck, "rule_coverage")
    costs = {
        row["rule_name"]: row["pairs"] for row in rules if 0 < row["pair_share"] <= 0.1
    }
    uncovered, expected = {
        pair_of(row) for row in judged if row["label"] == "match"
    }, []
    while len(uncovered) > 5 and any(coverage[name] & uncovered for name in costs):
        name = min(
            costs,
            key=lambda name: (
                -Fraction(len(coverage[name] & uncovered), costs[name]),
                name,
            ),
        )
        gain, uncovered = len(coverage[name] & uncovered), uncovered - coverage[name]
        expected.append((len(expected) + 1, name, costs[name], gain, len(uncovered)))

    assert (
        sorted(learning.learn_blocking_rules(spark, data_dir, output_dir).collect())
        == expected
    )
    store = TableStore(spark, output_dir)
    assert store.load_document("blocking_rules") == {
        "rules": [step[1] for step in expected]
    }
    assert set(map(pair_of, store.read("uncovered_matches").collect())) == uncovered


def test_tax_locations_are_linked_to_parcels_by_text_only(spark, data_dir, duck):
    ground_truth = dict(
        duck.sql(
            """SELECT property_location, list(gid) FILTER (gid NOT NULL) FROM taxes t
            LEFT JOIN addresses a ON rtrim(a.pin, ' ') = rtrim(t.pin, ' ')
            WHERE property_location NOT NULL GROUP BY ALL"""
        ).fetchall()
    )
    actual = learning.link_tax_locations(spark, data_dir).collect()
    assert sorted(row.property_location for row in actual) == sorted(ground_truth)
    linkable = [row for row in actual if ground_truth[row.property_location]]
    linked = [row for row in linkable if row.canonical_id is not None]
    assert len(linked) / len(linkable) >= 0.85
    assert (
        mean(row.canonical_id in ground_truth[row.property_location] for row in linked)
        >= 0.85
    )


def test_tagger_labels_unseen_words_case_insensitively(spark, data_dir, output_dir):
    ground_truth = {}
    for edit in read_rows(data_dir, "building_edits"):
        if edit["edit_kind"] == "upsert":
            words = [
                (w, tag)
                for tag in BUILDING_ADDRESS_PARTS
                for w in (edit[tag] or "").encode().split()
            ]
            ground_truth |= {
                (edit["edit_id"], n, w.decode()): tag
                for n, (w, tag) in enumerate(words, 1)
            }
    tagged = learning.tag_address_words(spark, data_dir, output_dir).collect()
    assert sorted(row[:3] for row in tagged) == sorted(ground_truth)
    assert mean(ground_truth[row[:3]] == row.tag for row in tagged) >= 0.98

    text = "99999 Rear N Unheardof Av"
    words_df = create_local_df(
        spark, [(text.split(),), (text.lower().split(),)], "words array<string>"
    )
    loaded_tagger = WordTagger.load(TableStore(spark, output_dir))
    tags_df = loaded_tagger.tag(words_df).select("word_no", "tag").distinct()
    assert [tag for _, tag in sorted(tags_df.collect())] == [
        *BUILDING_ADDRESS_PARTS[:4],
        "st_type1",
    ]


def test_retraining_reports_link_changes_and_defers_model_promotion(
    spark, data_dir, duck, output_dir
):
    changes = learning.retrain_link_changes(spark, data_dir, output_dir).collect()
    store = TableStore(spark, output_dir)
    assert LinkModel.from_document(store.load_document("model")) == DEFAULT_MODEL

    links = dict(map(pair_of, run_reference_query(duck, "links")))
    assert {row.link_change for row in changes} == {"added", "removed", "moved"}
    for row in changes:
        assert links.pop(row.gid, None) == row.old_address_gid != row.new_address_gid
    links |= {
        row.gid: row.new_address_gid for row in changes if row.link_change != "removed"
    }
    assert (
        dict(map(pair_of, learning.adopt_candidate(spark, output_dir).collect()))
        == links
    )
    assert store.load_document("model") == store.load_document("candidate_model")
