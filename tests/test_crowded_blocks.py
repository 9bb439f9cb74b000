"""Optimizations for skewed blocks must return the same results as comparing all candidates."""

import math
import random

import pytest

from parcelweave.operators import heaps, matching, nearest, skew
from parcelweave.operators.blocking import (
    CANONICAL,
    MESSY,
    count_candidates,
    pair_candidates,
)
from parcelweave.operators.contenders import find_ambiguous_links
from parcelweave.operators.duplicates import duplicate_clusters
from parcelweave.operators.features import (
    EDIT_FEATURES,
    TEXT_AND_POSITION_FEATURES,
    FeatureSpec,
)
from parcelweave.operators.model import DEFAULT_MODEL, Classifier, LinkModel
from parcelweave.sources.scratch import materialize
from parcelweave.sources.tables import create_local_df
from tests import brute_force
from tests.made_up import position
from tests.support import assert_same_rows, collect_rows

SCHEMA = "gid bigint, house string, street string, lng double, lat double"


def make_skewed_records(seed: int, size: int = 450) -> list[dict]:
    """Generate records skewed by duplicates and by identical or similar positions and text."""
    rng = random.Random(seed)

    def make_record(gid: int) -> dict:
        spread_ft = rng.choice([0, 0, 0.05, 2, 60, 400, 3000])
        lng, lat = position(
            rng.uniform(-spread_ft, spread_ft), rng.uniform(-spread_ft, spread_ft)
        )
        return {
            "gid": gid,
            "house": rng.choice(["7", "7", "7", "17", None, str(rng.randint(1, 300))]),
            "street": rng.choice(
                ["STATE"] * 4 + ["STAKE", "STAKES", "SLATE", "LAKE", None]
            ),
            **(
                {"lng": lng, "lat": lat}
                if rng.random() > 0.1
                else {"lng": None, "lat": None}
            ),
        }

    return [make_record(gid) for gid in rng.sample(range(10 * size), size)]


def to_dataframe(spark, records):
    return materialize(
        create_local_df(spark, (record.values() for record in records), SCHEMA)
    )


@pytest.fixture(scope="module")
def towns():
    return make_skewed_records(1), make_skewed_records(2)


@pytest.fixture(scope="module")
def frames(spark, towns):
    return [to_dataframe(spark, records) for records in towns]


@pytest.fixture(scope="module")
def ranked(towns):
    return brute_force.scored_candidates(*towns)


@pytest.fixture
def always_crowded(monkeypatch):
    monkeypatch.setattr(matching, "PAIRS_PER_RECORD", 0)
    monkeypatch.setattr(matching, "MIN_CROWDED_PAIRS", 0)


@pytest.mark.parametrize("n, threshold", [(1, 0.8), (3, None)])
def test_top_matches_are_exact(frames, ranked, always_crowded, n, threshold):
    expected = [
        pair | {"match_rank": rank}
        for pairs in ranked.values()
        for rank, pair in enumerate(pairs[:n], 1)
        if pair["confidence"] > (threshold or 0)
    ]
    assert_same_rows(
        matching.find_top_matches(*frames, DEFAULT_MODEL, n, threshold), expected
    )


@pytest.mark.parametrize("threshold", [0.01, 0.1, 0.6, 0.8, 0.95, 0.985, 0.997])
def test_split_blocks_keep_all_pairs_above_threshold(
    frames, ranked, always_crowded, threshold
):
    expected = [
        pair
        for pairs in ranked.values()
        for pair in pairs
        if pair["confidence"] > threshold
    ]
    assert_same_rows(
        matching.find_pairs_above_threshold(*frames, DEFAULT_MODEL, threshold), expected
    )


@pytest.mark.parametrize("evidence", [EDIT_FEATURES, TEXT_AND_POSITION_FEATURES])
def test_pruning_keeps_all_pairs_above_threshold_for_any_weights(frames, evidence):
    rng = random.Random(8)
    pairs_df = materialize(pair_candidates(*frames, DEFAULT_MODEL.rules)).selectExpr(
        "*",
        *(f"right({side}_house, 1) AS {side}_direction" for side in (MESSY, CANONICAL)),
        *(
            f"substr({side}_street, 4) AS {side}_street_type"
            for side in (MESSY, CANONICAL)
        ),
    )
    for _ in range(3):
        weights = {name: rng.uniform(-3, 1.5) for name in evidence.features}
        classifier = Classifier(evidence, 1.0, weights)
        pruned_df = classifier.may_exceed(pairs_df, 0.5)
        passing = [
            classifier.score(df).where("confidence > 0.5")
            for df in (pairs_df, pruned_df)
        ]
        assert (
            0
            < passing[0].count()
            == passing[1].count()
            <= pruned_df.count()
            < pairs_df.count()
        )


def test_hot_blocks_are_tiled_without_changing_links(
    frames, ranked, no_broadcast, monkeypatch
):
    monkeypatch.setattr(skew, "TILE_WORK", 500)
    expected = [
        pairs[0] for pairs in ranked.values() if pairs and pairs[0]["confidence"] > 0.8
    ]
    assert_same_rows(matching.link(*frames, DEFAULT_MODEL), expected)


@pytest.mark.parametrize("shared", ["text", "position"])
def test_block_containing_all_records_avoids_cartesian_product(spark, shared):
    select_exprs = {
        "text": "'7', 'STATE', -87D + id / 500, 41D",
        "position": "'' || id, 'S' || id, -87D, 41D",
    }
    df = spark.sql(f"SELECT id, {select_exprs[shared]} FROM range(4000)").toDF(
        *make_skewed_records(0, 1)[0]
    )
    unsplit_plan = matching.plan_block_join(df, df, DEFAULT_MODEL)
    split_plan = matching.plan_block_join(
        df, df, DEFAULT_MODEL, 0.8, unsplit_plan.crowded_rules
    )
    assert len(unsplit_plan.crowded_rules) == 1
    assert split_plan.joined().count() < 10 * 4000


def make_trained_style_model(**weights: float) -> LinkModel:
    """Build a model that, like a trained one, matches identical text at any distance."""
    spec = FeatureSpec(
        ("other_house", "street", "separation"), (("other_house", "separation"),)
    )
    default_weights = dict(
        zip(spec.features, (-5.9, -3.8, -7.2, -3.8, -4.2, 0.1, -5.6))
    )
    return LinkModel(
        DEFAULT_MODEL.rules, Classifier(spec, 8.7, default_weights | weights)
    )


@pytest.mark.parametrize(
    "model, n, threshold",
    [
        (make_trained_style_model(), 1, 0.8),
        (make_trained_style_model(other_house_by_separation=12.0), 3, None),
    ],
)
def test_top_matches_are_exact_for_weights_of_any_sign(
    frames, monkeypatch, model, n, threshold
):
    expected = collect_rows(matching.find_top_matches(*frames, model, n, threshold))
    monkeypatch.setattr(matching, "PAIRS_PER_RECORD", 0)
    monkeypatch.setattr(matching, "MIN_CROWDED_PAIRS", 0)
    monkeypatch.setattr(heaps, "MIN_HEAP", 4)
    assert_same_rows(matching.find_top_matches(*frames, model, n, threshold), expected)


@pytest.mark.parametrize(
    "model, n, threshold",
    [(make_trained_style_model(), 1, 0.8), (DEFAULT_MODEL, 3, None)],
)
def test_ranking_identical_text_block_scores_few_pairs(
    spark, monkeypatch, model, n, threshold
):
    def make_same_address_records(seed: int) -> list[dict]:
        rng = random.Random(seed)
        positions = (
            position(rng.uniform(0, 2e5), rng.uniform(0, 9e4)) for _ in range(4000)
        )
        address = {"house": "7", "street": "STATE"}
        return [
            dict(gid=gid, **address, lng=x, lat=y)
            for gid, (x, y) in enumerate(positions)
        ]

    def learned_confidence(a: dict, b: dict) -> float:
        km = brute_force.haversine(a, b)
        return 1 / (1 + math.exp(7.2 * km / (km + 0.01) - 8.7))

    def count_and_score(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_scores_above(pairs_df, *args)

    pair_counts = []
    original_scores_above = matching.scores_above
    monkeypatch.setattr(matching, "scores_above", count_and_score)
    messy = make_same_address_records(1)
    canonical = make_same_address_records(2)
    input_dfs = to_dataframe(spark, messy), to_dataframe(spark, canonical)
    actual_df = matching.find_top_matches(*input_dfs, model, n, threshold)
    assert sum(pair_counts) < 200 * len(messy)

    confidence = (
        brute_force.confidence if model == DEFAULT_MODEL else learned_confidence
    )
    expected = [
        (record["gid"], other["gid"], rank)
        for record in messy[:150]
        for rank, other in enumerate(
            sorted(canonical, key=lambda c: -confidence(record, c))[:n], 1
        )
    ]
    assert sorted(
        actual_df.where("messy_id < 150").drop("confidence").collect()
    ) == sorted(expected)


def test_ambiguous_matches_are_counted_once_in_split_blocks(
    spark, frames, ranked, always_crowded
):
    pin_expr = "CASE gid % 3 WHEN 0 THEN gid WHEN 1 THEN gid % 5 END"
    pins_df = frames[1].selectExpr("gid", f"string({pin_expr}) AS pin")
    pin_by_gid, expected = dict(pins_df.collect()), []
    for gid, pairs in ranked.items():
        if (
            len(
                ids := [
                    pair["canonical_id"] for pair in pairs if pair["confidence"] > 0.8
                ]
            )
            > 1
        ):
            expected.append(
                (gid, len(ids), *ids[:2], len({*map(pin_by_gid.get, ids)} - {None}))
            )
    actual_df = find_ambiguous_links(*frames, pins_df, DEFAULT_MODEL)
    assert sorted(
        actual_df.drop("best_confidence", "second_confidence").collect()
    ) == sorted(expected)


def test_candidates_are_counted_without_generating_pairs(frames, towns, ranked):
    keyed_gids = [
        record["gid"] for record in towns[0] if brute_force.block_keys(record)
    ]
    counts_df = count_candidates(*frames, DEFAULT_MODEL.rules)
    assert dict(counts_df.collect()) == {gid: len(ranked[gid]) for gid in keyed_gids}


@pytest.mark.parametrize("threshold", [0.8, 0.993])
def test_duplicate_clusters_are_exact(frames, towns, always_crowded, threshold):
    records = towns[1]
    scored = (
        pair
        for pairs in brute_force.scored_candidates(records, records).values()
        for pair in pairs
    )
    edges = (
        (p["messy_id"], p["canonical_id"])
        for p in scored
        if p["confidence"] > threshold
    )
    clusters = brute_force.connected_components(
        (record["gid"] for record in records), edges
    )
    expected = [(gid, min(cluster), len(cluster)) for gid, cluster in clusters.items()]
    actual_df = duplicate_clusters(frames[1], DEFAULT_MODEL, threshold)
    assert sorted(actual_df.collect()) == sorted(expected)


def test_finds_nearest_neighbor_in_dense_clusters(frames, towns, monkeypatch):
    monkeypatch.setattr(nearest, "MAX_POINTS_PER_CELL", 40)
    messy, canonical = (
        [record for record in records if record["lng"]] for records in towns
    )
    nearest_by_gid = {
        m["gid"]: min((brute_force.haversine(m, c), c["gid"]) for c in canonical)
        for m in messy
    }
    expected = [
        {"messy_id": messy_id, "canonical_id": canonical_id, "km": km}
        for messy_id, (km, canonical_id) in nearest_by_gid.items()
        if km <= 0.1
    ]
    assert_same_rows(nearest.find_nearest_within(*frames, 0.1), expected)
