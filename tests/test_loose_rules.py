"""Low-selectivity blocking rules must need few comparisons and still find every top match."""

import random
import re

import pytest
from pyspark.sql.functions import col, concat, lit, when

from parcelweave.functions.alignment import (
    gap_distance,
    least_gap_distance,
    letter_mask,
)
from parcelweave.operators import matching
from parcelweave.operators.blocking import MESSY, pair_candidates
from parcelweave.operators.features import (
    TEXT_AND_POSITION_FEATURES,
    TEXT_FEATURES,
    FeatureSpec,
)
from parcelweave.operators.likeness import SimilarityBlocker
from parcelweave.operators.model import Classifier, LinkModel
from parcelweave.sources.scratch import materialize
from parcelweave.sources.tables import create_local_df
from tests.made_up import position
from tests.support import assert_same_rows, collect_rows

SCHEMA = (
    "gid bigint, house string, direction string, street string, street_type string, "
    "lng double, lat double"
)
BASE_WEIGHTS = {
    "other_house_distance": -5.5,
    "direction_distance": -1.9,
    "street_distance": -3.8,
    "street_type_distance": -1.4,
    "separation_distance": -7.0,
    "other_house_by_separation": -3.8,
    "house_by_separation": 0.9,
    "house_missing": -3.9,
    "street_type_missing": 0.2,
    "separation_missing": -5.4,
}


def loose_model(
    feature_spec: FeatureSpec = TEXT_AND_POSITION_FEATURES, **overrides: float
) -> LinkModel:
    weights = {
        name: BASE_WEIGHTS.get(name, 0.0) for name in feature_spec.features
    } | overrides
    intercept = 8.4 if "lng" in feature_spec.columns else 4.3
    return LinkModel(
        (("direction", "street_type"),), Classifier(feature_spec, intercept, weights)
    )


def make_noisy_records(spark, seed: int):
    """Generate synthetic records with typos and missing values across all address fields."""
    rng = random.Random(seed)

    def make_record(gid: int) -> tuple:
        max_offset_feet = rng.choice([30, 300, 3000, 30_000])
        coords = position(
            rng.uniform(0, max_offset_feet), rng.uniform(0, max_offset_feet)
        )
        return (
            gid,
            rng.choice([None, "" if seed > 2 else "1", *map(str, range(5, 25))]),
            rng.choice(["N", "N", "S", None]),
            rng.choice(
                ["STATE", "STAKE", "STAKES", "TASTE", "LAKE", "BURLINGTON", None]
            ),
            rng.choice(["ST", "ST", "AVE", None]),
            *(coords if rng.random() > 0.15 else (None, None)),
        )

    return materialize(create_local_df(spark, map(make_record, range(400)), SCHEMA))


def make_street_grid(spark):
    """Generate synthetic streets that share the same ten house numbers, direction and type."""
    address_exprs = (
        "string(id % 10)",
        "'N'",
        "upper(left(md5(string(id DIV 10)), 8))",
        "'ST'",
    )
    records_df = spark.range(3000).selectExpr(
        "id", *address_exprs, "-87D + id % 10 / 2e3", "41D + id / 1e4"
    )
    return materialize(records_df.toDF(*create_local_df(spark, [], SCHEMA).columns))


@pytest.fixture
def few_pairs(monkeypatch):
    """Fail joins that compare each ``make_street_grid`` row with 1/6 of its house number block."""
    original_join = matching.BlockJoin.joined

    def checked_join(block_join):
        assert block_join.work < 50 * 3000
        return original_join(block_join)

    monkeypatch.setattr(matching.BlockJoin, "joined", checked_join)


@pytest.mark.parametrize(
    "model, n, seed",
    [
        (loose_model(), 1, 1),
        (loose_model(house_missing=1.0, street_by_separation=2.0), 2, 3),
        (loose_model(TEXT_FEATURES), 1, 1),
    ],
)
def test_top_matches_agree_with_exhaustive_scoring(spark, monkeypatch, model, n, seed):
    input_dfs = make_noisy_records(spark, seed), make_noisy_records(spark, seed + 1)
    scored_df = model.classifier.score(pair_candidates(*input_dfs, model.rules))
    above_threshold_df = scored_df.select(*matching.LINK_COLUMNS).where(
        "confidence > 0.8"
    )
    expected = collect_rows(matching.rank_matches(above_threshold_df, n))
    monkeypatch.setattr(matching, "PAIRS_PER_RECORD", 0)
    monkeypatch.setattr(matching, "MIN_CROWDED_PAIRS", 0)
    assert len(expected) > 50
    assert_same_rows(matching.find_top_matches(*input_dfs, model, n, 0.8), expected)


def test_rule_pairing_all_records_needs_few_comparisons(spark, few_pairs):
    grid_df = make_street_grid(spark)
    assert (
        matching.link(grid_df, grid_df, loose_model())
        .where("messy_id = canonical_id")
        .count()
        == 3000
    )


def test_letter_masks_give_lower_bound_on_gap_distance(spark):
    # Synthetic strings, including characters in the same mask class and a four-byte character.
    rng = random.Random(5)
    texts = ["".join(rng.choices("AaBC1Q É𝔸", k=rng.randrange(9))) for _ in range(4000)]
    pairs_df = create_local_df(spark, zip(texts, reversed(texts)), "a string, b string")
    cols = col("a"), col("b")
    lower_bound = least_gap_distance(*cols, list(map(letter_mask, cols)))
    results = pairs_df.select(lower_bound, gap_distance(*cols)).collect()
    assert all(bound <= distance for bound, distance in results)
    assert sum(bound for bound, _ in results) > 0.7 * sum(
        distance for _, distance in results
    )


def test_misspelled_streets_need_few_comparisons_within_house_number_block(
    spark, monkeypatch
):
    def spy_may_exceed(classifier, pairs_df, threshold):
        pair_counts.append(pairs_df.count())
        return original_may_exceed(classifier, pairs_df, threshold)

    pair_counts = []
    original_may_exceed = Classifier.may_exceed
    grid_df = make_street_grid(spark)
    monkeypatch.setattr(Classifier, "may_exceed", spy_may_exceed)
    # Inject a synthetic typo.
    misspelled_df = grid_df.withColumn("street", concat("street", lit("X")))
    links_df = matching.link(
        misspelled_df, grid_df, loose_model(TEXT_FEATURES, street_distance=-6.8)
    )
    assert links_df.where("messy_id = canonical_id").count() == 3000
    assert sum(pair_counts) < 100 * 3000


def test_block_join_is_planned_once_for_large_tables(spark, monkeypatch, few_pairs):
    def spy_plan_block_join(*args):
        calls.append(args)
        return original_plan_block_join(*args)

    calls = []
    original_plan_block_join = matching.plan_block_join
    grid_df = make_street_grid(spark)
    monkeypatch.setattr(matching, "plan_block_join", spy_plan_block_join)
    monkeypatch.setattr(
        matching.skew, "input_bytes", lambda _: 2 * matching.skew.TASK_BYTES
    )
    assert matching.link(grid_df, grid_df, loose_model()).count() == 3000
    assert len(calls) == 1


@pytest.mark.parametrize(
    "model, n, seed",
    [
        (loose_model(direction_missing=1.5), 1, 1),
        (loose_model(house_missing=1.0, street_by_separation=2.0), 2, 3),
    ],
)
def test_large_table_top_matches_agree_with_exhaustive_scoring(
    spark, no_broadcast, model, n, seed
):
    base_dfs = make_noisy_records(spark, seed), make_noisy_records(spark, seed + 1)
    input_dfs = [df.union(df.withColumn("gid", col("gid") + 400)) for df in base_dfs]
    scored_df = model.classifier.score(pair_candidates(*input_dfs, model.rules))
    above_threshold_df = scored_df.select(*matching.LINK_COLUMNS).where(
        "confidence > 0.8"
    )
    expected = collect_rows(matching.rank_matches(above_threshold_df, n))
    assert len(expected) > 100
    assert_same_rows(matching.find_top_matches(*input_dfs, model, n, 0.8), expected)


def test_large_table_linking_skips_deduplication_and_block_counting(
    spark, monkeypatch, no_broadcast, few_pairs
):
    for step in ("fold_copies", "plan_block_join"):
        monkeypatch.setattr(matching, step, lambda *_: pytest.fail("a needless pass"))
    grid_df = make_street_grid(spark)
    assert (
        matching.link(grid_df, grid_df, loose_model())
        .where("messy_id = canonical_id")
        .count()
        == 3000
    )


def test_distant_records_match_only_incomplete_records_with_same_house_number(
    spark, few_pairs
):
    grid_df = make_street_grid(spark)
    # Inject a synthetic typo and latitude offset.
    messy_df = grid_df.withColumns(
        {"street": concat("street", lit("X")), "lat": col("lat") + 1}
    )
    canonical_df = grid_df.withColumn("lng", when(col("gid") % 100 > 0, col("lng")))
    links_df = matching.link(messy_df, canonical_df, loose_model()).where(
        "messy_id = canonical_id"
    )
    assert sorted(row.messy_id for row in links_df.collect()) == list(
        range(0, 3000, 100)
    )


def test_similarity_key_codegen_stays_under_jit_method_size_limit(spark, capsys):
    blocker = SimilarityBlocker.under(loose_model().classifier, 0.8)
    blocker.close_entries(make_street_grid(spark), MESSY).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_records_resolved_by_neighbors_skip_similarity_search(
    spark, monkeypatch, no_broadcast
):
    def spy_close_entries(blocker, records_df, side):
        counts_by_side[side] = records_df.count()
        return original_close_entries(blocker, records_df, side)

    counts_by_side = {}
    original_close_entries = SimilarityBlocker.close_entries
    grid_df = make_street_grid(spark)
    monkeypatch.setattr(SimilarityBlocker, "close_entries", spy_close_entries)
    messy_df = grid_df.withColumn("lng", when(col("gid") % 100 > 0, col("lng")))
    links_df = matching.link(messy_df, grid_df, loose_model())
    assert links_df.where("messy_id = canonical_id").count() == 3000
    assert counts_by_side[MESSY] == 30


def test_higher_scoring_non_neighbor_outranks_neighbor(spark, no_broadcast):
    def make_address_df(*records):
        rows = (
            (gid, house, "N", "STATE", "ST", *coords) for gid, house, coords in records
        )
        return materialize(create_local_df(spark, rows, SCHEMA))

    # Synthetic non-neighbors: null house number, different number, null coordinates, lower score.
    messy_coords = [position(10_000 * gid, 0) for gid in range(4)]
    messy_df = make_address_df(
        *((gid, str(gid), coords) for gid, coords in enumerate(messy_coords))
    )
    offsets_feet = enumerate([60, 300, 300, 5])
    neighbors = (
        (gid, str(gid), position(10_000 * gid, feet)) for gid, feet in offsets_feet
    )
    non_neighbors = (
        (10, None, messy_coords[0]),
        (11, "9", messy_coords[1]),
        (12, "2", (None, None)),
        (13, None, messy_coords[3]),
    )
    links_df = matching.link(
        messy_df, make_address_df(*neighbors, *non_neighbors), loose_model()
    )
    assert dict(links_df.drop("confidence").collect()) == {0: 10, 1: 11, 2: 12, 3: 3}
