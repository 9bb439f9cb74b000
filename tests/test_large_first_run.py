"""Tests that the large-table code paths produce the same property table on an initial run."""

from functools import partial

import pytest

from parcelweave.operators import matching, rule_learning, sampling
from parcelweave.operators.training import TrainingSettings
from parcelweave.plans.properties import property_table_learned
from parcelweave.sources.scratch import materialize
from tests.support import assert_same_rows, collect_rows, count_shuffled_rows


def test_large_table_path_gives_same_result_without_counting_all_blocks(
    spark, data_dir, monkeypatch
):
    expected = collect_rows(property_table_learned(spark, data_dir))
    assert len(expected) > 1000
    monkeypatch.setattr(rule_learning, "MAX_BYTES_COUNTED_BY_KEY", 0)
    monkeypatch.setattr(matching.skew, "fits_broadcast", lambda _: False)
    monkeypatch.setattr(
        matching, "plan_block_join", lambda *_: pytest.fail("a needless pass")
    )
    assert_same_rows(property_table_learned(spark, data_dir), expected)


def test_rule_costs_are_computed_once_for_training_and_sampling(
    spark, data_dir, monkeypatch
):
    def spy_pairs_by_rule(keys, rules):
        evaluated_rules.extend(rules)
        return original_pairs_by_rule(keys, rules)

    evaluated_rules = []
    original_pairs_by_rule = rule_learning._pairs_by_rule
    monkeypatch.setattr(rule_learning, "_pairs_by_rule", spy_pairs_by_rule)
    assert property_table_learned(spark, data_dir).count() > 1000
    assert sorted(evaluated_rules) == sorted(TrainingSettings().rules)


def test_sampling_large_tables_shuffles_only_sampled_records(spark, request):
    # Synthetic data with 100 records per street.
    records_df = materialize(
        spark.range(20_000).selectExpr("id AS gid", "string(id % 200) AS street")
    )
    draw_sample = partial(
        sampling._bucket_join,
        records_df,
        records_df,
        [("street",)],
        [1e-4],
        [0.5, 0.5],
        0,
    )
    expected = collect_rows(draw_sample())
    request.getfixturevalue("no_broadcast")
    pairs_df = draw_sample()
    assert len(expected) > 100
    assert_same_rows([row.asDict() for row in pairs_df.collect()], expected)
    assert count_shuffled_rows(pairs_df) < 10 * len(expected)
