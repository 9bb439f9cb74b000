"""Blocking rule costs must be exact without shuffling every blocking key of every record."""

from parcelweave.operators import rule_learning
from parcelweave.operators.blocking import BASIC_PREDICATES, WORD_PREDICATES
from parcelweave.operators.training import TrainingSettings
from parcelweave.sources.scratch import materialize
from tests.support import count_shuffled_rows


def test_large_table_path_returns_same_costs_with_fewer_shuffled_rows(
    spark, monkeypatch
):
    # Synthetic records: a third share a house number, and some start with a long word instead.
    records_df = spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN '7' WHEN id % 11 > 0 THEN string(id % 701) END AS house",
        "if(id % 7 = 0, NULL, 'N') AS direction",
        "nullif(translate(md5(string(id % 499)), '0123456789abcdef', 'ABCDEF'), '') AS street",
        "if(id % 5 = 0, 'AVE', 'ST') AS street_type",
        "if(id % 13 = 0, NULL, -87D + id / 9e3) AS lng",
        "41D AS lat",
    )
    full_address_expr = (
        "concat_ws(' ', house, direction, street, street_type, 'CHICAGO') AS wording"
    )
    records_df = materialize(records_df.selectExpr("*", full_address_expr))
    input_dfs = records_df.where("id < 2000"), records_df.where("id >= 1000")
    rules = rule_learning.generate_candidate_rules(BASIC_PREDICATES | WORD_PREDICATES)
    baseline_df = rule_learning.count_pairs(*input_dfs, rules)
    expected_costs = dict(baseline_df.collect())

    monkeypatch.setattr(rule_learning, "MAX_BYTES_COUNTED_BY_KEY", 0)
    monkeypatch.setattr(rule_learning, "KEYS_PER_TASK", 15_000)
    costs_df = rule_learning.count_pairs(*input_dfs, rules)
    assert dict(costs_df.collect()) == expected_costs
    assert 0 < count_shuffled_rows(costs_df) < count_shuffled_rows(baseline_df) / 2
    assert len(expected_costs) == 78 and all(expected_costs.values())


def test_most_keys_are_counted_without_exploding_into_rows(spark, monkeypatch):
    def spy_key_parts(df, rules, *args):
        exploded_rules.extend(rules)
        return original_key_parts(df, rules, *args)

    # Synthetic records near the equator: half share a house number; every address field has nulls.
    records_df = spark.range(2000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN '7' WHEN id % 11 > 0 THEN string(id % 97) END AS house",
        "array('N', 'S', '', NULL, 'N')[int(id % 5)] AS direction",
        "if(id % 17 = 0, NULL, upper(left(md5(string(id % 59)), 6))) AS street",
        "if(id % 3 = 0, NULL, 'ST') AS street_type",
        "if(id % 13 = 0, NULL, (id % 101 - 50) / 4e3) AS lng",
        "if(id % 19 = 0, NULL, (id % 23 - 11) / 2e3) AS lat",
    )
    full_address_expr = (
        "if(id % 29 = 0, NULL, concat_ws(' ', house, street, street, 'IL')) AS wording"
    )
    records_df = materialize(records_df.selectExpr("*", full_address_expr))
    input_dfs = (records_df.where("id < 1500"), records_df.where("id >= 500"))
    rules = TrainingSettings().rules
    expected_costs = dict(rule_learning.count_pairs(*input_dfs, rules).collect())

    exploded_rules = []
    original_key_parts = rule_learning._key_parts
    monkeypatch.setattr(rule_learning, "_key_parts", spy_key_parts)
    monkeypatch.setattr(rule_learning, "MAX_BYTES_COUNTED_BY_KEY", 0)
    assert (
        dict(rule_learning.count_pairs(*input_dfs, rules).collect()) == expected_costs
    )
    assert len(exploded_rules) <= len(rules) / 10

    # Lower the limit so the shared house number becomes a hot key too large for one task.
    monkeypatch.setattr(rule_learning, "KEYS_PER_TASK", 4000)
    assert (
        dict(rule_learning.count_pairs(*input_dfs, rules).collect()) == expected_costs
    )
    assert ("house",) in exploded_rules


def test_records_are_shuffled_in_batches(spark, monkeypatch):
    # Synthetic records, all with null coordinates.
    records_df = spark.range(5000, numPartitions=4).selectExpr(
        "string(id % 701) AS house",
        "if(id % 7 = 0, NULL, 'N') AS direction",
        "array('STATE', 'STAKE', 'LAKE', NULL)[int(id % 4)] AS street",
        "'ST' AS street_type",
        "double(NULL) AS lng",
        "double(NULL) AS lat",
    )
    input_dfs = [materialize(records_df)] * 2
    rules = rule_learning.generate_candidate_rules()
    expected_costs = dict(rule_learning.count_pairs(*input_dfs, rules).collect())
    monkeypatch.setattr(rule_learning, "MAX_BYTES_COUNTED_BY_KEY", 0)
    costs_df = rule_learning.count_pairs(*input_dfs, rules)
    assert dict(costs_df.collect()) == expected_costs
    assert count_shuffled_rows(costs_df) < 5000
