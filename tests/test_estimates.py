"""Tests that approximate jobs stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

from parcelweave.plans import learning, profiling
from parcelweave.plans.sql import load_statement
from tests.support import read_rows, write_tables


def test_rule_pair_estimates_are_within_sketch_error(spark, data_dir, duck):
    exact = duck.sql(
        f"""SELECT rule_name, sum(buildings * addresses), sum(buildings ^ 2) * sum(addresses ^ 2)
        FROM ({load_statement("rule_block_sizes")}) GROUP BY ALL"""
    ).fetchall()
    estimates = dict(learning.estimate_rule_pairs(spark, data_dir).collect())
    assert len(estimates) == len(exact) == 36
    for rule_name, pair_count, second_moment_product in exact:
        assert estimates[rule_name] >= 0
        assert (
            abs(estimates[rule_name] - pair_count)
            <= math.sqrt(second_moment_product) / 10
        )


def test_small_distinct_counts_are_exact(spark, data_dir, duck):
    exact = duck.sql("""SELECT township, count(*), count(DISTINCT rtrim(pin, ' ')),
        count(DISTINCT mailing_address), count(DISTINCT property_location)
        FROM taxes GROUP BY ALL""").fetchall()
    assert set(profiling.approx_distinct_counts(spark, data_dir).collect()) == set(
        exact
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    rows = [{"pin": str(n), "mailing_address": str(n % 40_000)} for n in range(90_000)]
    before = profiling.approx_distinct_counts(
        spark, write_tables(tmp_path, taxes=rows)
    ).first()
    after = profiling.approx_distinct_counts(
        spark, write_tables(tmp_path, taxes=rows[::-3])
    ).first()
    assert math.isclose(before.pins, 90_000, rel_tol=0.05)
    assert math.isclose(before.mailing_addresses, 40_000, rel_tol=0.05)
    assert (after.tax_rows, *after[2:]) == (
        120_000,
        before.pins,
        before.mailing_addresses,
        0,
    )


def test_value_quantiles_are_within_rank_error(spark, data_dir):
    groups = {}
    for row in read_rows(data_dir, "taxes"):
        if row["current_market_value"] is not None:
            group = groups.setdefault((row["township"], row["property_class"]), [])
            group.append(row["current_market_value"])
    actual = profiling.approx_value_quantiles(spark, data_dir).collect()
    assert {row[:3] for row in actual} == {
        (*key, pct) for key in groups for pct in (10, 50, 90, 99)
    }
    for *key, pct, record_count, value in actual:
        values = sorted(groups[tuple(key)])
        ranks = range(bisect_left(values, value) + 1, bisect_right(values, value) + 1)
        assert record_count == len(values)
        assert (
            min(abs(rank - record_count * pct / 100) for rank in ranks)
            <= record_count / 100 + 1
        )
