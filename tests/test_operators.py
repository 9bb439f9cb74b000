"""Tests for the general-purpose operators on tables with skewed keys."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from parcelweave.operators import components, skew, standardize
from parcelweave.operators.median import exact_median
from parcelweave.operators.numbering import with_row_ids, with_exclusive_running_total
from parcelweave.operators.similarity import find_similar_names
from parcelweave.plans.preparing import standardize_addresses
from parcelweave.sources.tables import create_local_df
from tests import brute_force
from tests.support import assert_same_rows, run_reference_query, collect_rows


def make_keyed_df(spark, value_col, rows_per_key):
    rows = [
        (key, i % 3)
        for key, row_count in rows_per_key.items()
        for i in range(row_count)
    ]
    return create_local_df(spark, rows, f"key string, {value_col} int")


def largest_share(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.select(spark_partition_id().alias("task")).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_joins_match_plain_join(spark, no_broadcast, monkeypatch, how):
    monkeypatch.setattr(skew, "TILE_WORK", 20)
    left_df = make_keyed_df(
        spark, "a", {"both": 60, "tall": 90, "wide": 1, "alone": 70, None: 80, "few": 2}
    )
    right_df = make_keyed_df(
        spark, "b", {"both": 50, "tall": 1, "wide": 99, "unmet": 70, None: 40, "few": 2}
    )
    expected = collect_rows(left_df.join(right_df, "key", how))
    assert_same_rows(skew.balanced_join(left_df, right_df, ["key"], how), expected)
    lookup_df = right_df.where("b = 0").distinct()
    assert_same_rows(
        skew.lookup_join(left_df, lookup_df, ["key"], how),
        collect_rows(left_df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, no_broadcast, monkeypatch, hot_key):
    monkeypatch.setattr(skew, "TILE_WORK", 100)
    skewed_df = spark.range(9000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(9000).selectExpr("id AS key", "id AS value")
    assert largest_share(skew.lookup_join(skewed_df, lookup_df, ["key"], "left")) < 0.25
    duplicate_keys_df = lookup_df.withColumn("key", greatest(col("key") - 20, lit(0)))
    assert (
        largest_share(skew.balanced_join(skewed_df, duplicate_keys_df, ["key"], "left"))
        < 0.25
    )


def test_row_ids_are_consecutive_and_ordered_across_partitions(spark, many_partitions):
    skewed_df = spark.range(0, 6000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 0, hash(id)) AS key"
    )
    numbered_df = with_row_ids(skewed_df, ["key"])
    assert sorted(numbered_df.collect()) == list(
        enumerate(sorted(row.key for row in skewed_df.collect()), 1)
    )
    assert largest_share(numbered_df) < 0.25


def test_running_totals_carry_across_partitions(spark, many_partitions):
    totals_df = with_exclusive_running_total(
        spark.range(500).repartition(7), ["id"], col("id") * 2**32, "before"
    )
    expected = zip(range(500), accumulate((n * 2**32 for n in range(500)), initial=0))
    assert sorted(totals_df.collect()) == list(expected)


def test_connected_components_handles_long_chains_and_large_stars(
    spark, many_partitions
):
    rng = random.Random(4)
    ids = rng.sample(range(-(2**40), 2**40), 1500)
    edges = [*pairwise(ids[:500]), *((ids[500], leaf) for leaf in ids[500:1000])]
    edges += [(rng.choice(ids[1000:]), rng.choice(ids[1000:])) for _ in range(300)]
    min_id_by_node = {
        node: min(component)
        for node, component in brute_force.connected_components((), edges).items()
    }
    components_df = components.connected_components(
        create_local_df(spark, edges * 2, "a bigint, b bigint")
    )
    assert sorted(components_df.collect()) == sorted(
        pair for pair in min_id_by_node.items() if pair[0] != pair[1]
    )


def test_medians_are_exact(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice("aaaabc"), rng.randint(-(2**31), 2**31 - 1)) for _ in range(2001)
    ]
    rows += [
        (None, 65535),
        (None, 65536),
        (None, None),
        ("top", 2**31 - 1),
        ("top", 2**31 - 2),
    ]
    rows += [("same", -1)] * 50 + [("same", 7)] * 49 + [("one", 3), ("none", None)]
    values_by_key = defaultdict(list)
    for key, value in rows:
        if value is not None:
            values_by_key[key].append(value)
    medians_df = exact_median(
        create_local_df(spark, rows, "key string, value int"),
        ["key"],
        "value",
        "median",
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_finds_all_similar_name_pairs(spark, threshold):
    rng = random.Random(6)
    lengths = [*range(1, 9)] * 12 + [*range(20, 110, 3)]
    reference_names = {
        "".join(rng.choices("AB " if length < 9 else "ABCDEFÑ🏠", k=length))
        for length in lengths
    }
    query_names = {
        name[: -len(name) // 4] + suffix
        for name in reference_names
        for suffix in ("A", " B")
    } | {"A"}

    def jaccard(*names):
        a, b = ({f" {name} "[i : i + 3] for i in range(len(name))} for name in names)
        return len(a & b) / len(a | b)

    expected = [
        (a, b, jaccard(a, b))
        for a in query_names
        for b in reference_names
        if jaccard(a, b) >= threshold
    ]
    input_dfs = (
        create_local_df(spark, zip(names), "name string")
        for names in (query_names, reference_names)
    )
    assert sorted(find_similar_names(*input_dfs, threshold).collect()) == sorted(
        expected
    )


def test_vocabulary_too_large_to_inline_falls_back_to_join(
    spark, data_dir, duck, monkeypatch
):
    monkeypatch.setattr(standardize, "MAX_INLINE_TERMS", 5)
    assert_same_rows(
        standardize_addresses(spark, data_dir),
        run_reference_query(duck, "standardize_addresses"),
    )
