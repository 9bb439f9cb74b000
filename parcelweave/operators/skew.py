"""Joins that stay balanced when the join keys are skewed.

Adaptive query execution splits partitions whose *input* is large. It does not detect a small
partition with a large join fan-out, and it skips joins that reuse an aggregate's partitioning. The
joins here count rows per key first and salt the hot keys, so no rows are dropped or capped.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from parcelweave.sources.scratch import materialize

# Maximum join cost (input rows plus output rows) of a key before it is salted.
TILE_WORK = 200_000
# Caps the broadcast salting plan. Any omitted key accounts for under 1/MAX_HOT_KEYS of the cost.
MAX_HOT_KEYS = 100_000
# Target join cost and stored input size per task.
TASK_WORK = 10_000_000
TASK_BYTES = 32 << 20
MIN_TASKS, MAX_TASKS = 2, 200_000
# Tasks may be up to this many times smaller than the target to keep all cores busy.
_FINEST_TASKS = 256
# Tiles (left/right salt combinations) are hash-partitioned, so an even spread needs many of them.
_MIN_TILES, _MAX_TILES = 8, 65_536
_MAX_SPREAD_TASKS = 64
# Maximum Bloom filter size, in 64-bit words.
_BLOOM_FILTER_WORDS = 1 << 18

log = logging.getLogger(__name__)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables of ``rows``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def _broadcast_limit(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(rows) <= _broadcast_limit(rows.sparkSession)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless the input is small enough that recomputing is cheaper."""
    return (
        materialize(rows)
        if input_bytes(rows) > _broadcast_limit(rows.sparkSession)
        else rows
    )


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession, full_tasks: float) -> int:
    """Return the number of tasks to use for a workload of ``full_tasks`` full-size tasks."""
    min_parallelism = min(core_count(spark), full_tasks * _FINEST_TASKS)
    return math.ceil(max(MIN_TASKS, min_parallelism, min(full_tasks, MAX_TASKS)))


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input to parallelize expensive work. Spark already splits large ones."""
    spark = rows.sparkSession
    full_tasks = input_bytes(rows) / TASK_BYTES
    is_small = (
        1 / _FINEST_TASKS < full_tasks <= min(core_count(spark), _MAX_SPREAD_TASKS)
    )
    if is_small and (keys or len(rows.inputFiles()) < core_count(spark)):
        return rows.repartition(task_count(spark, full_tasks), *keys)
    return rows


def prefilter_right_side(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop unmatched rows from a large ``right`` without a shuffle if ``left`` can be broadcast."""
    if fits_broadcast(left) and not fits_broadcast(right):
        return right.join(left.select(*on), list(on), "left_semi")
    return right


def prefilter_by_keys(
    rows: DataFrame, key: Column | str, keys_df: DataFrame
) -> DataFrame:
    """Drop most ``rows`` whose ``key`` is not in the single-column ``keys_df``.

    This avoids shuffling the whole table in a later join. The keys are broadcast as a Bloom filter
    of bounded size, so adding more keys only raises the false positive rate.
    """
    if fits_broadcast(rows) or rows.select(key).dtypes[0][1] != keys_df.dtypes[0][1]:
        return rows

    def locate_bit(value: Column | str) -> tuple[Column, Column]:
        key_hash = xxhash64(value)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
        )
        return pmod(shiftright(key_hash, 6), _BLOOM_FILTER_WORDS), bit_mask

    word_index, bit_mask = locate_bit("_wanted")
    bloom_filter_df = (
        keys_df.toDF("_wanted")
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bit_mask).alias("_bits"))
    )
    word_index, bit_mask = locate_bit(key)
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bloom_filter_df), is_set, "left_semi")


def count_rows_per_key(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` for every key on either side, in a single shuffle."""
    keys_df = left.select(*on, expr("true AS _left")).union(
        right.select(*on, lit(False))
    )
    return keys_df.groupBy(*on).agg(
        expr("count_if(_left) AS left_rows"), expr("count_if(NOT _left) AS right_rows")
    )


def join_cost() -> Column:
    """Return a key's join cost (input plus output rows) from ``count_rows_per_key`` columns."""
    return expr("left_rows + right_rows + double(left_rows) * right_rows")


def balanced_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-tolerant, many-to-many inner or left equi-join.

    The join keys of both sides are read twice, so expensive inputs should be materialized.
    """
    left, right = _prepare_join_inputs(left, right, on, how)
    if max(input_bytes(left), input_bytes(right)) <= TASK_BYTES:
        # With one side broadcast, repartitioning the other is as balanced and cheaper than counting.
        num_cores = core_count(left.sparkSession)
        if how == "inner" and estimate_size_bytes(left) < estimate_size_bytes(right):
            if fits_broadcast(left):
                return broadcast(left).join(right.repartition(num_cores), list(on))
        elif fits_broadcast(right):
            return left.repartition(num_cores).join(broadcast(right), list(on), how)
    right = prefilter_right_side(left, right, on)
    if how == "inner":
        left = prefilter_right_side(right, left, on)
    return salted_join(left, right, on, how, count_rows_per_key(left, right, on))


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``balanced_join``, for a ``lookup_df`` with few rows per key (usually one)."""
    rows, lookup_df = _prepare_join_inputs(rows, lookup_df, on, how)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(on), how)
    if fits_broadcast(rows):
        return rows.join(lookup_df, list(on), how)
    sizes = rows.groupBy(*on).agg(
        count("*").alias("left_rows"), lit(1).alias("right_rows")
    )
    return salted_join(rows, lookup_df, on, how, sizes)


def _prepare_join_inputs(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> tuple[DataFrame, DataFrame]:
    if how not in ("inner", "left"):
        raise ValueError(f"cannot balance a {how} join")
    for key in on:
        right = right.where(col(key).isNotNull())
        if how == "inner":
            left = left.where(col(key).isNotNull())
    return left, right


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, sizes: DataFrame
) -> DataFrame:
    """Join two DataFrames, salting hot keys on both sides.

    Each hot-key row gets one salt value (stripe) for its own side and is replicated across all salt
    values of the other, so each pair of rows joins exactly once. ``sizes`` is the output of
    ``count_rows_per_key`` for the two sides.
    """
    spark = left.sparkSession
    salt_plan_df = _plan_salting(sizes, on)
    hot_keys = salt_plan_df.toArrow()
    if not hot_keys.num_rows:
        return left.join(right, list(on), how)
    total_bytes = input_bytes(left) + input_bytes(right)
    hot_key_cost = hot_keys["_work"].to_numpy().sum()
    num_tasks = task_count(spark, total_bytes / TASK_BYTES + hot_key_cost / TASK_WORK)
    log.info(
        "splitting %d hot values of %s over %d tasks", hot_keys.num_rows, on, num_tasks
    )
    salt_plan_df = broadcast(spark.createDataFrame(hot_keys, salt_plan_df.schema))
    salted_keys = [*on, "_left_stripe", "_right_stripe"]

    def add_salt(
        rows: DataFrame, side: str, other_side: str, *extra_cols: Column
    ) -> DataFrame:
        # The partition id spreads duplicate rows and, unlike a random salt, is stable on retry.
        salt = xxhash64(*rows.columns, spark_partition_id())
        other_salts = sequence(lit(0), coalesce(f"_{other_side}_stripes", lit(1)) - 1)
        return (
            rows.join(salt_plan_df, struct(*on) == col("_hot_key"), "left")
            .select(
                *rows.columns,
                *extra_cols,
                coalesce(pmod(salt, f"_{side}_stripes"), lit(0)).alias(
                    f"_{side}_stripe"
                ),
                explode(other_salts).alias(f"_{other_side}_stripe"),
            )
            .repartition(num_tasks, *salted_keys)
        )

    is_replicated = coalesce(col("_right_stripes") > 1, lit(False)).alias("_copied")
    joined_df = add_salt(left, "left", "right", is_replicated).join(
        add_salt(right, "right", "left", lit(True).alias("_met")).hint("merge"),
        salted_keys,
        how,
    )
    if how == "left":
        # A replicated row always matches under some salt, so drop its unmatched copies.
        joined_df = joined_df.where(col("_met") | ~col("_copied"))
    return joined_df.drop("_left_stripe", "_right_stripe", "_copied", "_met")


def _plan_salting(sizes: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hottest keys, with salt counts that balance left and right rows in each tile."""
    num_tiles = least(ceil(_MIN_TILES * join_cost() / TILE_WORK), lit(_MAX_TILES))
    ideal_left_salts = ceil(sqrt(num_tiles * try_divide("left_rows", "right_rows")))
    num_right_salts = greatest(
        least(floor(num_tiles / ideal_left_salts), col("right_rows")), lit(1)
    )
    return (
        sizes.where((col("left_rows") > 0) & (join_cost() > TILE_WORK))
        .orderBy(join_cost().desc())
        .limit(MAX_HOT_KEYS)
        .select(
            struct(*on).alias("_hot_key"),
            join_cost().alias("_work"),
            ceil(num_tiles / num_right_salts).alias("_left_stripes"),
            num_right_salts.alias("_right_stripes"),
        )
    )
