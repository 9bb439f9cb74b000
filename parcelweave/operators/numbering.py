"""Global row numbers and running totals without a single-partition window.

The table is range-partitioned and sorted. Each partition's offset is the sum of the totals of the
preceding partitions.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from parcelweave.sources.scratch import checkpoint

# monotonically_increasing_id() stores the 0-based row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def with_row_ids(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "row_id"
) -> DataFrame:
    """Add consecutive row ids starting at 1. Ties are ordered arbitrarily."""
    partitioned = _range_partition_with_offsets(df, order_by, lit(1))
    return partitioned.select(
        (col("_before") + col("_position") + 1).alias(output_col), *df.columns
    )


def with_exclusive_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add the running total of the integer column ``amount``, excluding the current row."""
    partitioned = _range_partition_with_offsets(df, order_by, amount)
    running_total = F.sum(amount).over(
        Window.partitionBy("_range").orderBy("_position")
    )
    return partitioned.select(
        *df.columns, (col("_before") + running_total - amount).alias(output_col)
    )


def _range_partition_with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column
) -> DataFrame:
    """Range-partition and sort ``df``, then compute each partition's offset.

    Adds ``_range`` (partition id), ``_position`` (row index within the partition) and ``_before``
    (sum of ``amount`` over all preceding partitions).
    """
    # The source partition id breaks ties, so a skewed key can span several range partitions.
    partitioned = checkpoint(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .sortWithinPartitions(*order_by)
        .withColumn("_range", spark_partition_id())
        .withColumn("_position", monotonically_increasing_id() % _ROWS_PER_PARTITION)
    )
    totals = dict(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    prefix_sums = accumulate(
        (totals.get(n, 0) for n in range(max(totals, default=0))), initial=0
    )
    offsets = from_json(lit(json.dumps(list(prefix_sums))), "array<bigint>")
    return partitioned.withColumn("_before", offsets[col("_range")])
