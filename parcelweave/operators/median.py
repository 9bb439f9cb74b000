"""Exact medians for groups of any size.

Spark's built-in ``median`` collects a group's values in one task. The median of 32-bit integers can
instead be computed from two histograms of at most 65,536 buckets each: one over the upper 16 bits,
and one over the lower 16 bits within the bucket that contains the median.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, struct, when

from parcelweave.operators.skew import materialize_if_large


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute an integer column's median per group, dropping null values but keeping null keys."""
    counts = materialize_if_large(
        df.where(col(value_col).isNotNull())
        .groupBy(struct(*keys).alias("group"), col(value_col).alias("value"))
        .agg(count("*").alias("rows"))
        .withColumn("bar", shiftright("value", 16))
    )
    group_window = Window.partitionBy("group")
    total = F.sum("rows").over(group_window)
    median_buckets = (
        counts.groupBy("group", "bar")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("through", F.sum("rows").over(group_window.orderBy("bar")))
        .withColumns(
            {"lower": shiftright(total + 1, 1), "upper": shiftright(total, 1) + 1}
        )
        .where(_contains_rank("lower") | _contains_rank("upper"))
        .select(
            "group",
            "bar",
            "lower",
            "upper",
            (col("through") - col("rows")).alias("before"),
        )
    )
    running_count = F.sum("rows").over(
        Window.partitionBy("group", "bar").orderBy("value")
    )
    lower, upper = (
        F.max(when(_contains_rank(rank), col("value"))) for rank in ("lower", "upper")
    )
    return (
        counts.join(median_buckets, ["group", "bar"])
        .withColumn("through", col("before") + running_count)
        .groupBy("group")
        .agg(((lower.cast("double") + upper) / 2).alias(output_col))
        .select("group.*", output_col)
    )


def _contains_rank(rank_col: str) -> Column:
    """Check whether a rank falls within the ``rows`` ending at the cumulative count ``through``."""
    return col(rank_col).between(col("through") - col("rows") + 1, col("through"))
