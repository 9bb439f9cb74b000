"""Hash-bucketed tables that use data skipping for selective key lookups.

Rows are sorted by their key's hash bucket. Lookups push down a filter on the bucket column, so
Parquet skips the files, row groups and pages that contain no matching buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from parcelweave.operators.skew import fits_broadcast

NUM_BUCKETS = 1 << 24
# Above this many buckets a lookup would read most pages anyway, so it falls back to a full scan.
MAX_PUSHDOWN_BUCKETS = 2000
_BUCKETS_PER_RUN = 1 << 10


def bucket_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Add a hash ``bucket`` column, then rebalance and sort the partitions for writing."""
    bucketed_df = df.withColumn("bucket", pmod(xxhash64(key_col), lit(NUM_BUCKETS)))
    bucket_runs_df = bucketed_df.withColumn(
        "run", expr(f"bucket DIV {_BUCKETS_PER_RUN}")
    )
    return (
        bucket_runs_df.hint("rebalance", "run")
        .sortWithinPartitions("bucket")
        .drop("run")
    )


def prune_buckets(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prune a stored ``bucket_by_key`` table to a superset of the rows matching ``keys_df``."""
    if fits_broadcast(df):
        return df.drop("bucket")
    buckets_df = (
        keys_df.dropna()
        .select(pmod(xxhash64(*keys_df.columns), lit(NUM_BUCKETS)))
        .distinct()
    )
    bucket_ids = [
        str(bucket) for (bucket,) in buckets_df.take(MAX_PUSHDOWN_BUCKETS + 1)
    ] or ["NULL"]
    if len(bucket_ids) <= MAX_PUSHDOWN_BUCKETS:
        df = df.where(f"bucket IN ({', '.join(bucket_ids)})")
    return df.drop("bucket")
