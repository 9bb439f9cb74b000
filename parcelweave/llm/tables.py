"""Readers for a data directory's corpus tables: ``documents``, and ``labels`` for a subset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from parcelweave.sources.files import qualify, signature


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id``, ``quality`` and ``toxic`` for labelled documents outside the holdout set."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where(~is_held_out())


def table_signatures(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return a signature per table path that changes whenever the table's files change."""
    paths = (
        qualify(spark, f"{data_dir}/{name}.parquet") for name in ("documents", "labels")
    )
    return {path: signature(spark, path) for path in paths}


def is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out from all model training."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0).alias(
        "held_out"
    )
