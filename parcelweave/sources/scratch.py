"""Materialize intermediate results on shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from parcelweave.sources.files import hadoop_path, qualify

# Small row groups allow parallel reads of a single task's output, such as one very large archive.
_ROW_GROUP_BYTES = 8 << 20
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="parcelweave-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return qualify(
        spark, f"{get_checkpoint_dir(spark)}/parcelweave-{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within the block on exit. Required for long-running streams."""
    scratch_dir = new_scratch_path(spark, "scratch")
    token = _scoped_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        fs, jvm_path = hadoop_path(spark, scratch_dir)
        fs.delete(jvm_path, True)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table, kept until the scope or application ends.

    Downstream steps benefit from column pruning and accurate size statistics for join planning.
    ``options`` are passed to the Parquet writer.
    """
    return _checkpoint_to_parquet(rows, _scoped_folder.get(), **options)


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate scratch tables."""
    parent_scope = _scoped_folder.get()
    with scratch_scope(spark):
        return _checkpoint_to_parquet(build_fn(), parent_scope)


def _checkpoint_to_parquet(
    rows: DataFrame, scope: str | None, **options: str
) -> DataFrame:
    spark = rows.sparkSession
    output_dir = (
        f"{scope}/{uuid.uuid4().hex}" if scope else new_scratch_path(spark, "scratch")
    )
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).options(
        **options
    ).parquet(output_dir)
    if not scope:
        fs, jvm_path = hadoop_path(spark, output_dir)
        fs.deleteOnExit(jvm_path)
    return spark.read.schema(rows.schema).parquet(output_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and row order within each partition."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
