"""Read Parquet input tables, each stored as a file or folder named ``<name>.parquet``."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelweave.schemas import INPUT_TABLES, to_ddl

FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    # The file source only accepts a single file if its path is a glob pattern, hence the braces.
    return (
        spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .option("maxFileAge", "36500d")
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema, for building batches that Spark accepts as is."""
    return to_arrow_schema(StructType.fromDDL(schema))


def arrow_batch(
    pa_schema: pa.Schema, columns: Mapping[str, Sequence], **constants
) -> pa.RecordBatch:
    """Build a record batch from ``columns``, repeating ``constants`` on every row.

    The batch has one row if ``columns`` is empty. Remaining fields of ``pa_schema`` are null.
    """
    num_rows = len(next(iter(columns.values()))) if columns else 1

    def build_column(field: pa.Field) -> pa.Array:
        if field.name in columns:
            return pa.array(columns[field.name], field.type)
        return pa.repeat(pa.scalar(constants.get(field.name), field.type), num_rows)

    return pa.record_batch([build_column(field) for field in pa_schema], pa_schema)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    pa_schema = arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )
    return spark.createDataFrame(table, schema)
