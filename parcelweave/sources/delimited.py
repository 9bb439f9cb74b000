"""Read and write headerless CSV in database bulk-load format, with schema validation on read.

Unquoted commas delimit fields and unquoted line endings delimit records. Quotes are escaped by
doubling and backslashes are literal. An unquoted empty field is null; ``""`` is an empty string.

Spark's built-in CSV reader is unsuitable: it reads a file with multiline records in a single task,
and it cannot report which field of which record is invalid. Here, tasks only find record
boundaries, and Spark expressions split, validate and cast the fields.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    transform,
    when,
)

from parcelweave.functions.arrays import from_binary
from parcelweave.functions.text import LATIN1, decode_text, to_latin1
from parcelweave.operators.numbering import with_exclusive_running_total
from parcelweave.operators.skew import TASK_BYTES, core_count, task_count
from parcelweave.operators.validation import typed_columns, violations
from parcelweave.schemas import Field
from parcelweave.sources import files
from parcelweave.sources.files import open_in_task, iter_rows
from parcelweave.sources.scratch import checkpoint, materialize
from parcelweave.sources.tables import arrow_batch, arrow_schema, create_local_df

MIN_RANGE_BYTES = 1 << 20
MAX_RANGE_BYTES = 32 << 20
MAX_RECORD_BYTES = 64 << 20
# Replaces the middle of an oversized record. Exceeds every schema's field count and field width.
_TRUNCATION_MARKER = b"[cut]" + b"," * 65_536
_CHUNK_BYTES = 1 << 20
_QUOTE, _LINE_FEED = b'"\n'

_FIELD_PATTERN = r'\G([^,"]*+(?:"[^"]*+"[^,"]*+)*+),'
# Adjacent quoted segments form a single segment containing an escaped (doubled) quote.
_QUOTED_RUN = r'"([^"]*+)"(?=("?))'
_UNQUOTED = "$1$2"


@dataclass(frozen=True)
class Parsed:
    """Valid and rejected records in one DataFrame. Materialize it before reading both subsets."""

    rows: DataFrame
    origin: Sequence[str]

    @property
    def is_good(self) -> Column:
        return col("record").isNull()

    @property
    def good(self) -> DataFrame:
        """Valid records, with the ``origin`` columns and typed fields."""
        return self.rows.where(self.is_good).drop("record", "violations")

    @property
    def rejected(self) -> DataFrame:
        """Invalid records, with the ``origin`` columns, raw ``record`` and ``violations``."""
        return self.rows.where(~self.is_good).select(
            *self.origin, "record", "violations"
        )

    def materialized(self) -> "Parsed":
        return Parsed(materialize(self.rows), self.origin)


def _find_line_feeds(data: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the line feed offsets, the quote count before each, and the total quote count."""
    buffer = np.frombuffer(data, np.uint8)
    quote_offsets = np.flatnonzero(buffer == _QUOTE)
    lf_offsets = np.flatnonzero(buffer == _LINE_FEED)
    return lf_offsets, np.searchsorted(quote_offsets, lf_offsets), len(quote_offsets)


def split_records(stream: BinaryIO, quotes_before: int = 0) -> Iterator[pa.Array]:
    """Split a stream into batches of raw records, preserving line endings.

    An unclosed quote can turn a whole file into one record. Records over ``MAX_RECORD_BYTES`` have
    their middle replaced by a truncation marker that guarantees they fail validation.
    """
    pending = bytearray()
    while chunk := stream.read(_CHUNK_BYTES):
        lf_offsets, quotes_before_lf, quote_count = _find_line_feeds(chunk)
        record_ends = (
            len(pending) + lf_offsets[(quotes_before + quotes_before_lf) % 2 == 0] + 1
        )
        quotes_before += quote_count
        pending += chunk
        if len(record_ends):
            offsets = np.insert(record_ends, 0, 0).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(pending)]
            yield pa.Array.from_buffers(pa.binary(), len(record_ends), buffers)
            pending = pending[record_ends[-1] :]
        if len(pending) > MAX_RECORD_BYTES:
            quote_parity = pending.count(_QUOTE, MAX_RECORD_BYTES) % 2
            pending[MAX_RECORD_BYTES:] = _TRUNCATION_MARKER + b'"' * quote_parity
    if pending:
        yield pa.array([bytes(pending)])


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quotes are unbalanced."""

    def unquote(field: Column) -> Column:
        return (
            when(field == "", None)
            .when(field.contains('""'), regexp_replace(field, _QUOTED_RUN, _UNQUOTED))
            .otherwise(replace(field, lit('"')))
        )

    quote_count = octet_length(record) - octet_length(replace(record, lit('"')))
    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN))
    return when(quote_count % 2 == 0, transform(fields, unquote))


def parse_records(
    records: DataFrame, fields: Sequence[Field], encoding: str = LATIN1
) -> Parsed:
    """Parse the binary ``record`` column, passing the other columns through for lineage."""
    lineage_cols = [name for name in records.columns if name != "record"]
    text = col("record")
    values = col("_values")
    is_invalid = size("violations") > 0
    eol_length = (
        when(text.endswith("\r\n"), 2).when(text.endswith("\n"), 1).otherwise(0)
    )
    parsed_df = (
        records.withColumn("record", decode_text(col("record"), encoding))
        .withColumn("record", left(text, length(text) - eol_length))
        .withColumn("_values", split_fields(text))
        .withColumn("violations", violations(values, fields))
        .select(
            *lineage_cols,
            *typed_columns(values, fields),
            when(is_invalid, text).alias("record"),
            "violations",
        )
    )
    return Parsed(parsed_df, lineage_cols)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read files of any size at ``path`` into ``path``, ``record_no`` and raw ``record`` columns.

    Whether a line feed ends a record depends on the number of preceding quotes. A first pass counts
    quotes per byte range so that the second pass can read each range independently.
    """
    bytes_per_core = ceil(col("length") / core_count(spark))
    range_size = least(
        greatest(bytes_per_core, lit(MIN_RANGE_BYTES)), lit(MAX_RANGE_BYTES)
    )
    range_starts = explode(sequence(lit(0), col("length") - 1, range_size))
    files_df = files.list_files(spark, path)
    ranges_df = files_df.select(
        "path", range_starts.alias("start"), range_size.alias("size")
    )
    num_partitions = task_count(
        spark, (files_df.agg(F.sum("length")).first()[0] or 0) / TASK_BYTES
    )

    count_schema = (
        "path string, start bigint, quotes bigint, even_feeds bigint, odd_feeds bigint"
    )
    record_schema = "path string, record_no bigint, record binary"
    count_pa_schema = arrow_schema(count_schema)
    record_pa_schema = arrow_schema(record_schema)

    def count_delimiters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in iter_rows(batches):
            with open_in_task(byte_range["path"]) as file:
                data = file.read_at(byte_range["size"], byte_range["start"])
            lf_offsets, quotes_before_lf, quote_count = _find_line_feeds(data)
            odd_count = int((quotes_before_lf % 2).sum())
            counts = {
                "quotes": quote_count,
                "even_feeds": len(lf_offsets) - odd_count,
                "odd_feeds": odd_count,
            }
            yield arrow_batch(count_pa_schema, {}, **byte_range, **counts)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in iter_rows(batches):
            for columns in _read_range_records(**byte_range):
                yield arrow_batch(record_pa_schema, columns, path=byte_range["path"])

    def sum_preceding(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy("path").orderBy("start")) - col(
            col_name
        )

    return (
        ranges_df.repartition(num_partitions)
        .mapInArrow(count_delimiters, count_schema)
        .withColumn("quotes_before", sum_preceding("quotes"))
        .withColumn("ends", expr("if(quotes_before % 2 = 0, even_feeds, odd_feeds)"))
        .select(
            "path",
            "start",
            "quotes_before",
            sum_preceding("ends").alias("ends_before"),
            "ends",
        )
        .where((col("ends") > 0) | (col("start") == 0))
        .repartition(num_partitions)
        .mapInArrow(read_ranges, record_schema)
    )


def _read_range_records(
    path: str, start: int, quotes_before: int, ends_before: int, ends: int
) -> Iterator[dict]:
    """Yield the record after each record boundary in a range, plus record 1 if ``start`` is 0."""
    first_record_no = ends_before + 2 if start else 1
    last_record_no = ends_before + ends + 1
    records_seen = ends_before
    with open_in_task(path) as file:
        file.seek(start)
        for records in split_records(file, quotes_before):
            record_numbers = records_seen + 1 + np.arange(len(records))
            in_range = (record_numbers >= first_record_no) & (
                record_numbers <= last_record_no
            )
            yield {
                "record_no": record_numbers[in_range],
                "record": records.filter(in_range),
            }
            records_seen += len(records)
            if records_seen >= last_record_no:
                return


def format_record(rows: DataFrame) -> Column:
    """Serialize all columns as a CSV record. Strings are quoted to distinguish empty from null."""

    def format_field(col_name: str, sql_type: str) -> Column:
        value = col(col_name).cast("string")
        if sql_type == "string":
            value = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return coalesce(value, lit(""))

    return concat_ws(",", *(format_field(*column) for column in rows.dtypes))


def write_csv_file(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a single new Latin-1 CSV file without coalescing to one partition.

    Tasks serialize their rows into fragments, and a running total of sizes gives each its offset.
    """
    spark = rows.sparkSession
    staging_path = files.make_staging_path(spark, path)

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"content": [from_binary(batch.column(0))[0].tobytes()]}
            )

    lines_df = rows.select(
        to_latin1(concat(format_record(rows), lit("\n"))).alias("line")
    )
    content_df = checkpoint(
        lines_df.mapInArrow(concat_lines, "content binary")
        .union(create_local_df(spark, [(b"",)], "content binary"))
        .withColumn("piece", monotonically_increasing_id())
    )
    sizes_df = content_df.select("piece", octet_length("content").alias("size"))
    offsets_df = materialize(
        with_exclusive_running_total(sizes_df, ["piece"], col("size"), "offset")
    )
    fragments_df = content_df.join(offsets_df, "piece", "left").withColumn(
        "path", lit(staging_path)
    )
    files.assemble_files(fragments_df, staging_path)
    files.commit_staged_file(spark, staging_path, path)
