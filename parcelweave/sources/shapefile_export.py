"""Export a DataFrame as polygon shapefiles, with tasks writing to the same files in parallel.

Tasks encode consecutive records into chunks. Running totals of the chunk sizes then determine
each chunk's layer and its offsets within that layer's three files.
"""

import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    floor,
    greatest,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    row_number,
    rpad,
    when,
)

from parcelweave.functions.arrays import (
    from_binary,
    counts_to_offsets,
    concat_ranges,
    batch_slices,
    unaligned_view,
)
from parcelweave.functions.points import is_finite
from parcelweave.functions.text import LATIN1, to_latin1
from parcelweave.functions.wkb import (
    BBOX_COLUMNS,
    VERTEX_BYTES,
    Outlines,
    coordinate_byte_offsets,
)
from parcelweave.operators.numbering import with_exclusive_running_total
from parcelweave.operators.skew import TASK_BYTES, input_bytes, task_count
from parcelweave.sources import files
from parcelweave.sources.files import iter_rows
from parcelweave.sources.scratch import materialize
from parcelweave.sources.shapefile import (
    DBF_ENTRY_BYTES,
    DBF_HEADER_END,
    FILE_CODE,
    HEADER_BYTES,
    NULL_SHAPE,
    POLYGON,
    POLYGON_COUNT_OFFSETS,
    POLYGON_HEADER_BYTES,
    RECORD_HEADER_BYTES,
)
from parcelweave.sources.tables import arrow_batch, arrow_schema, create_local_df

# Format limits and markers.
MAX_FILE_BYTES = 2**31 - 1
MAX_TEXT_WIDTH = 254
MAX_NAME_LENGTH = 10
_FORMAT_VERSION = 1000
_DBF_VERSION = 3
_DBF_END = b"\x1a"

# DBF type code, width and decimal count for each Spark type; the widths fit every value.
_FIELD_FORMATS = {
    "int": ("N", 11, 0),
    "bigint": ("N", 20, 0),
    "double": ("F", 26, 15),
    "date": ("D", 8, 0),
    "boolean": ("L", 1, 0),
}
# Approximate number of output bytes processed by each task.
BYTES_PER_TASK = 4 << 20
_CHUNKS_PER_FILE = 256
_CHUNK_SCHEMA = (
    "shapes binary, sizes binary, attributes binary, records bigint, shape_bytes bigint, "
    "min_x double, min_y double, max_x double, max_y double"
)
_FRAGMENT_SCHEMA = "path string, offset bigint, content binary"
_PAYLOAD_COLUMNS = ("shapes", "sizes", "attributes")


class _Field(NamedTuple):
    name: str
    kind: str
    width: int
    decimals: int


def write_shapefiles(
    rows: DataFrame,
    folder: str,
    attributes: Sequence[str],
    order_by: str,
    name: str = "footprints",
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write ``geom`` and the Latin-1 ``attributes`` to a new ``folder``, sorted by ``order_by``.

    The output is a single layer, ``<name>-000001``, unless the file size limit requires more.
    """
    spark = rows.sparkSession
    staging_path = files.make_staging_path(spark, folder)
    fields = _infer_fields(rows.select(*attributes))
    chunk_schema = arrow_schema(_CHUNK_SCHEMA)
    fragment_schema = arrow_schema(_FRAGMENT_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _encode_chunks(batch, max_file_bytes // _CHUNKS_PER_FILE):
                yield arrow_batch(chunk_schema, {}, **chunk)

    def emit_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_rows(batches):
            for ext, offset, content in _build_file_fragments(chunk, fields):
                path = f"{staging_path}/{name}-{chunk['layer_no']:06d}.{ext}"
                yield arrow_batch(
                    fragment_schema, {}, path=path, offset=offset, content=content
                )

    dbf_record = to_latin1(concat(lit(" "), *map(_format_dbf_value, fields)))
    # A leading empty chunk ensures that headers are written even if the input has no rows.
    empty_chunk_df = create_local_df(spark, [(b"", b"", b"", 0, 0)], _CHUNK_SCHEMA)
    chunks_df = materialize(
        rows.repartitionByRange(
            task_count(spark, input_bytes(rows) / TASK_BYTES), order_by
        )
        .sortWithinPartitions(order_by)
        .select("geom", dbf_record.alias("attributes"))
        .mapInArrow(encode_partition, _CHUNK_SCHEMA)
        .withColumn("piece", monotonically_increasing_id())
        .union(empty_chunk_df.withColumn("piece", lit(-1)))
    )
    offsets_df = materialize(
        _assign_chunk_offsets(chunks_df.drop(*_PAYLOAD_COLUMNS), fields, max_file_bytes)
    )
    fragments_df = _repartition_by_size(chunks_df, offsets_df, fields).mapInArrow(
        emit_fragments, _FRAGMENT_SCHEMA
    )
    files.assemble_files(fragments_df, staging_path)
    files.commit_staged_file(spark, staging_path, folder)


def _repartition_by_size(
    chunks_df: DataFrame, offsets_df: DataFrame, fields: Sequence[_Field]
) -> DataFrame:
    """Join the chunks to their offsets and repartition based on their uncompressed size.

    Materialized chunks are highly compressed, so partitions based on their size on disk would send
    hundreds of megabytes to the Python workers in a few batches.
    """
    _, record_bytes = _dbf_sizes(fields)
    total_bytes = chunks_df.agg(
        F.sum(col("shape_bytes") + col("records") * record_bytes)
    ).first()[0]
    joined_df = chunks_df.select("piece", *_PAYLOAD_COLUMNS).join(
        offsets_df, "piece", "left"
    )
    return joined_df.repartition(
        task_count(chunks_df.sparkSession, total_bytes / BYTES_PER_TASK), "piece"
    )


def _infer_fields(rows: DataFrame) -> list[_Field]:
    """Infer a DBF field for each column, sizing string fields to their longest value."""
    string_cols = [name for name, sql_type in rows.dtypes if sql_type == "string"]
    max_lengths = (
        rows.agg(*(F.max(length(name)).alias(name) for name in string_cols)).first()
        if string_cols
        else {}
    )
    fields = []
    for name, sql_type in rows.dtypes:
        if len(name) > MAX_NAME_LENGTH or sql_type not in ("string", *_FIELD_FORMATS):
            raise ValueError(f"a shapefile cannot hold the {sql_type} column {name}")
        if sql_type == "string":
            fields.append(
                _Field(name, "C", min(max_lengths[name] or 1, MAX_TEXT_WIDTH), 0)
            )
        else:
            fields.append(_Field(name, *_FIELD_FORMATS[sql_type]))
    return fields


def _format_dbf_value(field: _Field) -> Column:
    value = col(field.name)
    match field.kind:
        case "F":
            value = when(is_finite(value), value)
        case "D":
            value = date_format(value, "yyyyMMdd")
        case "L":
            value = when(value, "T").when(~value, "F")
    pad = rpad if field.kind == "C" else lpad
    return pad(coalesce(value.cast("string"), lit("")), field.width, " ")


def _orient_rings(outlines: Outlines) -> np.ndarray:
    """Return the vertices with outer rings clockwise and holes counterclockwise.

    Shapefiles identify holes by winding order alone.
    """
    areas = outlines.signed_areas()
    sizes = outlines.sizes
    needs_reversal = np.repeat(np.where(outlines.is_hole, areas < 0, areas > 0), sizes)
    offsets = counts_to_offsets(sizes)
    indices = np.arange(len(needs_reversal))
    reversed_indices = np.repeat(offsets[:-1] + offsets[1:] - 1, sizes) - indices
    return outlines.vertices[np.where(needs_reversal, reversed_indices, indices)]


def _encode_shape_records(
    outlines: Outlines, bboxes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode outlines as .shp records with blank headers. Return the buffer and record sizes."""
    present = outlines.present
    vertex_offsets = outlines.vertex_offsets
    ring_counts = np.diff(outlines.ring_offsets)
    vertex_counts = np.diff(vertex_offsets)
    prefix_bytes = POLYGON_HEADER_BYTES + 4 * ring_counts
    sizes = RECORD_HEADER_BYTES + np.where(
        present, prefix_bytes + VERTEX_BYTES * vertex_counts, 4
    )
    starts = counts_to_offsets(sizes)[:-1] + RECORD_HEADER_BYTES
    data = np.zeros(sizes.sum(), np.uint8)
    int_view = unaligned_view(data, "<i4")
    float_view = unaligned_view(data, "<f8")

    int_view[starts] = np.where(present, POLYGON, NULL_SHAPE)
    float_view[starts[present, None] + 4 + 8 * np.arange(4)] = np.nan_to_num(
        bboxes[present]
    )
    int_view[starts[present, None] + POLYGON_COUNT_OFFSETS] = np.column_stack(
        [ring_counts, vertex_counts]
    )[present]
    ring_starts = counts_to_offsets(outlines.sizes)[:-1] - np.repeat(
        vertex_offsets[:-1], ring_counts
    )
    int_view[
        np.repeat(starts, ring_counts)
        + POLYGON_HEADER_BYTES
        + 4 * concat_ranges(0, ring_counts)
    ] = ring_starts
    float_view[coordinate_byte_offsets(starts + prefix_bytes, vertex_counts)] = (
        _orient_rings(outlines)
    )
    return data, sizes


def _encode_chunks(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[dict]:
    outlines = Outlines.from_wkb(batch["geom"])
    bboxes = outlines.boxes()
    shapes, sizes = _encode_shape_records(outlines, bboxes)
    shape_offsets, (attributes, dbf_offsets) = counts_to_offsets(sizes), from_binary(
        batch["attributes"]
    )
    for row_slice in batch_slices(sizes + np.diff(dbf_offsets), chunk_bytes):
        bbox = [
            *np.fmin.reduce(bboxes[row_slice, :2]),
            *np.fmax.reduce(bboxes[row_slice, 2:]),
        ]
        yield {
            "shapes": shapes[
                shape_offsets[row_slice.start] : shape_offsets[row_slice.stop]
            ].tobytes(),
            "sizes": sizes[row_slice].tobytes(),
            "attributes": attributes[
                dbf_offsets[row_slice.start] : dbf_offsets[row_slice.stop]
            ].tobytes(),
            "records": row_slice.stop - row_slice.start,
            "shape_bytes": sizes[row_slice].sum(),
            **({} if np.isnan(bbox).any() else dict(zip(BBOX_COLUMNS, bbox))),
        }


def _dbf_sizes(fields: Sequence[_Field]) -> tuple[int, int]:
    """Return the DBF header size and record size in bytes."""
    return (
        DBF_ENTRY_BYTES * (len(fields) + 1) + 1,
        sum(field.width for field in fields) + 1,
    )


def _assign_chunk_offsets(
    chunks_df: DataFrame, fields: Sequence[_Field], max_file_bytes: int
) -> DataFrame:
    """Compute each chunk's layer, its offsets in that layer, and the totals for the headers."""
    header_bytes, record_bytes = _dbf_sizes(fields)
    chunk_bytes = greatest("shape_bytes", col("records") * record_bytes)
    # Chunks are assigned to layers by start offset, so reserve headroom for the largest chunk.
    max_chunk_bytes = chunks_df.agg(F.max(chunk_bytes)).first()[0]
    capacity = (
        max_file_bytes
        - max(HEADER_BYTES, header_bytes + len(_DBF_END))
        - max_chunk_bytes
    )
    if capacity < max_chunk_bytes:
        raise ValueError(
            f"files of {max_file_bytes} bytes are too small for these records"
        )
    layer_window = Window.partitionBy("layer_no")
    ordered_window = layer_window.orderBy("piece")
    sum_cols = ("records", "shape_bytes")
    return (
        with_exclusive_running_total(chunks_df, ["piece"], chunk_bytes, "start")
        .withColumn("layer_no", floor(col("start") / capacity) + 1)
        .select(
            "piece",
            "layer_no",
            (row_number().over(ordered_window) == 1).alias("leads"),
            *(
                (F.sum(name).over(ordered_window) - col(name)).alias(f"{name}_before")
                for name in sum_cols
            ),
            *(F.sum(name).over(layer_window).alias(name) for name in sum_cols),
            *(F.min(name).over(layer_window).alias(name) for name in BBOX_COLUMNS[:2]),
            *(F.max(name).over(layer_window).alias(name) for name in BBOX_COLUMNS[2:]),
        )
    )


def _build_file_fragments(
    chunk: dict, fields: Sequence[_Field]
) -> Iterator[tuple[str, int, bytes]]:
    """Yield the ``(extension, byte offset, content)`` fragments that a chunk adds to its layer.

    Offsets and lengths stored in the .shp and .shx files are in 16-bit words.
    """
    header_bytes, record_bytes = _dbf_sizes(fields)
    records_before = chunk["records_before"]
    start = HEADER_BYTES + chunk["shape_bytes_before"]
    sizes = np.frombuffer(chunk["sizes"], "<i8")
    if len(sizes):
        shp = np.frombuffer(chunk["shapes"], np.uint8).copy()
        offsets = counts_to_offsets(sizes)[:-1]
        int_view = unaligned_view(shp, ">i4")
        word_counts = (sizes - RECORD_HEADER_BYTES) // 2
        int_view[offsets], int_view[offsets + 4] = (
            records_before + 1 + np.arange(len(offsets)),
            word_counts,
        )
        shx = np.column_stack([(start + offsets) // 2, word_counts]).astype(">i4")
        yield "shp", start, shp.tobytes()
        yield "shx", HEADER_BYTES + RECORD_HEADER_BYTES * records_before, shx.tobytes()
        yield "dbf", header_bytes + record_bytes * records_before, chunk["attributes"]
    if chunk["leads"]:
        bbox = [chunk[name] or 0.0 for name in BBOX_COLUMNS]
        yield "shp", 0, _build_file_header(chunk["shape_bytes"], bbox)
        yield "shx", 0, _build_file_header(RECORD_HEADER_BYTES * chunk["records"], bbox)
        yield "dbf", 0, _build_dbf_header(chunk["records"], fields)
        yield "dbf", header_bytes + record_bytes * chunk["records"], _DBF_END


def _build_file_header(body_bytes: int, bbox: Sequence[float]) -> bytes:
    prefix = struct.pack(">i20xi", FILE_CODE, (HEADER_BYTES + body_bytes) // 2)
    return prefix + struct.pack("<2i4d32x", _FORMAT_VERSION, POLYGON, *bbox)


def _build_dbf_header(records: int, fields: Sequence[_Field]) -> bytes:
    descriptors = (
        struct.pack(
            "<11sB4xBB14x", name.encode(LATIN1), ord(type_code), width, decimals
        )
        for name, type_code, width, decimals in fields
    )
    # The last-modified date is fixed at 1970-01-01 to keep the output deterministic.
    prefix = struct.pack(
        "<4BIHH20x", _DBF_VERSION, 70, 1, 1, records, *_dbf_sizes(fields)
    )
    return prefix + b"".join(descriptors) + bytes([DBF_HEADER_END])
