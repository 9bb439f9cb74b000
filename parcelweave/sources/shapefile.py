"""Read point and polygon shapefiles ("ESRI Shapefile Technical Description", 1998).

A layer consists of three files aligned by record number: shapes (.shp), their offsets (.shx) and
fixed-width attributes (.dbf). Any range of records can therefore be read independently. Tasks
split each range into raw binary columns, and Spark decodes and casts the attributes.
"""

import struct
from collections.abc import Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sequence,
    substring_index,
    trim,
    when,
)

from parcelweave.functions.arrays import (
    from_binary,
    null_unless,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    to_binary,
    to_lists,
    unaligned_view,
)
from parcelweave.functions.points import make_point
from parcelweave.functions.text import (
    DECIMAL_NUMBER,
    LATIN1,
    decode_text,
    null_if_empty,
)
from parcelweave.functions.wkb import VERTEX_BYTES, Outlines, coordinate_byte_offsets
from parcelweave.operators.numbering import with_exclusive_running_total
from parcelweave.operators.skew import core_count, task_count
from parcelweave.schemas import to_ddl
from parcelweave.sources.archives import UnusableDeliveryError
from parcelweave.sources.files import list_files, open_in_task, iter_rows
from parcelweave.sources.scratch import checkpoint
from parcelweave.sources.tables import arrow_batch, arrow_schema

LAYER_FILES = ("shp", "shx", "dbf")

# Format constants. The Z (type + 10) and M (type + 20) variants add values that are ignored.
NULL_SHAPE, POINT, POLYGON = 0, 1, 5
FILE_CODE = 9994
HEADER_BYTES = 100
RECORD_HEADER_BYTES = 8
POLYGON_HEADER_BYTES = 44
POLYGON_COUNT_OFFSETS = (36, 40)
DBF_ENTRY_BYTES = 32
DBF_HEADER_END = 0x0D
_DBF_DELETED_FLAG = ord("*")
_DBF_TYPES = {"C": "string", "N": "double", "F": "double", "D": "date", "L": "boolean"}

RECORDS_PER_RANGE = 8192
MAX_ATTRIBUTES = 2046
_RECORDS_PER_TASK = 500_000
FIELDS_TYPE = (
    "array<struct<field_name: string, field_type: string, width: int, start: int>>"
)


class DbfField(NamedTuple):
    field_name: str
    field_type: str
    width: int
    start: int


class DbfHeader(NamedTuple):
    records: int
    header_bytes: int
    record_bytes: int
    fields: list[DbfField]


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise UnusableDeliveryError("malformed", message)


def _read_at(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(int(offset))
    data = file.read(int(size))
    _require(len(data) == size, "a file of the layer is cut off")
    return data


def read_dbf_header(dbf: BinaryIO) -> DbfHeader:
    """Parse the record count, sizes and fields from a DBF header, lowercasing field names."""
    num_records, header_bytes, record_bytes = struct.unpack("<IHH", _read_at(dbf, 4, 8))
    header = _read_at(dbf, 0, header_bytes)
    fields, start = [], 1
    for offset in range(
        DBF_ENTRY_BYTES, header_bytes - DBF_ENTRY_BYTES + 1, DBF_ENTRY_BYTES
    ):
        if header[offset] == DBF_HEADER_END:
            break
        name, type_code, width, decimals = struct.unpack_from(
            "<11sB4xBB", header, offset
        )
        is_integer = chr(type_code) == "N" and not decimals
        field_type = (
            "bigint" if is_integer else _DBF_TYPES.get(chr(type_code), "unknown")
        )
        field_name = name.split(b"\0")[0].decode(LATIN1).strip().lower()
        fields.append(DbfField(field_name, field_type, width, start))
        start += width
    return DbfHeader(num_records, header_bytes, record_bytes, fields)


class Layer:
    """Reader for one layer's open files. Raises ``UnusableDeliveryError`` on malformed data."""

    def __init__(self, shape_type: int, shp: BinaryIO, shx: BinaryIO, dbf: BinaryIO):
        self._shape_types = (NULL_SHAPE, shape_type, shape_type + 10, shape_type + 20)
        self._shp, self._shx, self._dbf = shp, shx, dbf
        self.header = read_dbf_header(dbf)
        self._shp_bytes = self._declared_bytes(shp)
        num_shapes = (self._declared_bytes(shx) - HEADER_BYTES) // RECORD_HEADER_BYTES
        _require(
            num_shapes == self.header.records, "shapes and attributes differ in number"
        )
        total_width = sum(field.width for field in self.header.fields)
        _require(
            total_width < self.header.record_bytes,
            "the fields are wider than their record",
        )

    def _declared_bytes(self, file: BinaryIO) -> int:
        header = _read_at(file, 0, HEADER_BYTES)
        file_code, num_words = struct.unpack_from(">i20xI", header)
        _require(file_code == FILE_CODE, "it is not a shapefile")
        (shape_type,) = struct.unpack_from("<i", header, 32)
        _require(
            shape_type in self._shape_types, f"it holds shapes of type {shape_type}"
        )
        return 2 * num_words

    def read(self, first: int, attributes: Collection[str]) -> dict[str, pa.Array]:
        """Read ``record_no``, ``shape`` and raw attributes for a range's non-deleted records."""
        num_records, header_bytes, record_bytes, fields = self.header
        count = min(RECORDS_PER_RANGE, num_records - first)
        table = _read_at(
            self._dbf, header_bytes + first * record_bytes, count * record_bytes
        )
        table = np.frombuffer(table, np.uint8).reshape(count, record_bytes)
        active = np.flatnonzero(table[:, 0] != _DBF_DELETED_FLAG)
        columns = {
            "record_no": first + 1 + active,
            "shape": self._shapes(first, count, active),
        }
        for name, _, width, start in fields:
            if name in attributes:
                values = table[active, start : start + width].tobytes()
                columns.setdefault(
                    raw_name(name),
                    _to_binary_array(values, np.full(len(active), width)),
                )
        return columns

    def _shapes(self, first: int, count: int, active: np.ndarray) -> pa.Array:
        index = _read_at(
            self._shx,
            HEADER_BYTES + first * RECORD_HEADER_BYTES,
            count * RECORD_HEADER_BYTES,
        )
        offsets, sizes = (
            2 * np.frombuffer(index, ">u4").astype(np.int64).reshape(count, 2).T
        )
        spans = sizes + RECORD_HEADER_BYTES
        in_bounds = (
            (offsets >= HEADER_BYTES)
            & (sizes >= 4)
            & (offsets + spans <= self._shp_bytes)
        )
        _require(in_bounds.all(), "the index points outside the shapes")
        if (np.diff(offsets) == spans[:-1]).all():
            data = _read_at(self._shp, offsets[0], spans.sum())
        else:
            records = {
                i: _read_at(self._shp, offsets[i], spans[i])
                for i in np.argsort(offsets)
            }
            data = b"".join(records[i] for i in range(count))
        self._check_shapes(data, (np.cumsum(spans) - sizes)[active], sizes[active])
        header_and_shape_sizes = np.column_stack([spans - sizes, sizes]).ravel()
        return _to_binary_array(data, header_and_shape_sizes).take(2 * active + 1)

    def _check_shapes(self, data: bytes, starts: np.ndarray, sizes: np.ndarray) -> None:
        def read_ints(offsets: np.ndarray) -> np.ndarray:
            return unaligned_view(np.frombuffer(data, np.uint8), "<i4")[offsets].astype(
                np.int64
            )

        shape_types = read_ints(starts)
        _require(
            np.isin(shape_types, self._shape_types).all(), "a shape is of another type"
        )
        starts, sizes = (
            starts[shape_types != NULL_SHAPE],
            sizes[shape_types != NULL_SHAPE],
        )
        if POINT in self._shape_types:
            _require((sizes >= 4 + VERTEX_BYTES).all(), "a point is cut off")
            return
        _require((sizes >= POLYGON_HEADER_BYTES).all(), "a polygon is cut off")
        ring_counts, vertex_counts = (
            read_ints(starts + offset) for offset in POLYGON_COUNT_OFFSETS
        )
        min_sizes = (
            POLYGON_HEADER_BYTES + 4 * ring_counts + VERTEX_BYTES * vertex_counts
        )
        is_valid = (
            (vertex_counts >= 0)
            & (ring_counts >= np.sign(vertex_counts))
            & (min_sizes <= sizes)
        )
        _require(is_valid.all(), "a polygon is cut off")
        shape_idx = parent_indices(ring_counts)
        ring_idx = concat_ranges(0, ring_counts)
        ring_starts = read_ints(starts[shape_idx] + POLYGON_HEADER_BYTES + 4 * ring_idx)
        is_sorted = np.where(
            ring_idx == 0, ring_starts == 0, np.diff(ring_starts, prepend=0) >= 0
        )
        _require(
            (is_sorted & (ring_starts <= vertex_counts[shape_idx])).all(),
            "rings are out of order",
        )


def _to_binary_array(data: bytes, sizes: np.ndarray) -> pa.Array:
    return to_binary(np.frombuffer(data, np.uint8), counts_to_offsets(sizes))


def raw_name(attribute: str) -> str:
    return f"raw_{attribute}"


def raw_schema(attributes: Collection[str]) -> str:
    """Return the DDL schema of the columns produced by ``Layer.read``."""
    raw_columns = {raw_name(name): "binary" for name in attributes}
    return to_ddl({"record_no": "int", "shape": "binary", **raw_columns})


def decode_attributes(
    raw_df: DataFrame, attributes: Mapping[str, str], encoding: str
) -> DataFrame:
    """Decode, trim and cast the raw attributes. Blank and unparseable values become null."""

    def cast_value(text: Column, field_type: str) -> Column:
        match field_type:
            case "bigint":
                return regexp_extract(text, r"^([+-]?[0-9]+)(?:\.0*)?\z", 1).try_cast(
                    "bigint"
                )
            case "double":
                return when(
                    text.rlike(rf"^{DECIMAL_NUMBER}\z"), text.try_cast("double")
                )
            case "date":
                iso_date = regexp_replace(text, "(....)(..)(..)", "$1-$2-$3")
                return when(text.rlike(r"^[0-9]{8}\z"), iso_date.try_cast("date"))
            case "boolean":
                return when(text.rlike(r"^[TtYyFfNn]\z"), text.try_cast("boolean"))
        return null_if_empty(text)

    text_cols = {
        name: trim(decode_text(raw_df[f"`{raw_name(name)}`"], encoding))
        for name in attributes
    }
    typed_cols = {
        name: cast_value(col(f"`{name}`"), dtype) for name, dtype in attributes.items()
    }
    return (
        raw_df.withColumns(text_cols)
        .withColumns(typed_cols)
        .drop(*map(raw_name, attributes))
    )


def decode_polygons(shapes: pa.Array) -> Outlines:
    """Decode validated polygon shapes. Each clockwise ring starts a polygon; others are holes."""
    data, present, starts = _locate_non_null_shapes(shapes)
    int_view = unaligned_view(data, "<i4")
    ring_counts, vertex_counts = (
        int_view[starts + offset].astype(np.int64) for offset in POLYGON_COUNT_OFFSETS
    )
    ring_idx = concat_ranges(0, ring_counts)
    ring_offsets = counts_to_offsets(ring_counts)
    ring_starts = int_view[
        np.repeat(starts, ring_counts) + POLYGON_HEADER_BYTES + 4 * ring_idx
    ]
    ring_sizes = np.diff(
        ring_starts + np.repeat(counts_to_offsets(vertex_counts)[:-1], ring_counts),
        append=vertex_counts.sum(),
    )
    coord_offsets = coordinate_byte_offsets(
        starts + POLYGON_HEADER_BYTES + 4 * ring_counts, vertex_counts
    )
    polygon_counts = present.astype(np.int64)
    outlines = Outlines(
        present,
        polygon_counts,
        ring_counts,
        ring_sizes,
        unaligned_view(data, "<f8")[coord_offsets],
    )

    is_outer = (ring_idx == 0) | (outlines.signed_areas() < 0)
    polygon_counts[present] = np.diff(counts_to_offsets(is_outer)[ring_offsets])
    return outlines._replace(
        rings=np.diff(np.flatnonzero(is_outer), append=len(is_outer))
    )


def _locate_non_null_shapes(
    shapes: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shape buffer, a non-null mask and the byte offsets of the non-null shapes."""
    data, offsets = from_binary(shapes.fill_null(bytes([NULL_SHAPE])))
    present = data[offsets[:-1]] != NULL_SHAPE
    return data, present, offsets[:-1][present]


def shape_to_wkb(shape: Column | str) -> Column:
    """Convert a raw polygon shape to a WKB MultiPolygon, preserving vertices and their order."""

    @arrow_udf("binary")
    def polygons_to_wkb(shapes: pa.Array) -> pa.Array:
        return decode_polygons(shapes).to_wkb()

    return polygons_to_wkb(shape)


def shape_to_point(shape: Column | str, srid: int) -> Column:
    """Convert a raw point shape to a point with the given SRID."""

    @arrow_udf("array<double>")
    def point_coordinates(shapes: pa.Array) -> pa.Array:
        data, present, starts = _locate_non_null_shapes(shapes)
        coordinates = unaligned_view(data, "<f8")[starts[:, None] + (4, 12)]
        return null_unless(
            present, to_lists(coordinates.ravel(), counts_to_offsets(2 * present))
        )

    coordinates = point_coordinates(shape)
    return make_point(coordinates[0], coordinates[1], srid)


@dataclass(frozen=True)
class Shapefiles:
    """Read result: ``records`` from valid layers, and ``malformed`` layers with their errors."""

    records: DataFrame
    malformed: DataFrame


def read_shapefiles(
    spark: SparkSession, folder: str, shape_type: int, srid: int, encoding: str = LATIN1
) -> Shapefiles:
    """Read all layers under ``folder`` by record range, inferring the schema from their headers.

    ``row_id`` is a 1-based sequence across all layers, ordered by layer name. Polygons are returned
    as ``geom`` and ``geom_srid``, points as ``point``. A first pass validates and counts records.
    """
    paths_df = _list_layers(spark, folder).repartition(core_count(spark))
    layers_df = checkpoint(_read_headers(paths_df, shape_type))
    num_tasks = task_count(
        spark, (layers_df.agg(F.sum("records")).first()[0] or 0) / _RECORDS_PER_TASK
    )
    attributes = _merge_attribute_types(layers_df)
    split_starts = sequence(
        lit(0), greatest(col("records") - 1, lit(0)), lit(RECORDS_PER_RANGE)
    )
    splits_df = layers_df.select(
        "layer", *LAYER_FILES, "problem", explode(split_starts).alias("first")
    )
    counts_df = checkpoint(
        _count_records(splits_df.repartition(num_tasks), shape_type).withColumn(
            "problem", F.min("problem").over(Window.partitionBy("layer"))
        )
    )
    valid_df = counts_df.where(col("problem").isNull() & (col("live") > 0))
    offsets_df = with_exclusive_running_total(
        valid_df, ["layer", "first"], col("live"), "rows_before"
    )

    schema = f"row_id bigint, {raw_schema(attributes)}"
    pa_schema = arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in iter_rows(batches):
            with _open_layer(split, shape_type) as layer:
                columns = layer.read(split["first"], attributes)
            row_ids = split["rows_before"] + 1 + np.arange(split["live"])
            yield arrow_batch(pa_schema, {"row_id": row_ids, **columns})

    if shape_type == POLYGON:
        geometry_cols = [
            shape_to_wkb("_shape").alias("geom"),
            lit(srid).alias("geom_srid"),
        ]
    else:
        geometry_cols = [shape_to_point("_shape", srid).alias("point")]
    raw_df = (
        offsets_df.repartition(num_tasks)
        .mapInArrow(read_partition, schema)
        .withColumnRenamed("shape", "_shape")
    )
    records_df = decode_attributes(raw_df.drop("record_no"), attributes, encoding)
    return Shapefiles(
        records_df.select("*", *geometry_cols).drop("_shape"),
        counts_df.where(col("problem").isNotNull())
        .select("layer", "problem")
        .distinct(),
    )


_LAYER_SCHEMA = "layer string, shp string, shx string, dbf string, problem string"


def _list_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Group files into layers by their path without the extension, which is case-insensitive."""
    extension = lower(substring_index("path", ".", -1))
    return (
        list_files(spark, folder)
        .where(extension.isin(*LAYER_FILES))
        .groupBy(regexp_replace("path", r"\.[^.]*\z", "").alias("layer"))
        .agg(
            *(
                F.min(when(extension == ext, col("path"))).alias(ext)
                for ext in LAYER_FILES
            )
        )
    )


@contextmanager
def _open_layer(paths: Mapping[str, str], shape_type: int) -> Iterator[Layer]:
    with ExitStack() as stack:
        _require(
            all(paths[ext] for ext in LAYER_FILES), "one of its three files is missing"
        )
        yield Layer(
            shape_type,
            *(stack.enter_context(open_in_task(paths[ext])) for ext in LAYER_FILES),
        )


def _read_headers(layers_df: DataFrame, shape_type: int) -> DataFrame:
    schema = f"{_LAYER_SCHEMA}, records bigint, fields {FIELDS_TYPE}"
    pa_schema = arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in iter_rows(batches):
            try:
                with _open_layer(paths, shape_type) as layer:
                    result = layer.header._asdict()
            except UnusableDeliveryError as error:
                result = {"problem": error.problem}
            yield arrow_batch(pa_schema, {}, **paths, **result)

    return layers_df.mapInArrow(read_partition, schema)


def _count_records(splits_df: DataFrame, shape_type: int) -> DataFrame:
    schema = f"{_LAYER_SCHEMA}, first bigint, live bigint"
    pa_schema = arrow_schema(schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in iter_rows(batches):
            try:
                with _open_layer(split, shape_type) as layer:
                    if layer.header.records:
                        split["live"] = len(layer.read(split["first"], ())["shape"])
            except UnusableDeliveryError as error:
                split["problem"] = error.problem
            yield arrow_batch(pa_schema, {}, **split)

    return splits_df.mapInArrow(count_partition, schema)


def _merge_attribute_types(layers_df: DataFrame) -> dict[str, str]:
    """Merge the fields of all layers in file order, widening types where they conflict."""
    fields = (
        layers_df.select(inline("fields"))
        .groupBy("field_name")
        .agg(F.min("start").alias("start"), collect_set("field_type").alias("types"))
        .orderBy("start", "field_name")
        .take(MAX_ATTRIBUTES + 1)
    )
    if len(fields) > MAX_ATTRIBUTES:
        raise ValueError(
            "the layers have too many different fields to be parts of one table"
        )

    def find_common_type(types: list[str]) -> str:
        if len(types) == 1:
            return types[0]
        return "double" if set(types) == {"bigint", "double"} else "string"

    return {field.field_name: find_common_type(field.types) for field in fields}
