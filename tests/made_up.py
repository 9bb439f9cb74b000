"""Synthetic records and files for tests. Files are built directly from their format specifications,
without the library's writers, so that a writer bug cannot mask the same bug in a reader.
"""

import io
import struct
import warnings
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

import numpy as np

from parcelweave.functions.projection import ILLINOIS_EAST
from parcelweave.schemas import TAX_FIELDS

X, Y = 1_150_000.0, 1_900_000.0
NEW_YEAR = datetime(2015, 1, 1)
CITY_TERMS = [
    {"term": "CHICAGO", "term_kind": "city", "short_form": "CHICAGO"},
    {"term": "IL", "term_kind": "state", "short_form": "IL"},
]

Ring = Sequence[tuple[float, float]]


def position(east: float = 0, north: float = 0) -> tuple[float, float]:
    """Return the longitude and latitude at an offset in feet from the test origin (X, Y)."""
    lng, lat = ILLINOIS_EAST.vertices_to_lng_lat(np.array([[X + east, Y + north]]))[0]
    return float(lng), float(lat)


def square(east: float = 0, north: float = 0, side: float = 40) -> Ring:
    """Return a closed, clockwise square ring centered at the given offset."""
    corners = ((-1, -1), (-1, 1), (1, 1), (1, -1), (-1, -1))
    return [(X + east + dx * side / 2, Y + north + dy * side / 2) for dx, dy in corners]


def polygon_wkb(rings: Sequence[Ring], order: str = "<") -> bytes:
    header = struct.pack(f"{order}BII", order == "<", 3, len(rings))
    return header + b"".join(
        struct.pack(f"{order}I{2 * len(ring)}d", len(ring), *np.ravel(ring))
        for ring in rings
    )


def wkb(*polygons: Sequence[Ring], order: str = "<") -> bytes:
    header = struct.pack(f"{order}BII", order == "<", 6, len(polygons))
    return header + b"".join(polygon_wkb(rings, order) for rings in polygons)


def parse_multipolygon(geom: bytes | None) -> list[list[Ring]] | None:
    """Parse a little-endian WKB MultiPolygon. Return None for null, truncated or unsupported input."""
    stream = io.BytesIO(geom)

    def read_struct(fmt: str) -> tuple:
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))

    try:
        if read_struct("<BI") != (1, 6):
            return None
        return [
            [
                [read_struct("<2d") for _ in range(*read_struct("<I"))]
                for _ in range(read_struct("<BII")[2])
            ]
            for _ in range(*read_struct("<I"))
        ]
    except struct.error:
        return None


def building(
    gid: int, house_number=None, street=None, east=0.0, north=0.0, **overrides
) -> dict:
    coordinates = {} if east is None else {"x_coord": X + east, "y_coord": Y + north}
    footprint = {} if east is None else {"geom": wkb([square(east, north)])}
    return {
        "gid": gid,
        "label_hous": house_number,
        "st_name1": street,
        **coordinates,
        **footprint,
        **overrides,
    }


def address(
    gid: int, house_number=None, street=None, east=0.0, north=0.0, **overrides
) -> dict:
    coordinates = (
        {}
        if east is None
        else dict(zip(("longitude", "latitude"), position(east, north)))
    )
    return {
        "gid": gid,
        "addrnocom": house_number,
        "stnamecom": street,
        **coordinates,
        **overrides,
    }


def pair_label(
    messy_id: int, canonical_id: int, label: str, label_round: int = 1
) -> dict:
    return dict(
        messy_id=messy_id,
        canonical_id=canonical_id,
        label=label,
        label_round=label_round,
    )


def edit(
    edit_id: int, kind: str, offset_hours: float, record: dict, delay_hours: float = 0
) -> dict:
    edited_at = NEW_YEAR + timedelta(hours=offset_hours)
    published_at = edited_at + timedelta(hours=delay_hours)
    return dict(
        record,
        edit_id=edit_id,
        edit_kind=kind,
        edited_at=edited_at,
        published_at=published_at,
    )


def make_zip(
    members: Iterable[tuple[str, bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            zip_file.writestr(name, content)
    return buffer.getvalue()


def archive(
    archive_id: int, dataset: str, content: bytes, file_name: str = "", day: int = 0
) -> dict:
    return {
        "archive_id": archive_id,
        "dataset": dataset,
        "file_name": file_name or f"{dataset}_{archive_id}.zip",
        "fetched_at": NEW_YEAR + timedelta(days=day),
        "zip_bytes": content,
    }


def tax_line(**raw_values: str) -> str:
    """Build a tax roll CSV record with the given values verbatim and all other fields empty."""
    return ",".join(raw_values.get(field.name, "") for field in TAX_FIELDS)


def tax_zip(text: str) -> bytes:
    return make_zip(
        [("tax roll/ROLL.CSV", text.encode("latin-1")), ("tax roll/note.txt", b"note")]
    )


def dbf(
    fields: Sequence[tuple[str, str, int, int]], records: Sequence[Sequence[bytes]]
) -> bytes:
    """Build a DBF attribute table. Each record starts with its deletion flag."""
    widths = [1, *(width for _, _, width, _ in fields)]
    header = struct.pack(
        "<4BIHH20x", 3, 115, 1, 1, len(records), 33 + 32 * len(fields), sum(widths)
    )
    for name, field_type, width, decimals in fields:
        header += struct.pack(
            "<11sc4xBB14x", name.encode(), field_type.encode(), width, decimals
        )
    cells = (
        cell.ljust(width) for record in records for cell, width in zip(record, widths)
    )
    return header + b"\r" + b"".join(cells) + b"\x1a"


NULL_SHAPE = struct.pack("<i", 0)


def point_shape(x: float, y: float) -> bytes:
    return struct.pack("<i2d", 1, x, y)


def polygon_shape(*rings: Ring) -> bytes:
    ring_offsets = np.cumsum([0, *map(len, rings)])
    header = struct.pack(
        f"<i32x2i{len(rings)}i", 5, len(rings), ring_offsets[-1], *ring_offsets[:-1]
    )
    return (
        header
        + np.array([vertex for ring in rings for vertex in ring], "<f8").tobytes()
    )


def layer(
    shape_type: int, shapes: Sequence[bytes], dbf_bytes: bytes
) -> dict[str, bytes]:
    """Return the .shp, .shx and .dbf contents of a shapefile layer, keyed by extension."""
    shp = shx = b""
    for record_number, shape in enumerate(shapes, 1):
        shx += struct.pack(">2i", 50 + len(shp) // 2, len(shape) // 2)
        shp += struct.pack(">2i", record_number, len(shape) // 2) + shape

    def prepend_header(body: bytes) -> bytes:
        header_prefix = struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        return header_prefix + struct.pack("<2i64x", 1000, shape_type) + body

    return {"shp": prepend_header(shp), "shx": prepend_header(shx), "dbf": dbf_bytes}


def layer_zip(files: dict[str, bytes]) -> bytes:
    return make_zip(
        (f"an export/Layer.{ext.upper()}", content) for ext, content in files.items()
    )
