"""Brute-force reference implementations for results that cannot be verified with SQL."""

import io
import math
import re
import struct
import zipfile
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from fractions import Fraction
from functools import cache

from parcelweave.schemas import TAX_FIELDS
from tests.made_up import Ring, wkb


@cache
def gap_cost(
    a: str, b: str, substitution: int = 2, start: int = 2, extension: int = 1
) -> int:
    """Compute the affine gap distance cell by cell, using the standard recurrence."""
    prev_row = [0] + [start + extension * j for j in range(len(b))]
    delete_costs = [math.inf] * len(prev_row)
    for i, left in enumerate(a):
        row = [start + extension * i]
        insert_cost = math.inf
        for j, right in enumerate(b, 1):
            delete_costs[j] = min(delete_costs[j] + extension, prev_row[j] + start)
            insert_cost = min(insert_cost + extension, row[-1] + start)
            row.append(
                min(
                    prev_row[j - 1] + substitution * (left != right),
                    delete_costs[j],
                    insert_cost,
                )
            )
        prev_row = row
    return prev_row[-1]


def haversine(a: dict, b: dict) -> float | None:
    if a["lng"] is None or b["lng"] is None:
        return None
    lat1, lat2, delta_lng = map(math.radians, (a["lat"], b["lat"], b["lng"] - a["lng"]))
    lat_term = math.sin(math.radians(b["lat"] - a["lat"]) / 2) ** 2
    lng_term = math.cos(lat1) * math.cos(lat2) * math.sin(delta_lng / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(lat_term + lng_term)))


def block_keys(record: dict) -> set[tuple]:
    keys = set()
    if record["house"] and record["street"]:
        keys.add((record["house"], record["street"][:3]))
    if record["lng"] is not None:
        keys.add((math.floor(1000 * record["lat"]), math.floor(1000 * record["lng"])))
    return keys


def confidence(a: dict, b: dict) -> float:
    """Return the match confidence for two records under the default model."""
    has_text = all(record[field] for record in (a, b) for field in ("house", "street"))
    house, street = (
        gap_cost(a[f], b[f], 1, 1, 1) if has_text else 0 for f in ("house", "street")
    )
    addr = 2 * house + street
    distance = haversine(a, b)
    km = distance or 0
    z = (
        6
        - 2 * addr
        - 80 * km
        - 10 * addr * km
        - 3.5 * (not has_text)
        - 1.5 * (distance is None)
    )
    return 1 / (1 + math.exp(-max(z, -50)))


def scored_candidates(
    messy: Iterable[dict], canonical: Iterable[dict]
) -> dict[int, list[dict]]:
    """Return each messy record's candidates, by descending confidence under the default model."""
    blocks = defaultdict(list)
    for record in canonical:
        for key in block_keys(record):
            blocks[key].append(record)
    ranked = {}
    for record in messy:
        candidates = {
            other["gid"]: other for key in block_keys(record) for other in blocks[key]
        }
        pairs = [
            {
                "messy_id": record["gid"],
                "canonical_id": gid,
                "confidence": confidence(record, candidate),
            }
            for gid, candidate in sorted(candidates.items())
        ]
        ranked[record["gid"]] = sorted(pairs, key=lambda pair: -pair["confidence"])
    return ranked


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for edge in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def ring_edges(ring: Ring) -> list[tuple]:
    return list(zip(ring, [*ring[1:], *ring[:1]]))


def ring_moments(ring: Ring) -> tuple[Fraction, Fraction, Fraction]:
    """Compute the signed area and first moments using exact arithmetic."""
    area = moment_x = moment_y = Fraction(0)
    for start, end in ring_edges(ring):
        x1, y1, x2, y2 = map(Fraction, (*start, *end))
        cross = x1 * y2 - x2 * y1
        area += cross / 2
        moment_x += cross * (x1 + x2) / 6
        moment_y += cross * (y1 + y2) / 6
    return area, moment_x, moment_y


def point_in_ring(ring: Ring, x: float, y: float) -> bool:
    winding_angle = sum(
        math.remainder(
            math.atan2(y2 - y, x2 - x) - math.atan2(y1 - y, x1 - x), math.tau
        )
        for (x1, y1), (x2, y2) in ring_edges(ring)
    )
    return abs(winding_angle) > math.pi


def members(content: bytes) -> list[tuple[str, bytes]] | None:
    """Return the name and content of each file in a ZIP, or None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [
            (m.filename.split("/")[-1], archive.read(m))
            for m in archive.infolist()
            if not m.is_dir()
        ]
    except Exception:
        return None


def archive_status(archive: dict, archives: list[dict]) -> str:
    def get_file_key(row: dict) -> tuple:
        return row["dataset"], row["file_name"]

    versions = [
        other for other in archives if get_file_key(other) == get_file_key(archive)
    ]
    if max(versions, key=lambda row: (row["fetched_at"], row["archive_id"])) != archive:
        return "superseded"
    if (files := members(archive["zip_bytes"])) is None:
        return "unreadable"
    layer_exts = ["shp", "shx", "dbf"]
    required = {"taxes": ["csv"], "buildings": layer_exts, "addresses": layer_exts}.get(
        archive["dataset"]
    )
    exts = [name.lower().split(".")[-1] for name, _ in files]
    return (
        "usable"
        if required and all(exts.count(ext) == 1 for ext in required)
        else "incomplete"
    )


def extract_usable_archives(
    archives: list[dict], dataset: str
) -> Iterator[tuple[int, dict[str, bytes]]]:
    """Yield each usable archive's id and its members keyed by extension, ordered by id."""
    for archive in sorted(archives, key=lambda row: row["archive_id"]):
        if (
            archive["dataset"] == dataset
            and archive_status(archive, archives) == "usable"
        ):
            files = members(archive["zip_bytes"])
            yield archive["archive_id"], {
                name.lower()[-3:]: content for name, content in files
            }


def parse_csv_records(text: str) -> Iterator[list[str | None] | None]:
    """Parse CSV by character, yielding each record's fields, or None for an unclosed quote."""
    fields, field, in_quotes, pos = [], None, False, 0
    while pos < len(text):
        char, lookahead = text[pos], text[pos : pos + 2]
        if in_quotes and lookahead == '""':
            field, pos = field + '"', pos + 1
        elif char == '"':
            field, in_quotes = field or "", not in_quotes
        elif in_quotes or not (char in ",\n" or lookahead == "\r\n"):
            field = (field or "") + char
        elif char != "\r":
            fields, field = [*fields, field], None
            if char == "\n":
                yield fields
                fields = []
        pos += 1
    if fields or field is not None:
        yield None if in_quotes else [*fields, field]


def parse_tax_file(content: bytes) -> tuple[list[dict], list[dict]]:
    """Parse a tax roll and return its valid rows and schema violations."""
    rows, violations = [], []
    for record_no, values in enumerate(parse_csv_records(content.decode("latin-1")), 1):
        row, errors = {}, []
        if values is None or len(values) != len(TAX_FIELDS):
            values, errors = [], [
                (0, "unclosed_quote" if values is None else "field_count", None)
            ]
        for field_no, (field, value) in enumerate(zip(TAX_FIELDS, values), 1):
            if value is None:
                row[field.name] = None
            elif field.width and len(value.rstrip(" ")) <= field.width:
                row[field.name] = (
                    value.rstrip(" ") if field.padded else value[: field.width]
                )
            elif field.width:
                errors.append((field_no, "width", value))
            elif (
                re.fullmatch(" *[+-]?[0-9]+ *", value)
                and -(2**31) <= int(value) < 2**31
            ):
                row[field.name] = int(value)
            else:
                errors.append((field_no, "integer", value))
        rows += [] if errors else [row]
        columns = ("record_no", "field_no", "reason", "raw_value")
        violations += [dict(zip(columns, (record_no, *error))) for error in errors]
    return rows, violations


def parse_dbf_fields(dbf: bytes) -> list[tuple[str, str, int, int]]:
    """Return the lowercase name, type code, width and decimal count of each DBF field."""
    descriptors = dbf[32 : int.from_bytes(dbf[8:10], "little") - 1]
    return [
        (name.rstrip(b"\0").decode().lower(), type_code.decode(), width, decimals)
        for name, type_code, width, decimals in struct.iter_unpack(
            "<11sc4xBB14x", descriptors
        )
    ]


def read_layer_records(
    files: dict[str, bytes], columns: dict[str, str], encoding: str
) -> Iterator[dict]:
    """Read a valid shapefile layer sequentially, without using its index."""
    dbf = io.BytesIO(files["dbf"])
    shp = io.BytesIO(files["shp"][100:])
    num_records, header_bytes = struct.unpack_from("<IH", files["dbf"], 4)
    dbf.seek(header_bytes)
    for record_no in range(1, num_records + 1):
        deleted = dbf.read(1) == b"*"
        raw_values = {
            name: dbf.read(width)
            for name, _, width, _ in parse_dbf_fields(files["dbf"])
        }
        shape = shp.read(2 * struct.unpack(">2i", shp.read(8))[1])
        values = {
            name: _try_cast(
                raw_values.get(name, b"").decode(encoding).strip(" "), data_type
            )
            for name, data_type in columns.items()
        }
        if not deleted:
            yield {"record_no": record_no, **values, "shape": _decode_geometry(shape)}


def _try_cast(text: str, data_type: str):
    try:
        return (
            {"bigint": int, "double": float, "string": str}[data_type](text)
            if text
            else None
        )
    except ValueError:
        return None


def _decode_geometry(shape: bytes) -> tuple[float, float] | bytes | None:
    if shape[0] != 5:
        return struct.unpack("<2d", shape[4:]) if shape[0] else None
    num_parts, num_points = struct.unpack_from("<2i", shape, 36)
    starts = struct.unpack_from(f"<{num_parts}i", shape, 44)
    vertices = list(struct.iter_unpack("<2d", shape[44 + 4 * num_parts :]))
    polygons = []
    for ring in (
        vertices[start:end] for start, end in zip(starts, [*starts[1:], num_points])
    ):
        if ring_moments(ring)[0] > 0:
            polygons[-1].append(ring)
        else:
            polygons.append([ring])
    return wkb(*polygons)
