"""Tests for executor-side readers, using deliberately unusual or corrupted synthetic files."""

import io
import random
import struct
import zipfile
from contextlib import suppress

import pytest

from parcelweave.sources.archives import ArchiveReader, UnusableDeliveryError
from parcelweave.sources.shapefile import POLYGON, Layer, decode_polygons
from tests.made_up import NULL_SHAPE, dbf, layer, polygon_shape, square, make_zip

SHAPES = [
    polygon_shape(square(), square(side=9)[::-1]),
    NULL_SHAPE,
    polygon_shape(square(90)),
]
DBF_TABLE = dbf([("name", "C", 4, 0)], [(b" ", b"a"), (b" ", b"b"), (b" ", b"c")])


def generate_corruptions(content: bytes, count: int):
    rng = random.Random(9)
    for _ in range(count):
        corrupted = bytearray(content)
        for _ in range(rng.randint(1, 3)):
            corrupted[rng.randrange(len(corrupted))] = rng.choice([0, 1, 127, 128, 255])
        yield bytes(
            corrupted[: rng.choice([None, None, rng.randrange(len(corrupted))])]
        )


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2]
)
def test_corrupt_archive_raises_only_unusable_delivery_error(method):
    for content in generate_corruptions(
        make_zip([("a/é.csv", b"1,2\n" * 50), ("b", b"")], method), 3000
    ):
        with suppress(UnusableDeliveryError):
            ArchiveReader(io.BytesIO(content)).verify()


@pytest.mark.parametrize("kind", ["shp", "shx", "dbf"])
def test_corrupt_layer_raises_only_unusable_delivery_error(kind):
    valid_files = layer(POLYGON, SHAPES, DBF_TABLE)
    for content in generate_corruptions(valid_files[kind], 3000):
        with suppress(UnusableDeliveryError):
            layer_reader = Layer(
                POLYGON, *map(io.BytesIO, (valid_files | {kind: content}).values())
            )
            shapes = layer_reader.read(0, ["name"])["shape"]
            geoms = decode_polygons(shapes).to_wkb()
            for shape, geom in zip(shapes.to_pylist(), geoms.to_pylist()):
                assert shape[0] == 0 or geom


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_reads_out_of_order_shapes_using_index_offsets(method):
    files = layer(POLYGON, SHAPES, DBF_TABLE)
    body = b""
    index_entries = {}
    for i in (2, 0, 1):
        body += bytes(9000)
        index_entries[i] = struct.pack(">2i", 50 + len(body) // 2, len(SHAPES[i]) // 2)
        body += struct.pack(">2i", i + 1, len(SHAPES[i]) // 2) + SHAPES[i]
    length = struct.pack(">i", 50 + len(body) // 2)
    files["shp"] = files["shp"][:24] + length + files["shp"][28:100] + body
    files["shx"] = files["shx"][:100] + b"".join(index_entries[i] for i in range(3))

    archive = ArchiveReader(io.BytesIO(make_zip(files.items(), method)))
    layer_reader = Layer(POLYGON, *map(archive.open, archive.files))
    assert layer_reader.read(0, ())["shape"].to_pylist() == SHAPES
    archive.verify()


def test_archive_members_are_decompressed_only_once(monkeypatch):
    archive = ArchiveReader(
        io.BytesIO(make_zip([("a", b"1" * 900), ("b", b"2" * 100)]))
    )
    chunks = []
    original_read = zipfile.ZipExtFile.read
    monkeypatch.setattr(
        zipfile.ZipExtFile,
        "read",
        lambda *args: chunks.append(original_read(*args)) or chunks[-1],
    )
    archive.open(archive.files[0]).read(500)
    archive.verify()
    assert sum(map(len, chunks)) == 1000
