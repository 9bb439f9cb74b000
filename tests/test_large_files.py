"""Tests for parallel reads and writes of a single file across multiple tasks."""

import math
import random
import struct
from datetime import date

import pytest

from parcelweave.plans.loading import load_footprint_layer, load_tax_file
from parcelweave.schemas import TAX_COLUMNS, to_ddl
from parcelweave.sources import delimited, files, shapefile_export
from parcelweave.sources.shapefile import POINT, RECORDS_PER_RANGE, read_shapefiles
from parcelweave.sources.shapefile_export import write_shapefiles
from parcelweave.sources.store import TableStore
from parcelweave.sources.tables import create_local_df
from tests import brute_force
from tests.made_up import (
    NULL_SHAPE,
    X,
    Y,
    dbf,
    layer,
    point_shape,
    square,
    tax_line,
    wkb,
)
from tests.support import to_arrow_table, assert_same_rows


@pytest.mark.parametrize(
    "range_bytes, ending", [(7, ""), (64, "\n"), (1000, '\n"left open\n')]
)
def test_csv_records_are_parsed_across_byte_range_boundaries(
    spark, tmp_path, output_dir, monkeypatch, range_bytes, ending
):
    # Synthetic records with many characters that are special in the CSV dialect.
    rng = random.Random(range_bytes)
    special_tokens = ['""', ",", "\n", "\r\n", "é"]
    lines = [
        tax_line(
            pin=str(number),
            mailing_address='"' + "".join(rng.choices(special_tokens, k=20)) + '"',
            fireplaces=rng.choice(["1", "1", "x", "1,2"]),
        )
        + rng.choice(["\n", "\r\n"])
        for number in range(60)
    ]
    content = ("".join(lines) + tax_line() + ending).encode("latin-1")
    (tmp_path / "a roll%.csv").write_bytes(content)
    monkeypatch.setattr(delimited, "MAX_RANGE_BYTES", range_bytes)

    valid_rows, violations = brute_force.parse_tax_file(content)
    assert_same_rows(
        load_tax_file(spark, str(tmp_path / "a roll%.csv"), output_dir), valid_rows
    )
    rejected_df = TableStore(spark, output_dir).read("taxes_rejected_records")
    assert_same_rows(
        rejected_df.selectExpr("record_no", "inline(violations)"), violations
    )


def test_oversized_records_are_rejected(spark, tmp_path, output_dir, monkeypatch):
    monkeypatch.setattr(delimited, "MAX_RECORD_BYTES", 1000)
    oversized = tax_line(pin='"2' + " " * 3_000_000 + '"')
    lines = [
        tax_line(pin="1"),
        oversized,
        tax_line(pin="3"),
        '"left open',
        *[tax_line()] * 100_000,
    ]
    (tmp_path / "roll.csv").write_text("\n".join(lines))
    loaded_df = load_tax_file(spark, str(tmp_path / "roll.csv"), output_dir)
    assert sorted(row.pin for row in loaded_df.collect()) == ["1", "3"]
    rejected_rows = (
        TableStore(spark, output_dir).read("taxes_rejected_records").collect()
    )
    reasons = {row.record_no: row.violations[0].reason for row in rejected_rows}
    assert reasons == {2: "width", 4: "unclosed_quote"}


def test_single_file_csv_export_round_trip(spark, tmp_path, any_storage):
    texts = [None, "", " lead", 'a,"b"\\', "two\r\nlines", "\\N", "PEÑA", "007", '"']
    rows = [{"mailing_address": text, "pass": n} for n in range(3000) for text in texts]
    arrow_table = to_arrow_table(
        "taxes", [*rows, {"township": "’🏠"}, {"triennial": "too long"}]
    )
    df = spark.createDataFrame(arrow_table, to_ddl(TAX_COLUMNS)).repartition(5)
    delimited.write_csv_file(df, str(tmp_path / "out/roll.csv"))

    assert [path.name for path in (tmp_path / "out").iterdir()] == ["roll.csv"]
    expected = to_arrow_table("taxes", [*rows, {"township": "??"}]).to_pylist()
    assert_same_rows(load_tax_file(spark, str(tmp_path / "out")), expected)


SCHEMA = "gid bigint, name string, size double, year bigint, seen date, sound boolean, geom binary"
ATTRIBUTES = ["name", "size", "year", "seen", "sound"]
# The second hole is a degenerate ring with zero area.
RINGS_WITH_HOLE = [
    square(),
    square(side=9)[::-1],
    [(X + 9, Y), (X + 12, Y), (X + 9, Y)],
]


def test_shapefile_round_trip_handles_edge_case_values(spark, tmp_path):
    reversed_rings = [ring[::-1] for ring in RINGS_WITH_HOLE]
    rows = [
        (
            9,
            " PEÑA ’ ",
            -2.2250738585072014e-308,
            -(2**63),
            date(2015, 2, 28),
            True,
            wkb(reversed_rings),
        ),
        (
            3,
            "x" * 300,
            math.nan,
            0,
            None,
            False,
            wkb(RINGS_WITH_HOLE, [square(99)], order=">"),
        ),
        (5, "  ", 0.1 + 0.2, None, None, None, b"made-up bytes"),
        (7, None, math.inf, None, None, None, wkb()),
    ]
    write_shapefiles(
        create_local_df(spark, rows, SCHEMA), str(tmp_path / "out"), ATTRIBUTES, "gid"
    )
    assert sorted(load_footprint_layer(spark, str(tmp_path / "out")).collect()) == [
        (1, "x" * 254, None, 0, None, False, wkb(RINGS_WITH_HOLE, [square(99)]), 97634),
        (2, None, 0.1 + 0.2, None, None, None, None, 97634),
        (3, None, None, None, None, None, wkb(), 97634),
        (
            4,
            "PEÑA ?",
            -2.2250738585072014e-308,
            -(2**63),
            date(2015, 2, 28),
            True,
            wkb(RINGS_WITH_HOLE),
            97634,
        ),
    ]
    shp = (tmp_path / "out/footprints-000001.shp").read_bytes()
    assert 2 * struct.unpack_from(">i", shp, 24)[0] == len(shp)
    assert struct.unpack_from("<4d", shp, 36) == (X - 20, Y - 20, X + 119, Y + 20)


def test_export_starts_new_layer_at_file_size_limit(spark, tmp_path, any_storage):
    rows = [
        (n, f"no. {n}", n / 7, n, None, None, wkb([square(n)])) for n in range(1, 1501)
    ]
    df = create_local_df(spark, random.Random(3).sample(rows, len(rows)), SCHEMA)
    write_shapefiles(
        df, str(tmp_path / "out"), ATTRIBUTES, "gid", max_file_bytes=80_000
    )

    output_paths = sorted((tmp_path / "out").iterdir())
    assert len(output_paths) == 9
    assert max(path.stat().st_size for path in output_paths) <= 80_000
    parsed_records = [
        (record["year"], record["shape"])
        for start in range(0, 9, 3)
        for record in brute_force.read_layer_records(
            {
                path.suffix[1:]: path.read_bytes()
                for path in output_paths[start : start + 3]
            },
            {"year": "bigint"},
            "latin-1",
        )
    ]
    assert parsed_records == [(row[0], row[-1]) for row in rows]
    loaded_df = load_footprint_layer(spark, str(tmp_path / "out"))
    assert sorted(loaded_df.drop("geom_srid").collect()) == rows


def test_export_limits_bytes_per_task_for_compressible_data(
    spark, tmp_path, monkeypatch
):
    def spy_assemble_files(fragments_df, destination):
        sizes_df = fragments_df.selectExpr(
            "spark_partition_id() AS task", "length(content) AS size"
        )
        task_bytes.extend(
            size for _, size in sizes_df.groupBy("task").sum("size").collect()
        )
        original_assemble_files(fragments_df, destination)

    task_bytes = []
    original_assemble_files = files.assemble_files
    monkeypatch.setattr(files, "assemble_files", spy_assemble_files)
    monkeypatch.setattr(shapefile_export, "BYTES_PER_TASK", 40_000)
    rows = [
        (n, "x" * 200, 0.5, n, None, None, wkb([square(1)])) for n in range(1, 2001)
    ]
    df = create_local_df(spark, rows, SCHEMA)
    export_dir = str(tmp_path / "out")
    write_shapefiles(df, export_dir, ATTRIBUTES, "gid", max_file_bytes=1_000_000)
    assert max(task_bytes) < 100_000 < sum(task_bytes) / 8
    assert (
        sorted(load_footprint_layer(spark, export_dir).drop("geom_srid").collect())
        == rows
    )


def test_empty_dataframe_exports_files_without_records(spark, tmp_path):
    write_shapefiles(
        create_local_df(spark, [], SCHEMA), str(tmp_path / "layer"), ATTRIBUTES, "gid"
    )
    loaded_df = load_footprint_layer(spark, str(tmp_path / "layer"))
    assert (loaded_df.columns[1:6], loaded_df.count()) == (ATTRIBUTES, 0)
    delimited.write_csv_file(
        create_local_df(spark, [], "a int"), str(tmp_path / "none.csv")
    )
    assert load_tax_file(spark, str(tmp_path / "none.csv")).count() == 0


def test_row_ids_are_contiguous_across_ranges_and_skip_malformed_layers(
    spark, tmp_path
):
    record_count = 2 * RECORDS_PER_RANGE + 1
    dbf_table = dbf(
        [("N", "N", 6, 0)],
        [(b"*" if n % 5 == 1 else b" ", b"%d" % n) for n in range(record_count)],
    )
    large_layer = layer(1, [point_shape(n, 1) for n in range(record_count)], dbf_table)
    layers = {
        "a": large_layer,
        "b": large_layer | {"shp": large_layer["shp"][:-4]},
        "c": {"shp": large_layer["shp"]},
        "d e": layer(1, [NULL_SHAPE], dbf([("n", "F", 6, 2)], [(b" ", b"0.5")])),
    }
    for name, layer_files in layers.items():
        for extension, content in layer_files.items():
            (tmp_path / f"{name}.{extension.title()}").write_bytes(content)

    result = read_shapefiles(spark, str(tmp_path), POINT, 4326)
    expected = [(n, (n, 1, 4326)) for n in range(record_count) if n % 5 != 1] + [
        (0.5, None)
    ]
    assert sorted(result.records.collect()) == [
        (row_id, *row) for row_id, row in enumerate(expected, 1)
    ]
    assert sorted(row.layer[-1] for row in result.malformed.collect()) == ["b", "c"]
