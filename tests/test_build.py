import dataclasses
import json
import os
from pathlib import Path

import pytest

from parcelweave.cli import discover_jobs, main, make_parser
from parcelweave.operators.model import DEFAULT_MODEL, LinkModel
from parcelweave.operators.parcels import flatten_properties
from parcelweave.plans.build import build, build_from_archives
from parcelweave.schemas import ADDRESS_ATTRIBUTES, BUILDING_ATTRIBUTES
from parcelweave.sources.archives import read_download_folder
from parcelweave.sources.store import TableStore
from parcelweave.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    connect,
    run_reference_query,
    read_rows,
    replace_tables,
)


def expected_property_rows(data_dir: str, staging_dir: Path) -> list[dict]:
    archives = read_rows(data_dir, "source_archives")
    tables = {}
    for dataset, columns, encoding in (
        ("buildings", BUILDING_ATTRIBUTES, "latin-1"),
        ("addresses", ADDRESS_ATTRIBUTES, "utf-8"),
    ):
        layers = (
            members
            for _, members in brute_force.extract_usable_archives(archives, dataset)
        )
        records = (
            row
            for layer in layers
            for row in brute_force.read_layer_records(layer, columns, encoding)
        )
        tables[dataset] = [
            row | {"gid": gid, "geom": row["shape"]}
            for gid, row in enumerate(records, 1)
        ]
    tax_files = (
        members["csv"]
        for _, members in brute_force.extract_usable_archives(archives, "taxes")
    )
    taxes = [
        row for tax_file in tax_files for row in brute_force.parse_tax_file(tax_file)[0]
    ]
    return run_reference_query(
        connect(replace_tables(staging_dir, data_dir, taxes=taxes, **tables)),
        "property_table",
    )


@pytest.fixture
def downloads(tiny_dir, tmp_path) -> Path:
    """Create a download directory with the usable archives and one simulated failed download."""
    download_dir = tmp_path / "down loads"
    (download_dir / "taxes").mkdir(parents=True)
    (download_dir / "taxes/failed.zip").write_text("not found")
    archives = read_rows(tiny_dir, "source_archives")
    for archive in archives:
        if brute_force.archive_status(archive, archives) == "usable":
            (download_dir / archive["file_name"]).write_bytes(archive["zip_bytes"])
    return download_dir


def test_build_combines_all_usable_archives(spark, data_dir, tmp_path):
    assert_same_rows(
        build_from_archives(spark, data_dir), expected_property_rows(data_dir, tmp_path)
    )


def test_builds_only_missing_or_stale_tables(
    spark, tiny_dir, downloads, output_dir, monkeypatch
):
    store = TableStore(spark, output_dir)

    def run_build(**options) -> list[str]:
        archives = read_download_folder(spark, str(downloads))
        return build(
            archives, read_table(spark, tiny_dir, "address_terms"), store, **options
        )

    def get_file_mtimes(*tables: str) -> dict:
        paths = (
            path for table in tables for path in Path(output_dir, table).rglob("*")
        )
        return {path: path.stat().st_mtime_ns for path in paths}

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    assert run_build(target="taxes") == ["taxes"]
    assert store.read("taxes_unusable_archives").first().file_name == "taxes/failed.zip"
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("parcelweave.plans.build.write_back", raise_interrupt)
        run_build()
    assert not store.exists("properties")
    assert run_build() == ["properties"]
    row_count = store.read("properties").count()
    all_mtimes = get_file_mtimes("")
    assert (run_build(), get_file_mtimes("")) == ([], all_mtimes)

    linkage_mtimes = get_file_mtimes("addresses", "buildings", "matches")
    os.utime(next(downloads.glob("taxes*.zip")), (0, 0))
    assert run_build() == ["taxes", "properties"]
    assert get_file_mtimes("addresses", "buildings", "matches") == linkage_mtimes
    assert store.read("properties").count() == row_count

    stricter_model = LinkModel(
        DEFAULT_MODEL.rules,
        dataclasses.replace(DEFAULT_MODEL.classifier, intercept=2.0),
    )
    assert run_build(model=stricter_model) == ["properties"]
    assert 0 < store.read("properties").count() < row_count


def test_cli_builds_from_downloads(spark, tiny_dir, downloads, tmp_path, output_dir):
    (tmp_path / "model.json").write_text(json.dumps(DEFAULT_MODEL.to_document()))
    options = {
        "downloads": downloads,
        "model": tmp_path / "model.json",
        "output-dir": output_dir,
    }
    main(
        [
            "build_from_archives",
            tiny_dir,
            *(f"--{name}={path}" for name, path in options.items()),
        ]
    )
    main(["stored_table", output_dir, "properties", f"--result={tmp_path}/result"])
    exported_df = flatten_properties(spark.read.parquet(f"{tmp_path}/result"))
    assert_same_rows(exported_df, expected_property_rows(tiny_dir, tmp_path / "tables"))


def test_job_parameters_become_typed_options():
    assert {
        "property_table",
        "stream_label_store",
        "load_tax_file",
    } < discover_jobs().keys()
    options = make_parser().parse_args(["top_matches", "data", "--n", "5"])
    assert vars(options) == dict(
        job="top_matches", data_dir="data", n=5, threshold=0.8, result=None
    )
