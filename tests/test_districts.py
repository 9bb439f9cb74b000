from collections import Counter
from itertools import chain
from pathlib import Path

import pytest

from parcelweave.operators.parcels import flatten_properties
from parcelweave.plans.districts import add_districts
from parcelweave.schemas import ADDRESS_ATTRIBUTES, BUILDING_ATTRIBUTES
from parcelweave.sources.store import MAX_PENDING_CHANGES, TableStore
from tests import brute_force
from tests.made_up import (
    CITY_TERMS,
    NULL_SHAPE,
    address,
    archive,
    building,
    dbf,
    layer,
    layer_zip,
    tax_line,
    tax_zip,
)
from tests.support import (
    assert_same_rows,
    connect,
    run_reference_query,
    read_rows,
    replace_tables,
    count_shuffled_rows,
    write_tables,
)

# A synthetic delivery with an existing building's address and an existing parcel's tax record.
FIELDS = [("addrnocom", "C", 4, 0), ("stnamecom", "C", 9, 0), ("pin", "C", 14, 0)]
POINT = layer(
    1, [NULL_SHAPE], dbf(FIELDS, [(b" ", b"12", b"NEWCOMER", b"00100000010000")])
)
RETROACTIVE_ARCHIVES = [
    archive(901, "addresses", layer_zip(POINT)),
    archive(902, "taxes", tax_zip(tax_line(pin="00100000010000"))),
]


def with_archives_loaded(source_dir: str, target_dir: Path) -> str:
    archives = read_rows(source_dir, "source_archives")
    new_rows = {}
    for name, columns, encoding in (
        ("buildings", BUILDING_ATTRIBUTES, "latin-1"),
        ("addresses", ADDRESS_ATTRIBUTES, "utf-8"),
    ):
        layers = (
            members
            for _, members in brute_force.extract_usable_archives(archives, name)
        )
        rows = chain(
            *(
                brute_force.read_layer_records(files, columns, encoding)
                for files in layers
            )
        )
        numbered = enumerate(
            rows, max(row["gid"] for row in read_rows(source_dir, name)) + 1
        )
        new_rows[name] = [
            row | {"gid": gid, "geom": row["shape"]} for gid, row in numbered
        ]
    tax_files = (
        members["csv"]
        for _, members in brute_force.extract_usable_archives(archives, "taxes")
    )
    taxes = [
        row for tax_file in tax_files for row in brute_force.parse_tax_file(tax_file)[0]
    ]
    return write_tables(target_dir, source_dir, taxes=taxes, **new_rows)


def expected_link_results(duck) -> dict[int, tuple]:
    tax_counts = Counter(
        row["gid"]
        for row in run_reference_query(duck, "address_assessments")
        if row["assessed"]
    )
    return {
        row["gid"]: (
            row["address_gid"],
            row["match_confidence"],
            tax_counts[row["address_gid"]],
        )
        for row in run_reference_query(duck, "building_links")
    }


def test_add_districts_matches_full_rebuild_after_interruption(
    spark, tiny_dir, tmp_path, output_dir, monkeypatch
):
    unlinked = building(9000, "12", "NEWCOMER", east=None)
    extra_rows = dict(buildings=[unlinked], source_archives=RETROACTIVE_ARCHIVES)
    input_dir = write_tables(tmp_path / "before", tiny_dir, **extra_rows)
    original_save = TableStore.save_document

    def interrupt_properties_commit(store, name, document):
        if name == "properties" and document["notes"]["delivery"]:
            raise KeyboardInterrupt
        original_save(store, name, document)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(TableStore, "save_document", interrupt_properties_commit)
        add_districts(spark, input_dir, output_dir)

    rebuilt_db = connect(with_archives_loaded(input_dir, tmp_path / "after"))
    old = expected_link_results(connect(input_dir))
    new = expected_link_results(rebuilt_db)
    assert old[9000][0] is None and new[9000][2] > 1
    expected = [
        {"gid": gid, "added": gid not in old}
        | dict(zip(("address_gid", "match_confidence", "property_rows"), link_result))
        | dict(
            zip(
                ("old_address_gid", "old_property_rows"),
                old.get(gid, (None, None, 0))[::2],
            )
        )
        for gid, link_result in new.items()
    ]
    assert_same_rows(add_districts(spark, input_dir, output_dir), expected)
    actual_df = flatten_properties(TableStore(spark, output_dir).read("properties"))
    assert_same_rows(
        actual_df.select(actual_df.columns[3:]),
        run_reference_query(rebuilt_db, "property_table"),
    )

    paths_before_rerun = set(Path(output_dir).rglob("*"))
    assert_same_rows(add_districts(spark, input_dir, output_dir), expected)
    assert set(Path(output_dir).rglob("*")) == paths_before_rerun


def test_small_delivery_does_not_shuffle_stored_tables(
    spark, data_dir, tmp_path, output_dir, monkeypatch, no_broadcast
):
    def upsert_with_shuffle_count(store, name, keys, rows, notes):
        if notes["delivery"]:
            rows.collect()
            shuffled_rows[name] = count_shuffled_rows(rows)
        return original_upsert(store, name, keys, rows, notes)

    shuffled_rows = {}
    original_upsert = TableStore.upsert
    monkeypatch.setattr(TableStore, "upsert", upsert_with_shuffle_count)
    input_dir = replace_tables(
        tmp_path / "before", data_dir, source_archives=RETROACTIVE_ARCHIVES
    )
    add_districts(spark, input_dir, output_dir)
    assert shuffled_rows["matches"] + shuffled_rows["properties"] < len(
        read_rows(input_dir, "addresses")
    )

    rebuilt_db = connect(with_archives_loaded(input_dir, tmp_path / "after"))
    actual_df = flatten_properties(TableStore(spark, output_dir).read("properties"))
    assert_same_rows(
        actual_df.select(actual_df.columns[3:]),
        run_reference_query(rebuilt_db, "property_table"),
    )


def write_edge_case_tables(target_dir: Path) -> str:
    """Write test tables for ``RETROACTIVE_ARCHIVES`` with nulls, duplicates and an ID collision."""
    buildings = [
        building(1, "12", "NEWCOMER", east=None),
        *[building(2, "5", "ELM", east=2000)] * 2,
        building(3, "12", "NEWCOMER", east=None),
        building(3, "7", "OAK", east=4000),
        building(4, "7", "OAK", east=4000),
        building(5, east=None),
        building(None, "12", "NEWCOMER", east=None),
    ]
    addresses = [
        address(1, "5", "ELM", east=2000, pin="00100000010000"),
        *[address(2, "7", "OAK", east=4000, pin="2")] * 2,
        address(3, east=None),
    ]
    taxes = [{"pin": pin} for pin in ("00100000010000", "2", None)]
    other_tables = dict(
        taxes=taxes, address_terms=CITY_TERMS, source_archives=RETROACTIVE_ARCHIVES
    )
    return write_tables(
        target_dir, buildings=buildings, addresses=addresses, **other_tables
    )


# Row counts keyed by (gid, added, old address, new address, old property rows, new property rows).
EDGE_CASE_CHANGES = {
    (1, False, None, 4, 0, 2): 1,
    (2, False, 1, 1, 2, 4): 2,
    (3, False, 2, 2, 4, 4): 2,
    (4, False, 2, 2, 2, 2): 1,
    (5, False, None, None, 0, 0): 1,
    (None, False, None, None, 0, 0): 1,
}


@pytest.mark.parametrize("rewritten_after", [1, MAX_PENDING_CHANGES])
def test_reports_null_and_duplicate_ids_with_or_without_compaction(
    spark, tmp_path, monkeypatch, rewritten_after
):
    monkeypatch.setattr(
        "parcelweave.sources.store.MAX_PENDING_CHANGES", rewritten_after
    )
    changes_df = add_districts(spark, write_edge_case_tables(tmp_path))
    assert Counter(changes_df.drop("match_confidence").collect()) == EDGE_CASE_CHANGES


def test_delivery_limits_scans_of_stored_tables(
    spark, tmp_path, output_dir, monkeypatch, scans
):
    def reset_scans_on_delivery(store, name, document):
        if name == "district_archives":
            scans.clear()
        original_save(store, name, document)

    original_save = TableStore.save_document
    monkeypatch.setattr(TableStore, "save_document", reset_scans_on_delivery)
    changes_df = add_districts(spark, write_edge_case_tables(tmp_path), output_dir)
    assert Counter(changes_df.drop("match_confidence").collect()) == EDGE_CASE_CHANGES

    # The limits include scans for the delivery's own rows, which skip the earlier files.
    scan_limits = dict(
        buildings=4, addresses=4, taxes=3, messy_records=3, matches=2, properties=1
    )
    for name, max_scans in scan_limits.items():
        base_dir = TableStore(spark, output_dir).folders(name)[0]
        assert 0 < sum(base_dir in scan for scan in scans) <= max_scans, name
