"""Incremental and streaming results are independent of batching, arrival order and restarts."""

import random
from dataclasses import replace
from pathlib import Path

import pytest

from parcelweave.operators.model import DEFAULT_MODEL
from parcelweave.plans import loading, updates
from parcelweave.plans.linking import ModelMismatchError, resolve_model
from parcelweave.plans.sql import load_statement
from parcelweave.sources import tables
from parcelweave.sources.store import TableStore
from parcelweave.streaming import buildings, labels, taxes
from tests import brute_force
from tests.made_up import archive, tax_line, tax_zip
from tests.support import (
    add_file,
    assert_same_rows,
    connect,
    run_reference_query,
    pick,
    read_rows,
    replace_tables,
    collect_rows,
    select,
)


def shuffled_thirds(rows: list[dict]) -> list[list[dict]]:
    rows = random.Random(7).sample(rows, len(rows))
    return [rows[start::3] for start in range(3)]


@pytest.fixture(scope="module")
def edited(data_dir):
    """Return a reference database connection with all building edits applied."""
    return connect(data_dir, buildings=load_statement("merge_building_edits"))


def test_merge_handles_shuffled_and_replayed_batches(
    spark, data_dir, duck, tmp_path, output_dir
):
    batches = shuffled_thirds(read_rows(data_dir, "building_edits"))
    for batch_index, batch in enumerate([*batches, batches[0]]):
        input_dir = replace_tables(
            tmp_path / str(batch_index), data_dir, building_edits=batch
        )
        merged_df = updates.merge_building_edits(spark, input_dir, output_dir)
    assert_same_rows(merged_df, run_reference_query(duck, "merge_building_edits"))


def test_incremental_relink_matches_full_relink(
    spark, data_dir, duck, edited, tmp_path, output_dir
):
    old_links, new_links = (
        {row["messy_id"]: row for row in run_reference_query(conn, "links")}
        for conn in (duck, edited)
    )
    expected = []
    for gid in old_links.keys() | new_links.keys():
        old_id, new_id = (
            links.get(gid, {}).get("canonical_id") for links in (old_links, new_links)
        )
        change = "added" if old_id is None else "removed" if new_id is None else "moved"
        row = dict(
            gid=gid, link_change=change, old_address_gid=old_id, new_address_gid=new_id
        )
        expected += [
            row | {"new_confidence": new_links.get(gid, {}).get("confidence")}
        ] * (old_id != new_id)
    assert_same_rows(
        updates.relink_edited_buildings(spark, data_dir, output_dir), expected
    )

    replayed_edits = shuffled_thirds(read_rows(data_dir, "building_edits"))[0]
    replay_dir = replace_tables(tmp_path, data_dir, building_edits=replayed_edits)
    assert updates.relink_edited_buildings(spark, replay_dir, output_dir).isEmpty()
    assert_same_rows(
        TableStore(spark, output_dir).read("matches"), list(new_links.values())
    )


@pytest.fixture
def feed(spark, data_dir, tmp_path, output_dir, monkeypatch):
    """Return a helper that streams three files over three runs, failing the first two runs.

    One failure is injected just before a batch is committed to the store, and one just after.
    """
    monkeypatch.setattr(tables, "FILES_PER_BATCH", 1)
    original_save = TableStore.save_document

    def make_failing_save(fail_after_save: bool):
        def save_document(store, name, document):
            is_batch_commit = "batch_id" in document.get("notes", {})
            if fail_after_save or not is_batch_commit:
                original_save(store, name, document)
            if is_batch_commit:
                raise RuntimeError("stopped for the test")

        return save_document

    def run_with_restarts(job, table: str, batches=None):
        batches = batches or shuffled_thirds(read_rows(data_dir, table))
        input_dir = replace_tables(tmp_path, data_dir, **{table: batches[0]})
        for fail_after_save, batch in zip((False, True), batches[1:]):
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped for the test"
            ):
                patch.setattr(
                    TableStore, "save_document", make_failing_save(fail_after_save)
                )
                job(spark, input_dir, output_dir)
            add_file(input_dir, table, batch)
        result_df = job(spark, input_dir, output_dir)
        assert len(list(Path(output_dir).glob("*/_progress/commits/[0-9]"))) == 3
        return result_df

    return run_with_restarts


def test_building_stream_matches_batch_links(
    spark, feed, duck, output_dir, no_broadcast
):
    assert_same_rows(
        feed(buildings.stream_link_buildings, "buildings"),
        run_reference_query(duck, "building_links"),
    )
    assert TableStore(spark, output_dir).version("address_blocks") == 1


def test_tax_stream_matches_batch_property_table(feed, duck, no_broadcast):
    assert_same_rows(
        feed(taxes.stream_property_rows, "taxes"),
        run_reference_query(duck, "property_table"),
    )


def test_label_stream_matches_batch_label_history(feed, duck):
    assert_same_rows(
        feed(labels.stream_label_store, "pair_labels"),
        run_reference_query(duck, "label_history"),
    )


def test_edit_stream_matches_full_relink(feed, duck, edited):
    edit_ids = {
        row["gid"]: row["edit_id"]
        for row in run_reference_query(duck, "merge_building_edits")
    }
    linked_rows = pick(
        run_reference_query(edited, "write_back_links"),
        "gid",
        "address",
        "address_gid",
        "match_confidence",
    )
    expected = [row | {"edit_id": edit_ids[row["gid"]]} for row in linked_rows]
    assert_same_rows(feed(buildings.stream_building_edits, "building_edits"), expected)


def test_daily_link_rate_counts_late_edits_exactly_once(feed, data_dir):
    distinct_edits_sql = (
        "SELECT DISTINCT * REPLACE (edit_id AS gid) FROM building_edits"
    )
    expected = select(
        connect(data_dir, buildings=distinct_edits_sql),
        f"""SELECT edited_at::DATE AS edit_day, count(*) AS edits,
            count(*) FILTER (edit_kind = 'upsert') AS upserts,
            count(messy_id) FILTER (edit_kind = 'upsert') AS linked_upserts,
            count(*) FILTER (published_at > edited_at + INTERVAL 24 HOURS) AS late_edits
        FROM ({distinct_edits_sql}) LEFT JOIN ({load_statement("links")}) ON messy_id = gid GROUP BY ALL""",
    )
    assert_same_rows(feed(buildings.stream_daily_link_rate, "building_edits"), expected)


def test_tax_stream_keeps_latest_usable_file_version(
    spark, feed, data_dir, tmp_path, output_dir
):
    def make_tax_archive(
        archive_id: int, name: str, day: int, is_valid: bool = True
    ) -> dict:
        # Each synthetic archive has one valid record and one malformed record.
        content = tax_zip(tax_line(pin=str(archive_id)) + "\nbad")
        return archive(
            archive_id, "taxes", content if is_valid else content[:-9], name, day
        )

    batches = shuffled_thirds(read_rows(data_dir, "source_archives"))
    batches[0] += [
        make_tax_archive(901, "renewed", 1),
        make_tax_archive(902, "overtaken", 5),
        make_tax_archive(903, "broken", 1),
    ]
    batches[1] += [
        make_tax_archive(904, "renewed", 2),
        make_tax_archive(905, "broken", 3, is_valid=False),
    ]
    batches[2] += [
        make_tax_archive(906, "overtaken", 4),
        make_tax_archive(907, "broken", 2),
    ]
    expected = [
        {"archive_id": archive_id, **row}
        for archive_id, members in brute_force.extract_usable_archives(
            sum(batches, []), "taxes"
        )
        for row in brute_force.parse_tax_file(members["csv"])[0]
    ]
    assert_same_rows(
        feed(taxes.stream_tax_deliveries, "source_archives", batches), expected
    )

    def read_synthetic_archive_ids(table: str) -> list[int]:
        rows = (
            TableStore(spark, output_dir)
            .read(table)
            .where("archive_id > 900")
            .collect()
        )
        return sorted(row.archive_id for row in rows)

    assert read_synthetic_archive_ids("taxes_rejected_records") == [902, 904]
    batch_store = TableStore(spark)
    loading.load_taxes(spark, str(tmp_path), batch_store.root)
    assert_same_rows(
        TableStore(spark, output_dir).read("taxes_unusable_archives"),
        collect_rows(batch_store.read("taxes_unusable_archives")),
    )


@pytest.mark.parametrize(
    "job",
    [
        updates.relink_edited_buildings,
        buildings.stream_link_buildings,
        buildings.stream_building_edits,
        buildings.stream_daily_link_rate,
        taxes.stream_property_rows,
    ],
)
def test_raises_when_stored_links_use_a_different_model(
    spark, tiny_dir, output_dir, job
):
    other_model = replace(
        DEFAULT_MODEL, classifier=replace(DEFAULT_MODEL.classifier, intercept=2.0)
    )
    job(spark, tiny_dir, output_dir)
    with pytest.raises(ModelMismatchError):
        job(spark, tiny_dir, output_dir, other_model)
    assert resolve_model(TableStore(spark, output_dir)) == DEFAULT_MODEL
    resolve_model(TableStore(spark, output_dir), other_model)
    with pytest.raises(ModelMismatchError):
        job(spark, tiny_dir, output_dir)
