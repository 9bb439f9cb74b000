import dataclasses
from functools import partial

import pytest

from parcelweave.operators.features import ADDRESS_FIELDS
from parcelweave.operators.layers import to_link_records
from parcelweave.operators.model import DEFAULT_MODEL, LinkModel
from parcelweave.plans import linking, scoring
from parcelweave.plans.properties import property_table
from parcelweave.sources.store import TableStore
from parcelweave.sources.tables import create_local_df
from tests import brute_force
from tests.made_up import CITY_TERMS, address, building, position
from tests.support import (
    assert_same_rows,
    connect,
    run_reference_query,
    pick,
    collect_rows,
    select,
    write_tables,
)


@pytest.fixture(scope="module")
def records(duck):
    return {
        (row["dataset"], row["gid"]): row
        for row in run_reference_query(duck, "compared_records")
    }


@pytest.fixture(scope="module")
def candidates(duck, records):
    return [
        (
            ids,
            records["messy", ids["messy_id"]],
            records["canonical", ids["canonical_id"]],
        )
        for ids in pick(
            run_reference_query(duck, "candidate_pairs"), "messy_id", "canonical_id"
        )
    ]


def test_linking_saves_model_block_maps_and_matches_idempotently(
    spark, data_dir, duck, output_dir
):
    links = run_reference_query(duck, "links")
    for _ in range(2):
        assert_same_rows(
            linking.link_with_saved_model(spark, data_dir, output_dir), links
        )
    store = TableStore(spark, output_dir)
    assert LinkModel.from_document(store.load_document("model")) == DEFAULT_MODEL
    assert_same_rows(store.read("matches_csv"), links)
    for side in ("messy", "canonical"):
        block_rows = [
            row
            for row in run_reference_query(duck, "block_maps")
            if row["dataset"] == side
        ]
        assert_same_rows(
            store.read(f"{side}_block_map"), pick(block_rows, "block_key", "gid")
        )


def test_any_table_with_id_address_and_position_can_be_linked(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, addresses=[address(8, "12", "STATE"), address(9, "12", "STATE")]
    )
    schema = "gid bigint, address string, lng double, lat double"
    permits_df = create_local_df(spark, [(1, "12 State", *position(5))], schema)
    permits_df.write.parquet(f"{input_dir}/permits.parquet")
    assert linking.link_with_saved_model(spark, input_dir, messy="permits").first()[
        :2
    ] == (1, 8)
    with pytest.raises(
        ValueError, match="the messy table lacks the columns address, latlng"
    ):
        to_link_records(permits_df.drop("address", "lat"), "messy")


def test_threshold_is_exclusive_and_saved_model_is_reused(spark, tmp_path, output_dir):
    tables = {
        "buildings": [building(1, "2", "A", None)],
        "addresses": [address(3, "2", "A", None)],
    }
    input_dir = write_tables(tmp_path, address_terms=CITY_TERMS, **tables)
    borderline_model = LinkModel(
        DEFAULT_MODEL.rules,
        dataclasses.replace(DEFAULT_MODEL.classifier, intercept=1.5),
    )
    run_linking = partial(linking.link_with_saved_model, spark, input_dir, output_dir)
    assert run_linking(model=borderline_model, threshold=0.5).isEmpty()
    assert run_linking(threshold=0.49).first() == (1, 3, 0.5)


def test_invalid_model_document_is_rejected():
    document = DEFAULT_MODEL.to_document()
    invalid_overrides = (
        {"rules": ["house+color"]},
        {"rules": []},
        {"weights": {}},
        {"intercept": float("nan")},
    )
    for override in (*invalid_overrides, {"fields": ["addr"]}):
        with pytest.raises(ValueError):
            LinkModel.from_document(document | override)


def test_link_write_back_is_idempotent(spark, tiny_dir, output_dir):
    linking.write_back_links(spark, tiny_dir, output_dir)
    store = TableStore(spark, output_dir)
    first_run_df = store.read("buildings")
    links_df = first_run_df.select("gid", "address_gid", "match_confidence").dropna()
    rerun_df = linking.write_back(
        store, links_df.toDF("messy_id", "canonical_id", "confidence")
    )
    assert {"geom", "label_hous", "stateplane", "latlng"} < set(rerun_df.columns)
    assert_same_rows(rerun_df, collect_rows(first_run_df))


def test_property_table_has_one_row_per_building_and_tax_record_pair(
    spark, tmp_path, output_dir
):
    input_dir = write_tables(
        tmp_path,
        address_terms=CITY_TERMS,
        buildings=[
            building(1, "2", "A"),
            building(2, "2", "A", 9),
            building(3, "4", "B", 900),
        ],
        addresses=[address(1, "2", "A", pin="01 "), address(2, "4", "B", 900)],
        taxes=[{"pin": "01"}, {"pin": "01  "}, {"pin": None}, {"pin": " 01"}],
    )
    assert property_table(spark, input_dir, output_dir).count() == 4
    stored_df = TableStore(spark, output_dir).read("properties")
    assert len(stored_df.columns) == 19
    assert stored_df.select("footprint.srid", "latlng.srid").first() == (97634, 4326)


def expected_gap_costs(left, right) -> tuple:
    if left is None or right is None:
        return None, None
    cost = brute_force.gap_cost(left.upper(), right.upper())
    return cost, cost / len((left + right).upper())


def test_whole_address_gap_distances_match_reference(spark, tiny_dir):
    connection = connect(tiny_dir)
    addresses = {
        (row["dataset"], row["gid"]): row["address"]
        for row in run_reference_query(connection, "link_records")
    }
    expected = []
    for ids in pick(
        run_reference_query(connection, "candidate_pairs"), "messy_id", "canonical_id"
    ):
        costs = expected_gap_costs(
            addresses["messy", ids["messy_id"]],
            addresses["canonical", ids["canonical_id"]],
        )
        expected.append(ids | dict(zip(("gap_cost", "distance"), costs)))
    assert any(row["gap_cost"] is None for row in expected)
    assert_same_rows(scoring.address_gap_distance(spark, tiny_dir), expected)


def test_pair_features(spark, data_dir, candidates):
    expected = []
    for ids, messy, canonical in candidates:
        km = brute_force.haversine(messy, canonical)
        row = ids | {"km": km or 0.0, "km_missing": int(km is None)}
        for field in ADDRESS_FIELDS:
            _, distance = expected_gap_costs(messy[field], canonical[field])
            row[f"{field}_distance"], row[f"{field}_missing"] = (
                distance or 0.0,
                int(distance is None),
            )
            row[f"{field}_by_km"] = row[f"{field}_distance"] * row["km"]
        expected.append(row)
    assert_same_rows(scoring.pair_features(spark, data_dir), expected)


def test_duplicate_address_clusters(spark, data_dir, records):
    addresses = [row for (dataset, _), row in records.items() if dataset == "canonical"]
    scored = brute_force.scored_candidates(addresses, addresses)
    edges = (
        (gid, p["canonical_id"])
        for gid in scored
        for p in scored[gid]
        if p["confidence"] > 0.8
    )
    clusters = brute_force.connected_components(scored, edges)
    expected = [(gid, min(cluster), len(cluster)) for gid, cluster in clusters.items()]
    assert sorted(
        linking.duplicate_address_clusters(spark, data_dir).collect()
    ) == sorted(expected)


def test_mailing_addresses_are_geocoded_as_records_without_coordinates(
    spark, data_dir, duck, records
):
    mailing_query = """SELECT row_number() OVER (ORDER BY mailing_address) AS gid, count(*) AS tax_rows,
        mailing_address AS stnamecom FROM taxes WHERE stnamecom NOT NULL GROUP BY mailing_address"""
    parsed_records = run_reference_query(
        connect(data_dir, addresses=mailing_query), "compared_records"
    )
    scored = brute_force.scored_candidates(
        (row for row in parsed_records if row["dataset"] == "canonical"),
        (row for (dataset, _), row in records.items() if dataset == "canonical"),
    )
    expected = []
    for mailing_row in select(duck, mailing_query):
        best_match = next(
            (pair for pair in scored[mailing_row["gid"]] if pair["confidence"] > 0.8),
            {},
        )
        matched_record = (
            records.get(("canonical", best_match.get("canonical_id")), {}) | best_match
        )
        expected.append(
            {
                "mailing_address": mailing_row["stnamecom"],
                "tax_rows": mailing_row["tax_rows"],
            }
            | {
                name: matched_record.get(name)
                for name in ("canonical_id", "confidence", "lng", "lat")
            }
        )
    assert_same_rows(linking.geocode_mailing_addresses(spark, data_dir), expected)
