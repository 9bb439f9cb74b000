"""Misplaced address detection must need few scans and give exact results on every code path."""

from collections import Counter

import pytest

from parcelweave.operators import nearest
from parcelweave.operators.misplaced import find_misplaced_addresses
from parcelweave.sources.scratch import materialize
from parcelweave.sources.tables import create_local_df
from tests.made_up import position

SCHEMA = "gid bigint, house string, street string, lng double, lat double"
NULL_COORDINATES = (None, None)

# Synthetic data: a dense row of houses, plus one house with equal longitude and latitude.
REFERENCE_RECORDS = [
    *((gid, str(gid), "ELM", *position(east=gid)) for gid in range(1, 41)),
    (1, "1", "ELM", *position(east=1)),
    (None, "1", "OAK", *position()),
    (50, None, None, *position()),
    (51, "1", "MIRROR", 40.0, 40.0),
]
ADDRESSES = [
    (1, "1", "ELM", *position(1, 100)),
    *[(2, "2", "ELM", *position(2, 500))] * 2,
    (3, "3", "ELM", *position(3, 3000)),
    (3, "3", "ELM", *position(3, 2000)),
    (4, "4", "ELM", *position(4, 4000)),
    (5, None, None, *position(0, 500)),
    (6, "6", "ELM", *NULL_COORDINATES),
    (None, "1", "OAK", *position(0, 500)),
    *[(7, "7", "ELM", *position()[::-1])] * 2,
    (8, None, None, *position(0, 3200)[::-1]),
    (9, "9", "ELM", *position(0, 3400)[::-1]),
    (10, "1", "MIRROR", 40.0, 40.001),
]
# Expected count per finding. An address with a null ID is reported at both search radii.
EXPECTED_FINDINGS = {
    (2, "displaced", 152): 1,
    (3, "displaced", 610): 1,
    (None, "displaced", 152): 2,
    (7, "swapped", None): 1,
    (8, "swapped", None): 1,
    (10, "displaced", 111): 1,
}


def collect_findings(
    spark, addresses: list[tuple], reference_records: list[tuple]
) -> Counter:
    swapped = [(*fields, lat, lng) for *fields, lng, lat in addresses]
    input_dfs = (
        create_local_df(spark, rows, SCHEMA)
        for rows in (addresses, swapped, reference_records)
    )
    findings_df = find_misplaced_addresses(*map(materialize, input_dfs))
    return Counter(findings_df.selectExpr("gid", "problem", "int(meters)").collect())


def test_few_swapped_points_need_few_scans_of_dense_reference_data(
    spark, monkeypatch, scans
):
    monkeypatch.setattr(nearest, "MAX_POINTS_PER_CELL", 15)
    monkeypatch.setattr(
        nearest, "cut_cells", lambda _: pytest.fail("cut for only a few queries")
    )
    assert collect_findings(spark, ADDRESSES, REFERENCE_RECORDS) == EXPECTED_FINDINGS
    assert len(scans) < 70


def test_findings_are_complete_with_many_duplicate_addresses_and_swapped_points(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(nearest, "MAX_POINTS_PER_CELL", 15)
    ids = range(100, 140)
    park_references = [(gid, "1", "PARK", *position(east=gid)) for gid in ids]
    displaced = [(gid, "1", "PARK", *position(gid, 500)) for gid in ids]
    swapped = [(-gid, "1", "PARK", *position(gid, 500)[::-1]) for gid in ids]
    expected = Counter((gid, "displaced", 152) for gid in ids)
    expected += Counter((-gid, "swapped", None) for gid in ids)
    assert (
        collect_findings(
            spark, ADDRESSES + displaced + swapped, REFERENCE_RECORDS + park_references
        )
        == EXPECTED_FINDINGS | expected
    )


@pytest.mark.parametrize(
    "addresses, witnesses", [(ADDRESSES, []), ([], REFERENCE_RECORDS)]
)
def test_empty_layer_produces_no_findings(spark, addresses, witnesses):
    assert not collect_findings(spark, addresses, witnesses)
