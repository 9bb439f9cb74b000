import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_contains, col, when

from parcelweave.functions import points, text
from parcelweave.functions.alignment import GapCosts, gap_costs
from parcelweave.functions.projection import (
    ILLINOIS_EAST,
    with_lng_lat,
    with_plane_point,
)
from parcelweave.functions.wkb import Outlines
from parcelweave.sources.tables import create_local_df
from tests import brute_force
from tests.made_up import polygon_wkb, square, wkb


def evaluate(spark, column, schema, *rows):
    return [
        row[0] for row in create_local_df(spark, rows, schema).select(column).collect()
    ]


def align(pairs, costs=GapCosts()):
    left, right = (
        pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
    )
    return gap_costs(left, right, costs).to_pylist()


def test_gap_cost_discounts_abbreviations():
    pairs = [
        ("STATE", "STATE"),
        ("STATE", "STAKE"),
        ("AVE", "AVENUE"),
        ("BLVD", "BOULEVARD"),
    ]
    assert align(pairs) == [0, 2, 4, 8]
    assert align(pairs, GapCosts(1, 1, 1)) == [0, 1, 3, 5]


TEXTS = st.none() | st.text("AB Ñ🏠\0", max_size=12)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(TEXTS, TEXTS)),
    st.sampled_from([(2, 2, 1), (1, 1, 1), (11, 17, 7)]),
)
def test_gap_cost_matches_reference_implementation(pairs, costs):
    expected = [
        None if None in pair else brute_force.gap_cost(*pair, *costs) for pair in pairs
    ]
    assert align(pairs, GapCosts(*costs)) == expected
    assert align([pair[::-1] for pair in pairs], GapCosts(*costs)) == expected


def test_gap_cost_does_not_truncate_long_strings():
    rng = random.Random(1)
    sizes = [(3, 700), (700, 650), (60, 66), (63, 64), (120, 5), (5, 120)]
    pairs = [
        tuple("".join(rng.choices("ABCDEFGH", k=n)) for n in size) for size in sizes
    ]
    pairs += [("A" * 500 + "B", "A" * 500 + "C"), ("A" * 63, "B" * 63)]
    assert align(pairs) == [brute_force.gap_cost(*pair) for pair in pairs]


KNOWN_POINTS = {
    (984250.0, 0.0): (-88.33333333, 36.66666667),
    (1176352.0, 1900927.0): (-87.62787670, 41.88350019),
    (1110000.0, 1820000.0): (-87.87312192, 41.66265635),
    (1200000.0, 1950000.0): (-87.53937237, 42.01758870),
}


def test_projection_matches_known_points_and_round_trips(spark):
    corners = [(0.0, 0.0), (2e6, 2e6), (0.0, 2e6)]
    plane_df = create_local_df(
        spark, [*KNOWN_POINTS, *corners], "east double, north double"
    )
    lng_lat_df = with_lng_lat(plane_df, col("east"), col("north"), ILLINOIS_EAST)
    rows = np.array(
        with_plane_point(lng_lat_df, col("lng"), col("lat"), ILLINOIS_EAST).collect()
    )
    assert rows[:4, 2:4] == pytest.approx(
        np.array(list(KNOWN_POINTS.values())), abs=1e-8
    )
    assert rows[:, 4:] == pytest.approx(rows[:, :2], abs=1e-5)
    assert ILLINOIS_EAST.vertices_to_lng_lat(rows[:, :2]) == pytest.approx(
        rows[:, 2:4], abs=1e-12
    )


def test_filter_on_lng_lat_does_not_duplicate_projection_expressions(spark):
    lng_lat_df = with_lng_lat(spark.range(9), col("id"), col("id"), ILLINOIS_EAST)
    dfs = (lng_lat_df, lng_lat_df.where("lng < 0 AND lat > 0"))
    unfiltered_plan, filtered_plan = (
        str(df._jdf.queryExecution().optimizedPlan()) for df in dfs
    )
    assert unfiltered_plan.count("COSH") == filtered_plan.count("COSH") > 0


def test_haversine_distances(spark):
    distance = points.haversine_km(*map(col, "abcd"))
    rows = [
        (0, 0, 1, 0),
        (-87.63, 41.88, -87.62, 41.88),
        (-87.63, 41.88, 0, 0),
        (0, 8, 180, -8),
    ]
    actual = evaluate(
        spark,
        distance,
        "a double, b double, c double, d double",
        *rows,
        (0, None, 1, 1)
    )
    assert actual == pytest.approx(
        [111.194927, 0.827896, 9811.357028, 6371 * math.pi, None], abs=1e-6
    )


def test_search_cells_cover_all_points_within_radius(spark):
    rng, rows = random.Random(2), []
    while len(rows) < 4000:
        lat = rng.choice([0.0, 41.9, 80.0, 89.99, 89.999, -89.9995]) + rng.uniform(
            -5e-4, 5e-4
        )
        lng = rng.choice([179.9995, -179.9995, 0.0, rng.uniform(-180, 180)])
        lng_span = min(180, 1e-3 / math.cos(math.radians(lat)))
        neighbor = math.remainder(
            lng + rng.uniform(-lng_span, lng_span), 360
        ), lat + rng.uniform(-1e-3, 1e-3)
        rows += [(lng, lat, *neighbor)] if abs(neighbor[1]) <= 90 else []
    a, b, c, d = map(col, "abcd")
    cell_km = 0.1 * points.MIN_CELL_RADII
    is_covered = array_contains(
        points.cells_within(a, b, 0.1, cell_km), points.containing_cell(c, d, cell_km)
    )
    covered_if_in_radius = when(points.haversine_km(a, b, c, d) <= 0.1, is_covered)
    actual = evaluate(
        spark, covered_if_in_radius, "a double, b double, c double, d double", *rows
    )
    assert actual.count(True) > 1500
    assert False not in actual


def test_parses_points_from_wkt(spark):
    wkt_strings = [
        "POINT(-87.6 41.9)",
        " point ( 1.0E-5  -.5 ) ",
        "POINT(1)",
        "POINT(1 2 3)",
        "POINT EMPTY",
        None,
    ]
    actual = evaluate(
        spark, points.point_from_text(col("a"), 4326), "a string", *zip(wkt_strings)
    )
    assert actual == [(-87.6, 41.9, 4326), (1e-5, -0.5, 4326), None, None, None, None]


def test_points_round_trip_through_wkt(spark):
    finite = [(0.1 + 0.2, -1e-300), (5e-324, 1.7976931348623157e308)]
    round_trip = points.point_from_text(points.point_to_text(col("x"), col("y")), 1)
    actual = evaluate(
        spark,
        round_trip,
        "x double, y double",
        *finite,
        (math.nan, 1),
        (1, math.inf),
        (None, 1)
    )
    assert actual == [*((*point, 1) for point in finite), None, None, None]


def test_centroid_ignores_null_positions(spark):
    df = create_local_df(
        spark, [(0, 0), (2, 4), (None, None)], "lng double, lat double"
    )
    assert df.agg(*points.mean_position()).first() == (1, 2)


def test_soundex_uses_only_ascii_letters(spark):
    names = [
        "ASHCRAFT",
        "TYMCZAK",
        "PFISTER",
        "HONEYMAN",
        "ÑAS 'WEN",
        "30TH",
        "123",
        None,
    ]
    codes = ["A261", "T522", "P236", "H555", "A250", "T000", None, None]
    assert evaluate(spark, text.soundex(col("a")), "a string", *zip(names)) == codes


def round_trip_wkb(geoms: list[bytes | None]) -> list[bytes | None]:
    return Outlines.from_wkb(pa.array(geoms, pa.binary())).to_wkb().to_pylist()


def test_parses_wkb_in_either_byte_order():
    with_hole = [square(), square(side=10)[::-1]]
    geoms = [
        wkb(with_hole),
        wkb(with_hole, order=">"),
        polygon_wkb(with_hole),
        polygon_wkb(with_hole, ">"),
    ]
    degenerate = [None, wkb(), wkb([], [[]], with_hole)]
    assert round_trip_wkb(degenerate + geoms) == degenerate + [wkb(with_hole)] * 4
    assert round_trip_wkb([]) == []


def test_corrupt_wkb_decodes_to_null():
    # Synthetic geometries, deliberately corrupted for this test.
    valid = wkb([square()], [square(90)])
    corrupted = [
        *(valid[:size] for size in range(len(valid))),
        valid + b"\0",
        b"\7" + valid[1:],
    ]
    corrupted.append(valid[:5] + b"\xff" * 4 + valid[9:])
    assert round_trip_wkb([*corrupted, valid]) == [None] * len(corrupted) + [valid]
