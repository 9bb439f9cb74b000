import json
import math
import random
from dataclasses import replace
from itertools import combinations, product

import numpy as np
import pytest

from parcelweave.functions.projection import (
    ILLINOIS_EAST,
    coordinate_system,
    register_crs,
)
from parcelweave.plans import geometry, preparing
from parcelweave.sources.store import TableStore
from tests import brute_force
from tests.made_up import X, Y, building, parse_multipolygon, square, wkb
from tests.support import (
    assert_same_rows,
    run_reference_query,
    read_rows,
    collect_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def buildings(data_dir):
    return {row["gid"]: row for row in read_rows(data_dir, "buildings")}


@pytest.fixture(scope="module")
def converted(buildings):
    """Return each decodable footprint reprojected to longitude/latitude, keyed by gid."""

    def reproject_ring(ring):
        return ILLINOIS_EAST.vertices_to_lng_lat(np.array(ring)).tolist()

    footprints = {
        gid: parse_multipolygon(row["geom"]) for gid, row in buildings.items()
    }
    return {
        gid: [[reproject_ring(ring) for ring in polygon] for polygon in footprint]
        for gid, footprint in footprints.items()
        if footprint is not None
    }


def has_complete_coordinates(footprint) -> bool:
    rings = [ring for polygon in footprint or () for ring in polygon]
    return footprint is not None and not any(np.isnan(ring).any() for ring in rings)


@pytest.fixture(scope="module")
def inside(duck, converted):
    """Compute point-in-polygon pairs independently, using winding angles in longitude/latitude."""
    records = run_reference_query(duck, "link_records")
    points = [
        row
        for row in records
        if row["dataset"] == "canonical" and row["lng"] is not None
    ]
    positions = np.array([(row["lng"], row["lat"]) for row in points])
    pairs = set()
    for gid, footprint in converted.items():
        for rings in footprint:
            in_bbox = (positions >= np.min(rings[0], axis=0)) & (
                positions <= np.max(rings[0], axis=0)
            )
            for index in np.flatnonzero(in_bbox.all(axis=1)):
                in_exterior, *in_holes = (
                    brute_force.point_in_ring(ring, *positions[index]) for ring in rings
                )
                if in_exterior and not any(in_holes):
                    pairs.add((gid, points[index]["gid"]))
    return pairs


def test_reprojection_preserves_all_vertices_in_order(
    spark, data_dir, buildings, converted, output_dir
):
    expected = [
        dict(gid=gid, polygon_no=polygon_no, ring_no=ring_no, vertex_no=vertex_no)
        | {
            axis: None if math.isnan(value) else value
            for axis, value in zip(("lng", "lat"), vertex)
        }
        for gid, footprint in converted.items()
        for polygon_no, polygon in enumerate(footprint, 1)
        for ring_no, ring in enumerate(polygon, 1)
        for vertex_no, vertex in enumerate(ring, 1)
    ]
    assert_same_rows(
        geometry.reproject_footprints(spark, data_dir, output_dir), expected
    )
    expected_layer = [
        {
            "gid": gid,
            "geom": (
                wkb(*converted[gid])
                if has_complete_coordinates(converted.get(gid))
                else None
            ),
            "geom_srid": 4326,
        }
        for gid in buildings
    ]
    assert_same_rows(
        TableStore(spark, output_dir).read("footprints_lng_lat"), expected_layer
    )


def test_footprint_measures_match_exact_arithmetic(spark, data_dir, buildings):
    columns = (
        "polygons",
        "holes",
        "area_sqft",
        "perimeter_ft",
        "centroid_x",
        "centroid_y",
    )

    def compute_measures(footprint):
        if footprint is None:
            return [None] * len(columns)
        rings = [
            (ring_idx, ring)
            for polygon in footprint
            for ring_idx, ring in enumerate(polygon)
        ]
        area = moment_x = moment_y = 0
        for ring_idx, ring in rings:
            signed_area, ring_moment_x, ring_moment_y = brute_force.ring_moments(ring)
            sign = 1 if (signed_area > 0) == (ring_idx == 0) else -1
            area += sign * signed_area
            moment_x += sign * ring_moment_x
            moment_y += sign * ring_moment_y
        perimeter = math.fsum(
            math.dist(*edge)
            for _, ring in rings
            for edge in brute_force.ring_edges(ring)
        )
        centroid = (
            (float(moment_x / area), float(moment_y / area)) if area else (None, None)
        )
        return (
            len(footprint),
            len(rings) - len(footprint),
            float(area),
            perimeter,
            *centroid,
        )

    expected = [
        {"gid": gid}
        | dict(zip(columns, compute_measures(parse_multipolygon(row["geom"]))))
        for gid, row in buildings.items()
    ]
    assert_same_rows(geometry.footprint_measures(spark, data_dir), expected)


def test_addresses_in_footprints(spark, data_dir, duck, inside):
    links = {
        (row["messy_id"], row["canonical_id"])
        for row in run_reference_query(duck, "links")
    }
    actual = geometry.addresses_in_footprints(spark, data_dir).collect()
    assert sorted(actual) == sorted((*pair, pair in links) for pair in inside)


def test_sites_are_connected_components_of_footprints_and_parcels(
    spark, data_dir, buildings, inside
):
    pins = {
        row["gid"]: (row["pin"] or "").rstrip(" ")
        for row in read_rows(data_dir, "addresses")
    }
    sites = brute_force.connected_components(
        buildings,
        ((gid, pins[address_gid]) for gid, address_gid in inside if pins[address_gid]),
    )
    expected = []
    for gid in buildings:
        members = [node for node in sites[gid] if isinstance(node, int)]
        expected.append(
            (gid, min(members), len(members), len(sites[gid]) - len(members))
        )
    assert sorted(geometry.property_sites(spark, data_dir).collect()) == sorted(
        expected
    )


def test_geojson_export(spark, data_dir, duck, buildings, converted, output_dir):
    addresses = {
        row["gid"]: row for row in run_reference_query(duck, "prepare_addresses")
    }
    linked = {
        row["messy_id"]: addresses[row["canonical_id"]]
        for row in run_reference_query(duck, "links")
    }
    exported = collect_rows(geometry.export_linked_geojson(spark, data_dir, output_dir))
    assert sorted(row["gid"] for row in exported) == sorted(linked)
    lines = TableStore(spark, output_dir).read("geojson").collect()
    assert sorted(line for (line,) in lines) == sorted(
        row["feature"] for row in exported
    )

    for row in exported:
        gid, feature = row["gid"], json.loads(row.pop("feature"))
        pin = linked[gid]["pin"]
        assert row == {
            "gid": gid,
            "address": linked[gid]["address"],
            "pin": pin and pin.rstrip(" "),
        }
        attributes = {name: buildings[gid][name] for name in ("year_built", "stories")}
        assert (feature["type"], feature["properties"]) == ("Feature", row | attributes)
        if not has_complete_coordinates(converted.get(gid)):
            assert feature["geometry"] is None
            continue
        assert feature["geometry"]["type"] == "MultiPolygon"
        for polygon, source in zip(
            feature["geometry"]["coordinates"], converted[gid], strict=True
        ):
            for ring_idx, (ring, source_ring) in enumerate(
                zip(polygon, source, strict=True)
            ):
                assert ring in (source_ring, source_ring[::-1])
                assert brute_force.ring_moments(ring)[0] * (-1 if ring_idx else 1) >= 0


def test_converted_layers_round_trip_to_source_coordinates(
    spark, data_dir, duck, converted, output_dir
):
    records = {
        (row["dataset"], row["gid"]): row
        for row in run_reference_query(duck, "link_records")
    }
    actual = collect_rows(geometry.convert_layers(spark, data_dir, output_dir))
    for crs in map(coordinate_system, (26916, 2966)):
        rows = {
            (row["dataset"], row["gid"]): row
            for row in actual
            if row["srid"] == crs.srid
        }
        assert rows.keys() == records.keys()
        positions = np.array(
            [(row["lng"], row["lat"]) for row in records.values()], float
        )
        positions[abs(positions[:, 0] - crs.origin_lng) > 30] = np.nan
        points = np.array([(rows[key]["x"], rows[key]["y"]) for key in records], float)
        np.testing.assert_allclose(crs.vertices_to_lng_lat(points), positions, 0, 1e-8)
        for row in (
            TableStore(spark, output_dir).read(f"buildings_{crs.srid}").collect()
        ):
            assert (row.geom is not None) == has_complete_coordinates(
                converted.get(row.gid)
            )
            vertices = [
                v
                for rings in parse_multipolygon(row.geom) or ()
                for ring in rings
                for v in ring
            ]
            bbox = (
                [*np.min(vertices, 0), *np.max(vertices, 0)] if vertices else [None] * 4
            )
            assert list(rows["messy", row.gid].values())[-4:] == bbox
    # Reference value from UTM tables: the zone 16 central meridian at 42 degrees north.
    meridian_point = coordinate_system(26916).vertices_to_plane(
        np.array([[-87.0, 42.0]])
    )
    assert meridian_point[0] == pytest.approx([500_000, 4_649_776.22], abs=0.01)


def test_buildings_support_user_registered_crs(spark, tiny_dir):
    with pytest.raises(ValueError, match="not registered"):
        geometry.convert_layers(spark, tiny_dir, srids=(900_001,))
    register_crs(
        replace(ILLINOIS_EAST, srid=900_001, origin_lng=ILLINOIS_EAST.origin_lng + 1)
    )
    with pytest.raises(ValueError, match="another definition"):
        register_crs(replace(ILLINOIS_EAST, srid=900_001))
    baseline_df, shifted_df = (
        preparing.prepare_buildings(spark, tiny_dir, buildings_srid=srid)
        .groupBy()
        .avg("lng")
        for srid in (97634, 900_001)
    )
    assert shifted_df.first()[0] == pytest.approx(baseline_df.first()[0] + 1)


def test_misplaced_points_match_brute_force(spark, data_dir, duck, buildings):
    def distance_to_edge_ft(point, start, end) -> float:
        segment = np.subtract(end, start)
        offset = np.subtract(point, start)
        return math.hypot(
            *offset
            - segment * np.clip(offset @ segment / (segment @ segment or 1), 0, 1)
        )

    expected = []
    reference_points = []
    records = run_reference_query(duck, "compared_records")
    for record in (
        row for row in records if row["dataset"] == "messy" and row["lng"] is not None
    ):
        row = buildings[record["gid"]]
        point, footprint = (row["x_coord"], row["y_coord"]), parse_multipolygon(
            row["geom"]
        ) or ()
        in_rings = (
            [brute_force.point_in_ring(ring, *point) for ring in rings]
            for rings in footprint
        )
        edges = [
            edge
            for rings in footprint
            for ring in rings
            for edge in brute_force.ring_edges(ring)
        ]
        if any(
            in_exterior and not any(in_holes) for in_exterior, *in_holes in in_rings
        ):
            reference_points.append(record)
        elif edges:
            distance_ft = min(distance_to_edge_ft(point, *edge) for edge in edges)
            expected.append(
                ("messy", row["gid"], "outside_footprint", distance_ft * 1200 / 3937)
            )
    lngs, lats = np.radians([(row["lng"], row["lat"]) for row in reference_points]).T
    address_keys = np.array(
        [f"{row['house']} {row['street']}" for row in reference_points]
    )

    def nearest_distance_m(
        lng: float | None, lat: float | None, mask=slice(None)
    ) -> float:
        if None in (lng, lat) or not (abs(lng) <= 180 and abs(lat) <= 90):
            return math.inf
        lng, lat = map(math.radians, (lng, lat))
        haversine = np.sin((lats - lat) / 2) ** 2
        haversine += math.cos(lat) * np.cos(lats) * np.sin((lngs - lng) / 2) ** 2
        return float(
            2 * 6_371_000 * np.arcsin(np.sqrt(haversine[mask])).min(initial=math.inf)
        )

    raw_addresses = {row["gid"]: row for row in read_rows(data_dir, "addresses")}
    for row in (row for row in records if row["dataset"] == "canonical"):
        position = (
            raw_addresses[row["gid"]]["longitude"],
            raw_addresses[row["gid"]]["latitude"],
        )
        match_distance_m = nearest_distance_m(
            *position, address_keys == f"{row['house']} {row['street']}"
        )
        if nearest_distance_m(*position[::-1]) <= 1000 < nearest_distance_m(*position):
            expected.append(("canonical", row["gid"], "swapped", None))
        elif row["house"] and row["street"] and 50 < match_distance_m <= 1000:
            expected.append(("canonical", row["gid"], "displaced", match_distance_m))

    def drop_borderline_findings(rows) -> list[dict]:
        unambiguous = (row for row in rows if row[3] is None or row[3] > 0.01)
        return [
            {"finding": row[:3], "km": row[3] and row[3] / 1000} for row in unambiguous
        ]

    assert len({row[2] for row in expected}) == 3
    actual = geometry.misplaced_points(spark, data_dir).collect()
    assert_same_rows(
        drop_borderline_findings(actual), drop_borderline_findings(expected)
    )


def test_overlap_areas_match_shared_grid_cell_counts(spark, tmp_path):
    rng = random.Random(4)
    cells = {}
    rows = [building(-1, geom=None), building(-2, geom=wkb())]

    def rasterize_square(east: int, north: int, side: int) -> set:
        return set(
            product(
                *(range(mid - side // 2, mid + side // 2, 10) for mid in (east, north))
            )
        )

    def shear_ring(ring):
        """Apply an area-preserving shear and randomize the start vertex and winding order."""
        ring = [(x + (y - Y) / 2, y + (x - X + (y - Y) / 2) / 4) for x, y in ring]
        start = rng.randrange(4)
        return (ring[start:-1] + ring[: start + 1])[:: rng.choice([1, -1])]

    for gid in range(70):
        center = 20 * rng.randrange(25), 20 * rng.randrange(3)
        side, hole_side = rng.choice([(20, 0), (40, 0), (100, 60), (600, 200)])
        cells[gid] = rasterize_square(*center, side) - rasterize_square(
            *center, hole_side
        )
        rows.append(
            building(
                gid,
                geom=wkb(
                    [shear_ring(square(*center, n)) for n in (side, hole_side) if n]
                ),
            )
        )
    corners = [
        (X + 5000 + 30 * dx, Y + 30 * dy)
        for dx, dy in ((1, 0), (0, 1), (-1, 0), (0, -1))
    ]
    rows.append(building(100, geom=wkb([corners])))
    rows.append(building(101, geom=wkb([square(5000)], [square(6000)])))
    expected = [(100, 101, 1400.0, 1400 / 3600)] + [
        (a, b, 100.0 * len(shared_cells), len(shared_cells) / len(cells[a] | cells[b]))
        for a, b in combinations(cells, 2)
        if (shared_cells := cells[a] & cells[b])
    ]
    actual_df = geometry.overlapping_footprints(
        spark, write_tables(tmp_path, buildings=rows)
    )
    assert_same_rows(
        actual_df, [dict(zip(actual_df.columns, (*row, False))) for row in expected]
    )
