"""Planar geometry on decoded outlines: arrays of polygons, each an exterior ring then its holes."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    exists,
    flatten,
    greatest,
    hypot,
    isnan,
    least,
    lit,
    reverse,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)


def _fold_edges(ring: Column, initial: Column, merge: Callable[..., Column]) -> Column:
    """Fold ``merge(acc, start, end)`` over the edges of a ring, closing it if it is open."""
    final_state = aggregate(
        ring,
        struct(initial.alias("total"), try_element_at(ring, lit(-1)).alias("tail")),
        lambda state, vertex: struct(
            merge(state["total"], state["tail"], vertex).alias("total"),
            vertex.alias("tail"),
        ),
    )
    return final_state["total"]


def outline_measures(rings: Column) -> dict[str, Column]:
    """Aggregate ``ring_measures`` into polygon and hole counts, area, perimeter and centroid.

    Holes are identified by their index in the polygon, so winding order is ignored.
    """

    def ring_sum(value_fn: Callable[[Column], Column]) -> Column:
        return aggregate(rings, lit(0.0), lambda acc, ring: acc + value_fn(ring))

    def signed_area(ring: Column) -> Column:
        return when(ring["is_hole"], -ring["area"]).otherwise(ring["area"])

    num_holes = ring_sum(lambda ring: ring["is_hole"].cast("int")).cast("int")
    return {
        "polygons": size(rings) - num_holes,
        "holes": num_holes,
        "area": ring_sum(signed_area),
        "perimeter": ring_sum(lambda ring: ring["length"]),
        "centroid_x": try_divide(
            ring_sum(lambda ring: signed_area(ring) * ring["x"]), ring_sum(signed_area)
        ),
        "centroid_y": try_divide(
            ring_sum(lambda ring: signed_area(ring) * ring["y"]), ring_sum(signed_area)
        ),
    }


def _is_counter_clockwise(ring: Column) -> Column:
    def add_shoelace_term(acc: Column, start: Column, end: Column) -> Column:
        return acc + (end["x"] - start["x"]) * (end["y"] + start["y"])

    return _fold_edges(ring, lit(0.0), add_shoelace_term) < 0


def bounds(ring: Column) -> list[Column]:
    """Return a ring's bounding box as the columns ``min_x``, ``max_x``, ``min_y`` and ``max_y``."""
    return [
        agg_fn(ring[axis]).alias(f"{prefix}_{axis}")
        for axis in "xy"
        for prefix, agg_fn in (("min", array_min), ("max", array_max))
    ]


def _ring_contains(ring: Column, x: Column, y: Column) -> Column:
    """Test whether a ring contains a point by casting a ray east (even-odd rule)."""

    def toggle_on_crossing(inside: Column, start: Column, end: Column) -> Column:
        inverse_slope = (end["x"] - start["x"]) / (end["y"] - start["y"])
        crosses = x < start["x"] + (y - start["y"]) * inverse_slope
        return when((start["y"] > y) == (end["y"] > y), inside).otherwise(
            inside != crosses
        )

    return _fold_edges(ring, lit(False), toggle_on_crossing)


def polygon_contains(polygon: Column, x: Column, y: Column) -> Column:
    """Test whether a point is inside a polygon's exterior ring and outside all of its holes."""
    ring_checks = transform(
        polygon, lambda ring, i: _ring_contains(ring, x, y) == (i == 0)
    )
    return coalesce(array_min(ring_checks), lit(False))


def distance_to_rings(outline: Column, x: Column, y: Column) -> Column:
    """Return the distance from a point to the nearest edge of an outline."""

    def update_min(min_distance: Column, start: Column, end: Column) -> Column:
        dx = end["x"] - start["x"]
        dy = end["y"] - start["y"]
        offset_x = x - start["x"]
        offset_y = y - start["y"]
        t = try_divide(offset_x * dx + offset_y * dy, dx * dx + dy * dy)
        t = least(greatest(t, lit(0.0)), lit(1.0))
        return least(min_distance, hypot(offset_x - t * dx, offset_y - t * dy))

    return aggregate(
        flatten(outline),
        lit(math.inf),
        lambda acc, ring: _fold_edges(ring, acc, update_min),
    )


def geojson_geometry(outline: Column) -> Column:
    """Return a GeoJSON MultiPolygon struct, or null if the outline is null or has a NaN vertex.

    Exterior rings are oriented counter-clockwise and holes clockwise, per RFC 7946.
    """

    def to_positions(ring: Column, i: Column) -> Column:
        oriented_ring = when(_is_counter_clockwise(ring) == (i == 0), ring).otherwise(
            reverse(ring)
        )
        return transform(oriented_ring, lambda vertex: array(vertex["x"], vertex["y"]))

    coordinates = transform(outline, lambda polygon: transform(polygon, to_positions))
    has_nan = exists(flatten(flatten(outline)), lambda vertex: isnan(vertex["x"]))
    geometry = struct(
        lit("MultiPolygon").alias("type"), coordinates.alias("coordinates")
    )
    return when(~has_nan, geometry)
