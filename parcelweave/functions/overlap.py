"""Intersection area of two arbitrarily shaped outlines, excluding their holes.

An outline is the signed sum of the trapezoidal strips under its edges, so the intersection area is
a sum over edge pairs. This avoids clipping and its special cases for touching or coincident edges.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from parcelweave.functions.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    batch_slices,
)
from parcelweave.functions.wkb import Outlines

_EDGE_PAIRS_PER_BATCH = 1 << 18


class _Strips(NamedTuple):
    """Non-vertical edges. The area under each edge, times ``sign``, adds to its row's area."""

    row: np.ndarray
    west: np.ndarray
    east: np.ndarray
    start: np.ndarray
    slope: np.ndarray
    sign: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Strips":
        return _Strips(*(values[indexer] for values in self))

    def height(self, x: np.ndarray) -> np.ndarray:
        return self.start + self.slope * (x - self.west)

    def areas(self, num_rows: int) -> np.ndarray:
        strip_areas = (
            (self.east - self.west) * (self.start + self.height(self.east)) / 2
        )
        return np.bincount(self.row, self.sign * strip_areas, num_rows)


def overlap(left_col: Column | str, right_col: Column | str) -> Column:
    """Return the intersection (``shared``) and union (``either``) areas of two WKB outlines."""

    @arrow_udf("shared double, either double")
    def overlap_areas(left_wkb: pa.Array, right_wkb: pa.Array) -> pa.Array:
        sides = Outlines.from_wkb(left_wkb), Outlines.from_wkb(right_wkb)
        origins = sides[0].boxes()[:, :2]
        left, right = (_build_strips(side, origins) for side in sides)
        intersection = _intersection_areas(left, right, len(origins))
        union = left.areas(len(origins)) + right.areas(len(origins)) - intersection
        return pa.StructArray.from_arrays([intersection, union], ["shared", "either"])

    return overlap_areas(left_col, right_col)


def _build_strips(outlines: Outlines, origins: np.ndarray) -> _Strips:
    row_indices = parent_indices(np.diff(outlines.vertex_offsets))
    (x, y), (next_x, next_y) = (
        (coords - origins[row_indices]).T
        for coords in (outlines.vertices, outlines.next_vertices())
    )
    ring_sign = np.where(outlines.is_hole, 1, -1) * np.sign(outlines.signed_areas())
    sign = np.repeat(ring_sign, outlines.sizes) * np.sign(next_x - x)
    slope = (next_y - y) / np.where(sign == 0, 1, next_x - x)
    start_y = np.where(x < next_x, y, next_y)
    edges = _Strips(
        row_indices, np.minimum(x, next_x), np.maximum(x, next_x), start_y, slope, sign
    )
    return edges.take(sign != 0)


def _intersection_areas(left: _Strips, right: _Strips, num_rows: int) -> np.ndarray:
    right_counts = np.bincount(right.row, minlength=num_rows)
    areas = np.zeros(num_rows)
    right_starts = counts_to_offsets(right_counts)[left.row]
    pair_counts = right_counts[left.row]
    for batch in batch_slices(pair_counts, _EDGE_PAIRS_PER_BATCH):
        left_idx = parent_indices(pair_counts[batch]) + batch.start
        right_idx = concat_ranges(right_starts[batch], pair_counts[batch])
        overlaps_x = (left.west[left_idx] < right.east[right_idx]) & (
            right.west[right_idx] < left.east[left_idx]
        )
        a = left.take(left_idx[overlaps_x])
        b = right.take(right_idx[overlaps_x])
        x_bounds = np.array([np.maximum(a.west, b.west), np.minimum(a.east, b.east)])
        heights = a.height(x_bounds), b.height(x_bounds)
        dy = heights[0] - heights[1]
        # When the edges cross, their lower envelope rises above the line between its endpoints.
        correction = np.maximum(-dy[0] * dy[1], 0) / np.maximum(
            abs(dy).sum(axis=0), 1e-300
        )
        pair_areas = (
            (x_bounds[1] - x_bounds[0])
            * (np.minimum(*heights).sum(axis=0) + correction)
            / 2
        )
        areas += np.bincount(a.row, a.sign * b.sign * pair_areas, num_rows)
    return areas
