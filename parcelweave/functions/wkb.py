"""Well-known binary (WKB) polygon geometries, which Spark cannot read natively.

Tasks decode a whole batch into flat arrays and use vectorized operations, with no per-row or
per-vertex loop.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from parcelweave.functions import arrays
from parcelweave.functions.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    unaligned_view,
)
from parcelweave.functions.projection import TransverseMercator

OUTLINE_TYPE = "array<array<array<struct<x: double, y: double>>>>"
BBOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")
VERTEX_BYTES = 16
_BBOX_FIELDS = ", ".join(f"{name} double" for name in BBOX_COLUMNS)
_POLYGON, _MULTIPOLYGON = 3, 6
_LITTLE_ENDIAN = 1
_HEADER_BYTES, _COUNT_BYTES = 9, 4


class Outlines(NamedTuple):
    """A batch of geometries stored as flat arrays.

    Attributes:
        present: Validity mask. Rows where it is false have no polygons.
        polygons: Polygon count per row.
        rings: Ring count per polygon. The exterior ring is stored first.
        sizes: Vertex count per ring.
        vertices: All vertices as ``(x, y)`` rows.
    """

    present: np.ndarray
    polygons: np.ndarray
    rings: np.ndarray
    sizes: np.ndarray
    vertices: np.ndarray

    @classmethod
    def from_wkb(cls, geoms: pa.Array) -> Self:
        """Decode Polygons and MultiPolygons, marking any other value as not ``present``.

        A ring's offset depends on the preceding rings, so each iteration parses one ring per row.
        """
        buffer, offsets = arrays.from_binary(geoms.fill_null(b""))
        buffer = np.append(buffer, np.zeros(2 * _HEADER_BYTES, np.uint8))
        pos, ends = offsets[:-1].copy(), offsets[1:]
        byte_order, rows = buffer[pos], np.arange(len(pos))

        def read_uint32(rows: np.ndarray, offset: int) -> np.ndarray:
            raw = unaligned_view(buffer, "<u4")[pos[rows] + offset]
            return np.where(
                byte_order[rows] == _LITTLE_ENDIAN, raw, raw.byteswap()
            ).astype(np.int64)

        valid, is_multi = (
            byte_order <= _LITTLE_ENDIAN,
            read_uint32(rows, 1) == _MULTIPOLYGON,
        )
        polygons_left = np.where(is_multi, read_uint32(rows, 5), 1)
        rings_left = np.zeros_like(pos)
        pos += _HEADER_BYTES * is_multi
        polygons = [np.empty((3, 0), np.int64)]
        rings = [np.empty((4, 0), np.int64)]
        while len(rows):
            remaining = polygons_left[rows] + rings_left[rows]
            rows = rows[valid[rows] & (pos[rows] <= ends[rows]) & (remaining > 0)]
            header_rows = rows[rings_left[rows] == 0]
            byte_order[header_rows] = buffer[pos[header_rows]]
            valid[header_rows] = (byte_order[header_rows] <= _LITTLE_ENDIAN) & (
                read_uint32(header_rows, 1) == _POLYGON
            )
            rings_left[header_rows] = read_uint32(header_rows, 5)
            polygons.append([header_rows, pos[header_rows], rings_left[header_rows]])
            polygons_left[header_rows] -= 1
            pos[header_rows] += _HEADER_BYTES

            ring_rows = rows[rings_left[rows] > 0]
            sizes = read_uint32(ring_rows, 0)
            rings.append(
                [ring_rows, pos[ring_rows] + _COUNT_BYTES, sizes, byte_order[ring_rows]]
            )
            rings_left[ring_rows] -= 1
            pos[ring_rows] += _COUNT_BYTES + VERTEX_BYTES * sizes
        valid &= pos == ends

        def sort_valid_by_offset(records: list) -> np.ndarray:
            records = np.hstack(records)
            records = records[:, valid[records[0]]]
            return records[:, np.argsort(records[1])]

        parent_rows, _, ring_counts = sort_valid_by_offset(polygons)
        _, starts, sizes, ring_byte_orders = sort_valid_by_offset(rings)
        vertices = unaligned_view(buffer, "<f8")[coordinate_byte_offsets(starts, sizes)]
        is_big_endian = np.repeat(ring_byte_orders != _LITTLE_ENDIAN, sizes)
        vertices[is_big_endian] = vertices[is_big_endian].byteswap()
        return cls(
            valid,
            np.bincount(parent_rows, minlength=len(pos)),
            ring_counts,
            sizes,
            vertices,
        )

    def to_wkb(self) -> pa.Array:
        """Encode as little-endian MultiPolygons, with null for rows that are not ``present``."""
        first_polygons = counts_to_offsets(self.polygons)
        first_rings = counts_to_offsets(self.rings)
        cum_ring_bytes = counts_to_offsets(_COUNT_BYTES + VERTEX_BYTES * self.sizes)
        cum_polygon_bytes = cum_ring_bytes[first_rings] + _HEADER_BYTES * np.arange(
            len(first_rings)
        )
        cum_header_bytes = _HEADER_BYTES * counts_to_offsets(self.present)
        row_offsets = cum_polygon_bytes[first_polygons] + cum_header_bytes
        polygon_starts = cum_polygon_bytes[:-1] + np.repeat(
            cum_header_bytes[1:], self.polygons
        )
        header_shifts = (
            polygon_starts + _HEADER_BYTES - cum_ring_bytes[first_rings[:-1]]
        )
        ring_starts = cum_ring_bytes[:-1] + np.repeat(header_shifts, self.rings)

        buffer = np.empty(row_offsets[-1], np.uint8)
        uint32_view = unaligned_view(buffer, "<u4")
        for pos, geom_type, counts in (
            (
                row_offsets[:-1][self.present],
                _MULTIPOLYGON,
                self.polygons[self.present],
            ),
            (polygon_starts, _POLYGON, self.rings),
        ):
            buffer[pos], uint32_view[pos + 1], uint32_view[pos + 5] = (
                _LITTLE_ENDIAN,
                geom_type,
                counts,
            )
        uint32_view[ring_starts] = self.sizes
        coord_offsets = coordinate_byte_offsets(ring_starts + _COUNT_BYTES, self.sizes)
        unaligned_view(buffer, "<f8")[coord_offsets] = self.vertices
        return arrays.null_unless(self.present, arrays.to_binary(buffer, row_offsets))

    @property
    def is_hole(self) -> np.ndarray:
        return concat_ranges(0, self.rings) > 0

    @property
    def ring_offsets(self) -> np.ndarray:
        """The offset of each row's first ring."""
        return counts_to_offsets(self.rings)[counts_to_offsets(self.polygons)]

    @property
    def vertex_offsets(self) -> np.ndarray:
        """The offset of each row's first vertex."""
        return counts_to_offsets(self.sizes)[self.ring_offsets]

    def next_vertices(self) -> np.ndarray:
        """Return each vertex's successor in its ring, wrapping around to close open rings."""
        next_indices = np.arange(len(self.vertices)) + 1
        offsets = counts_to_offsets(self.sizes)
        next_indices[offsets[1:][self.sizes > 0] - 1] = offsets[:-1][self.sizes > 0]
        return self.vertices[next_indices]

    def boxes(self) -> np.ndarray:
        """Return each row's ``BBOX_COLUMNS``, NaN if it has no vertices or has a NaN vertex."""
        offsets = self.vertex_offsets
        boxes = np.full((len(self.present), 4), np.nan)
        non_empty = np.diff(offsets) > 0
        boxes[non_empty, :2] = np.minimum.reduceat(
            self.vertices, offsets[:-1][non_empty]
        )
        boxes[non_empty, 2:] = np.maximum.reduceat(
            self.vertices, offsets[:-1][non_empty]
        )
        return boxes

    def shoelace(self) -> tuple[np.ndarray, ...]:
        """Compute each ring's perimeter, signed area (negative if clockwise) and centroid x and y.

        Uses the ring's first vertex as the origin, as products of large coordinates lose precision.
        """
        ring_ids = parent_indices(self.sizes)
        origins = np.zeros((len(self.sizes), 2))
        origins[self.sizes > 0] = self.vertices[
            counts_to_offsets(self.sizes)[:-1][self.sizes > 0]
        ]

        def sum_by_ring(values: np.ndarray) -> np.ndarray:
            return np.bincount(ring_ids, values, len(self.sizes)).astype(float)

        with np.errstate(all="ignore"):
            starts = self.vertices - origins[ring_ids]
            ends = self.next_vertices() - origins[ring_ids]
            triangle_areas = (starts[:, 0] * ends[:, 1] - ends[:, 0] * starts[:, 1]) / 2
            areas = sum_by_ring(triangle_areas)
            moments = [
                sum_by_ring(triangle_areas * coord_sum / 3)
                for coord_sum in (starts + ends).T
            ]
            centroids = origins.T + moments / np.where(areas == 0, 1, areas)
            return sum_by_ring(np.hypot(*(ends - starts).T)), areas, *centroids

    def signed_areas(self) -> np.ndarray:
        return self.shoelace()[1]

    def converted(
        self, source: TransverseMercator, target: TransverseMercator | None
    ) -> Self:
        """Reproject to ``target``, or to longitude/latitude if None. Failed vertices become NaN."""
        vertices = source.vertices_to_lng_lat(self.vertices)
        return self._replace(
            vertices=target.vertices_to_plane(vertices) if target else vertices
        )


def coordinate_byte_offsets(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the x and y byte offsets for runs of ``sizes`` vertices beginning at ``starts``."""
    return (np.repeat(starts, sizes) + VERTEX_BYTES * concat_ranges(0, sizes))[
        :, None
    ] + (0, 8)


def decode_outline(
    geom: Column | str, source: TransverseMercator | None = None
) -> Column:
    """Decode WKB into nested arrays of polygons, rings and vertices, or null if decoding fails.

    If ``source`` is given, vertices are reprojected from it to longitude/latitude (NaN on failure).
    """

    @arrow_udf(OUTLINE_TYPE)
    def decode_wkb(geoms: pa.Array) -> pa.Array:
        outlines = Outlines.from_wkb(geoms)
        if source:
            outlines = outlines.converted(source, None)
        nested = pa.StructArray.from_arrays(list(outlines.vertices.T), ["x", "y"])
        for counts in (outlines.sizes, outlines.rings, outlines.polygons):
            nested = arrays.to_lists(nested, counts_to_offsets(counts))
        return arrays.null_unless(outlines.present, nested)

    return decode_wkb(geom)


def ring_measures(geom: Column | str) -> Column:
    """Return ``is_hole``, ``length``, ``area`` and centroid ``x, y`` for each non-empty ring."""

    @arrow_udf(
        "array<struct<is_hole boolean, length double, area double, x double, y double>>"
    )
    def measure_rings(geoms: pa.Array) -> pa.Array:
        outlines = Outlines.from_wkb(geoms)
        length, area, x, y = outlines.shoelace()
        fields = {
            "is_hole": outlines.is_hole,
            "length": length,
            "area": abs(area),
            "x": x,
            "y": y,
        }
        rings = pa.record_batch(fields).filter(outlines.sizes > 0).to_struct_array()
        offsets = counts_to_offsets(outlines.sizes > 0)[outlines.ring_offsets]
        return arrays.null_unless(outlines.present, arrays.to_lists(rings, offsets))

    return measure_rings(geom)


def outline_bbox(geom: Column | str) -> Column:
    """Return a geometry's ``BBOX_COLUMNS``, NaN if it is empty or cannot be decoded."""

    @arrow_udf(_BBOX_FIELDS)
    def compute_bbox(geoms: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(Outlines.from_wkb(geoms).boxes().T), BBOX_COLUMNS
        )

    return compute_bbox(geom)


def convert_outline(
    geom: Column | str,
    source: TransverseMercator,
    target: TransverseMercator | None = None,
) -> Column:
    """Reproject a geometry to ``target``, or to longitude/latitude by default.

    Returns a struct of ``wkb``, with NaN for any vertex that cannot be reprojected; ``whole``, true
    if the geometry was decoded and every vertex reprojected; and the ``BBOX_COLUMNS``, which are
    null unless ``whole`` is true and the geometry is non-empty.
    """

    @arrow_udf(f"wkb binary, whole boolean, {_BBOX_FIELDS}")
    def reproject(geoms: pa.Array) -> pa.Array:
        outlines = Outlines.from_wkb(geoms).converted(source, target)
        boxes = outlines.boxes()
        missing_bbox = np.isnan(boxes).any(axis=1)
        is_complete = outlines.present & ~(
            missing_bbox & (np.diff(outlines.vertex_offsets) > 0)
        )
        bounds = (pa.array(bound, mask=missing_bbox) for bound in boxes.T)
        fields = [outlines.to_wkb(), is_complete, *bounds]
        return pa.StructArray.from_arrays(fields, ["wkb", "whole", *BBOX_COLUMNS])

    return reproject(geom)
