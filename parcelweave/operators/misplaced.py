"""Detect recorded coordinates that are inconsistent with the rest of the data.

A building whose point lies inside its own outline serves as a reference location for the city and
for its house number and street. Address points are validated against nearby reference buildings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, flatten, size, when

from parcelweave.functions import with_pushdown_barrier
from parcelweave.functions.outlines import distance_to_rings, polygon_contains
from parcelweave.functions.wkb import decode_outline
from parcelweave.operators.nearest import find_nearest_within, prefilter_by_proximity
from parcelweave.operators.skew import materialize_if_large

# A point is displaced if the nearest reference with the same address is over DISPLACED_KM away.
# Beyond NEARBY_KM, the same house number and street are treated as a different place.
DISPLACED_KM, NEARBY_KM = 0.05, 1.0


def with_distance_outside(buildings: DataFrame) -> DataFrame:
    """Keep buildings with a point and outline; add their distance ``outside`` (null if inside)."""
    outline = col("outline")
    point = (col("x_coord"), col("y_coord"))
    is_inside = exists(outline, lambda polygon: polygon_contains(polygon, *point))
    return (
        buildings.where("lng IS NOT NULL")
        .withColumn("outline", with_pushdown_barrier(decode_outline("geom")))
        .where(size(flatten(flatten(outline))) > 0)
        .withColumn("outside", when(~is_inside, distance_to_rings(outline, *point)))
        .drop("geom", "outline")
    )


def find_misplaced_addresses(
    addresses: DataFrame, flipped_coords: DataFrame, references: DataFrame
) -> DataFrame:
    """Return ``gid``, ``problem`` and ``meters`` for ``swapped`` or ``displaced`` addresses.

    ``flipped_coords`` holds the addresses with longitude and latitude swapped. Very few of these
    fall near a reference, so only those are searched and then checked at their original position.
    """
    with_address = (
        df.dropna(subset=["house", "street"]) for df in (addresses, references)
    )
    nearest = find_nearest_within(*with_address, NEARBY_KM, alike=["house", "street"])
    displaced = nearest.where(col("km") > DISPLACED_KM).withColumnRenamed(
        "messy_id", "gid"
    )

    def find_near_reference(records: DataFrame) -> DataFrame:
        records = materialize_if_large(records.select("gid", "lng", "lat"))
        nearby_refs = prefilter_by_proximity(references, records, NEARBY_KM)
        return find_nearest_within(records, nearby_refs, NEARBY_KM).selectExpr(
            "messy_id AS gid"
        )

    candidates = find_near_reference(
        prefilter_by_proximity(flipped_coords, references, NEARBY_KM)
    )
    valid_as_recorded = find_near_reference(
        addresses.join(candidates, "gid", "left_semi")
    )
    swapped = candidates.join(valid_as_recorded, "gid", "left_anti")
    return swapped.selectExpr(
        "gid", "'swapped' AS problem", "double(NULL) AS meters"
    ).union(
        displaced.join(swapped, "gid", "left_anti").selectExpr(
            "gid", "'displaced'", "1000 * km"
        )
    )
