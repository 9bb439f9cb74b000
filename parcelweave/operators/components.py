"""Connected components using the large-star/small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014).

The algorithm never increases the edge count and converges in a logarithmic number of passes, even
on long chains. Before each pass, edges are also contracted locally within each partition, which
resolves most small components.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from parcelweave.operators.skew import lookup_join, materialize_if_large
from parcelweave.sources.scratch import materialize, materialize_result

_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``gid`` and ``component`` for the vertices of a two-column edge list.

    Each component is labeled with its minimum id. That root vertex is omitted from the result, as
    are isolated vertices.
    """
    endpoints = greatest(*edges.columns).alias("high"), least(*edges.columns).alias(
        "low"
    )
    edges = edges.select(*endpoints).where(col("high") != col("low"))
    return materialize_result(edges.sparkSession, partial(_contract_to_stars, edges))


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    spark, converged_dfs = edges.sparkSession, []
    edges = materialize_result(spark, partial(_contract_partitions, edges))
    while not (
        unconverged_ids := materialize_if_large(_unconverged_ids(edges))
    ).isEmpty():
        converged_edges, edges = _split_converged_edges(edges, unconverged_ids)
        converged_dfs.append(converged_edges)
        edges = materialize_result(spark, partial(_run_contraction_pass, edges))
    return reduce(DataFrame.union, converged_dfs, edges).toDF("gid", "component")


def _run_contraction_pass(edges: DataFrame) -> DataFrame:
    return _contract_partitions(_small_star(materialize_if_large(_large_star(edges))))


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract edges per partition, coalescing up to the memory limit to resolve more per task."""
    edges = materialize(edges.distinct())
    num_partitions = edges.count() // _MAX_EDGES_IN_MEMORY + 1
    return edges.coalesce(num_partitions).mapInArrow(
        _contract_batches, "high bigint, low bigint"
    )


def _unconverged_ids(edges: DataFrame) -> DataFrame:
    """Return the ids not yet in a star: those with a lower neighbor and a degree above one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "gid"))
    degrees = endpoints.groupBy("gid").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where("points = 1 AND edges > 1").select("gid")


def _split_converged_edges(
    edges: DataFrame, unconverged_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split edges into (converged, unconverged) so later passes can skip converged components."""
    lower_neighbors = lookup_join(edges, unconverged_ids.toDF("high"), ["high"]).select(
        "low"
    )
    unconverged_centers = (
        lower_neighbors.union(unconverged_ids).distinct().withColumn("open", lit(True))
    )
    flagged_edges = materialize(
        lookup_join(edges, unconverged_centers, ["low"], "left")
    )
    return tuple(
        flagged_edges.where(condition).select("high", "low")
        for condition in ("open IS NULL", "open")
    )


def _min_neighbors(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum lower neighbor, if any."""
    joined_df = lookup_join(edges, _min_neighbors(edges, "low"), ["low"], "left")
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its lower neighbors to the minimum of those neighbors."""
    joined_df = lookup_join(edges, _min_neighbors(edges, "high"), ["high"])
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("lowest").alias("low"))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += batch.num_rows
        if num_edges >= _MAX_EDGES_IN_MEMORY:
            yield _contract_in_memory(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _contract_in_memory(np.hstack(buffer))


def _contract_in_memory(edges: np.ndarray) -> pa.RecordBatch:
    """Run union-find and return an edge from each non-root id to its component's minimum id."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(ids))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_non_root = root != np.arange(len(ids))
    return pa.record_batch({"high": ids[is_non_root], "low": ids[root[is_non_root]]})
