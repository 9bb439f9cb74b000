"""Cluster near-duplicate documents by the similarity of their word shingle sets.

Documents with identical sets are collapsed into one node. Nodes are candidates if their SetSketch
registers match across a whole LSH band. A candidate pair is first filtered by the joint likelihood
of its registers, and gets an edge only after verification against the full sets.

Candidate pairs are never materialized. Each LSH bucket picks its most central node as an anchor,
and buckets with the same anchor form a candidate group, which is processed in one task. Pairs that
are already connected are skipped, so a cluster of near duplicates costs about one comparison per
document.

A group too large for one task is split into blocks, each of which includes the anchor. Many of the
nodes left unconnected to the anchor provably have no match and are pruned, such as pages that only
share a template. The rest are compared with all other blocks, so no edge is missed and task size
does not grow with the group.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from parcelweave.functions import arrays
from parcelweave.llm.columns import text_or_empty
from parcelweave.llm.hashing import mix64
from parcelweave.llm.messages import (
    MESSAGE_SCHEMA,
    first_two_per_key_mask,
    unpack_messages,
    pack_messages,
)
from parcelweave.llm.shingles import SimilarityConfig, ShingleSets, hash_shingles
from parcelweave.llm.words import BATCH_BYTES, map_texts
from parcelweave.operators.components import connected_components
from parcelweave.operators.skew import lookup_join
from parcelweave.sources.scratch import materialize, materialize_result

# Block capacity and per-node overhead, both measured in shingles.
BLOCK_SHINGLES, _NODE_SHINGLES = 500_000, 2_000
_SHINGLE_ENTRY_DTYPE = np.dtype([("shingle", "<u8"), ("seat", "<i8")])
_TILE_KEY = ("anchor", "first_block", "second_block")
_PRUNE_RESULT_SCHEMA = "anchor long, node long, root long, n_shingles long, text binary"


def near_duplicate_groups(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Shingles cover the whole text with ASCII letters lowercased, and are compared as 64-bit hashes.
    A text shorter than a shingle counts as one shingle. The similarity threshold is inclusive.

    Null texts, texts without words and rows with a null id never match and are always kept. Rows
    with the same id and text get the same result. Other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().cast("binary"))
    build_groups = partial(
        _groups, texts.toDF("node", "text"), likeness, block_shingles
    )
    return materialize_result(documents.sparkSession, build_groups)


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, deduplicated by id and text."""
    duplicates = near_duplicate_groups(documents, likeness).where("NOT kept")
    rows = documents.select("doc_id", struct("*").alias("row")).join(
        duplicates, "doc_id", "anti"
    )
    window = Window.partitionBy("doc_id", xxhash64("row.text")).orderBy("doc_id")
    return (
        rows.withColumn("nth", row_number().over(window))
        .where("nth = 1")
        .select("row.*")
    )


def _groups(
    texts: DataFrame, likeness: SimilarityConfig, block_shingles: int
) -> DataFrame:
    schema = "n_shingles long, digest binary, buckets array<long>"
    sketch = map_texts(partial(_sketch_texts, likeness), col("text"), schema)
    sketches = materialize(
        texts.select("node", sketch.alias("set")).select("node", "set.*")
    )
    nodes = materialize(
        sketches.where("n_shingles > 0 AND node IS NOT NULL")
        .groupBy("digest", "n_shingles")
        .agg(F.min("node").alias("node"), first("buckets").alias("buckets"))
    )
    edges = _find_similarity_edges(
        _build_candidate_groups(nodes),
        _deduplicate_texts(texts, sketches),
        likeness,
        block_shingles,
    )
    components = connected_components(edges).toDF("node", "component")
    min_ids = nodes.join(components, "node", "left")
    min_ids = materialize(
        min_ids.selectExpr("digest", "coalesce(component, node) AS lowest")
    )
    component = when(col("node").isNotNull(), coalesce("lowest", "node"))
    return lookup_join(sketches.drop("buckets"), min_ids, ["digest"], "left").select(
        col("node").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def _deduplicate_texts(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Drop duplicate rows, which would skew one block. They are rare, so check for them first."""
    duplicate_ids = (
        sketches.where("node IS NOT NULL").groupBy("node").count().where("count > 1")
    )
    return texts if duplicate_ids.isEmpty() else texts.distinct()


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``anchor`` of every bucket it shares with another node.

    The anchor is the member with the largest total bucket size, so near duplicates tend to share
    one. Aggregates are materialized before they are joined, which lets AQE split a skewed bucket.
    """
    entries = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    shared_buckets = materialize(entries.groupBy("bucket").count().where("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(
        entries.join(shared_buckets, "bucket").withColumn("crowd", centrality)
    )
    anchors = members.groupBy("bucket").agg(
        F.max(struct("crowd", "node")).node.alias("anchor")
    )
    groups = members.join(materialize(anchors), "bucket").select(
        "anchor", "node", "n_shingles"
    )
    return materialize(groups.distinct())


def _find_similarity_edges(
    groups: DataFrame, texts: DataFrame, likeness: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return ``(node, root)`` edges that span the connected components of each candidate group."""

    def count_blocks(condition: Column) -> Column:
        cost = when(condition, col("n_shingles") + _NODE_SHINGLES).otherwise(0)
        return ceil(F.sum(cost) / block_shingles)

    def assign_block(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    sizes = groups.groupBy("anchor").agg(count_blocks(lit(True)).alias("blocks"))
    large_groups = materialize(sizes.where("blocks > 1"))
    anchor_blocks = when(
        col("node") == col("anchor"), sequence(lit(0), col("blocks") - 1)
    )
    assigned = (
        groups.join(large_groups, "anchor", "left")
        .fillna({"blocks": 1})
        .withColumn(
            "block", explode(anchor_blocks.otherwise(array(assign_block("blocks"))))
        )
        .join(texts, "node")
        .selectExpr(
            "*", "node AS root", "block AS other_block", "blocks > 1 AS needed_again"
        )
    )
    first_pass = _connect_in_tiles(assigned, likeness)
    if not (total_blocks := large_groups.agg(F.sum("blocks")).first()[0]):
        return first_pass.select("node", "root")

    members = _prune_unmatchable_members(
        first_pass.where("text IS NOT NULL"), likeness, shards=total_blocks
    )
    is_unconnected = col("root") != col("anchor")
    sizes = members.groupBy("anchor").agg(
        count_blocks(is_unconnected).alias("stray_blocks"),
        count_blocks(~is_unconnected).alias("tied_blocks"),
    )
    n_unconnected_blocks = col("stray_blocks")
    block = when(is_unconnected, assign_block("stray_blocks"))
    n_target_blocks = n_unconnected_blocks + when(
        is_unconnected, col("tied_blocks")
    ).otherwise(0)
    reassigned = (
        members.join(materialize(sizes.where(n_unconnected_blocks > 0)), "anchor")
        .withColumn(
            "block", block.otherwise(n_unconnected_blocks + assign_block("tied_blocks"))
        )
        .withColumn("other_block", explode(sequence(lit(0), n_target_blocks - 1)))
        .withColumn("needed_again", lit(False))
    )
    return first_pass.union(_connect_in_tiles(reassigned, likeness)).select(
        "node", "root"
    )


def _prune_unmatchable_members(
    members: DataFrame, likeness: SimilarityConfig, shards: int
) -> DataFrame:
    """Drop members with too many shingles unique within their group to reach the threshold."""

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
            ):
                shingles, sizes = hash_shingles(
                    batch["text"][chunk], likeness.shingle_words
                )
                anchors = np.repeat(batch["anchor"][chunk].to_numpy(), sizes).view(
                    np.uint64
                )
                member_ids = np.repeat(batch["seat"][chunk].to_numpy(), sizes)
                entries = np.rec.fromarrays(
                    [mix64(shingles + anchors), member_ids], _SHINGLE_ENTRY_DTYPE
                )
                entries = entries[np.argsort(entries["shingle"])]
                entries = entries[first_two_per_key_mask(entries["shingle"])]
                yield from pack_messages(
                    (entries["shingle"] >> 32) * shards >> 32, 0, entries
                ).to_batches()

    def count_unique(messages: pa.Table) -> pa.Table:
        entries, _ = unpack_messages(messages, _SHINGLE_ENTRY_DTYPE)
        _, first_idx, freqs = np.unique(
            entries["shingle"], return_index=True, return_counts=True
        )
        member_ids, counts = np.unique(
            entries["seat"][first_idx[freqs == 1]], return_counts=True
        )
        return pa.table({"seat": member_ids, "own": counts})

    keyed = members.withColumn("seat", xxhash64("anchor", "node", "text"))
    partials = keyed.mapInArrow(shard_shingles, MESSAGE_SCHEMA).groupBy("receiver")
    partials = partials.applyInArrow(count_unique, "seat long, own long")
    unique_counts = partials.groupBy("seat").agg(F.sum("own").alias("own"))
    can_match = 100 * zeroifnull("own") <= (100 - likeness.percent) * col("n_shingles")
    return materialize(
        keyed.join(unique_counts, "seat", "left")
        .where(can_match)
        .select(*members.columns)
    )


def _connect_in_tiles(seated: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compare each ``block`` of a candidate group with its ``other_block`` and update ``root``."""
    tiles = seated.select(
        *("anchor", "node", "root", "text", "needed_again"),
        least("block", "other_block").alias("first_block"),
        greatest("block", "other_block").alias("second_block"),
        expr("block <= other_block AS seeks"),
        expr("block >= other_block AS is_sought"),
    )
    sort_keys = *_TILE_KEY, "is_sought", col("node") != col("anchor"), "node"
    tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(*sort_keys)
    return materialize(
        tiles.mapInArrow(partial(_connect_batches, likeness), _PRUNE_RESULT_SCHEMA)
    )


def _sketch_texts(likeness: SimilarityConfig, texts: pa.Array) -> pa.Array:
    sets = ShingleSets.of(texts, likeness)
    offsets = np.arange(len(texts) + 1)
    fields = {
        "n_shingles": sets.sizes,
        "digest": arrays.to_binary(sets.digests(), 2 * offsets),
        "buckets": arrays.to_lists(sets.buckets.ravel(), likeness.bands * offsets),
    }
    return pa.record_batch(fields).to_struct_array()


def _connect_batches(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_tile(batches):
        sets = ShingleSets.of(rows["text"], likeness)
        roots = rows["root"].to_numpy().copy()
        is_probe = rows["seeks"].to_numpy()
        is_target = rows["is_sought"].to_numpy()
        for start, stop in pairwise([*_tile_starts(rows), len(rows)]):
            tile_roots = roots[start:stop]
            for probe in start + np.flatnonzero(is_probe[start : stop - 1]):
                is_candidate = is_target[probe:stop] & (
                    roots[probe:stop] != roots[probe]
                )
                matches = sets.linked(probe, probe + np.flatnonzero(is_candidate))
                if len(matches):
                    merge_mask = np.isin(tile_roots, roots[[probe, *matches]])
                    tile_roots[merge_mask] = tile_roots[merge_mask][0]
        text = arrays.null_unless(rows["needed_again"], rows["text"])
        columns = [rows["anchor"], rows["node"], roots, sets.sizes, text]
        yield from pa.table(
            columns, ["anchor", "node", "root", "n_shingles", "text"]
        ).to_batches()


def _tile_starts(rows: pa.Table) -> np.ndarray:
    return np.flatnonzero(
        arrays.run_start_mask(*(rows[name].to_numpy() for name in _TILE_KEY))
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows into tables sized by ``BATCH_BYTES``, without splitting any tile."""
    pending = []
    for batch in batches:
        rows = pa.concat_tables([*pending, pa.table(batch)])
        starts = _tile_starts(rows)
        sizes = np.add.reduceat(pc.binary_length(rows["text"]).to_numpy(), starts)
        for chunk in arrays.batch_slices(sizes[:-1], BATCH_BYTES):
            yield rows[starts[chunk.start] : starts[chunk.stop]]
        pending = [rows.take(np.arange(starts[-1], len(rows)))]
    yield from pending
