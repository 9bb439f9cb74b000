"""Remove passages that occurred earlier in the corpus, with a count-min sketch as a prefilter.

Most word windows are unique, and grouping them all would shuffle many times the corpus size.
Instead, documents are partitioned into blocks, and each block is processed in three passes:

1. Sketch the block's windows. The merged sketches identify candidate duplicates. A count-min
   sketch (Cormode and Muthukrishnan, 2005) never underestimates, so there are no false negatives.
2. Emit fingerprints for the candidate windows only, to be grouped exactly.
3. Remove the windows that are not the first occurrence in their group.

The merged sketch has one shard per block, so it scales with the corpus at a constant error rate
and is never collected or broadcast. A block reports each window at most twice, regardless of its
frequency, so even a passage that makes up a third of the corpus causes no shard skew.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from parcelweave.functions import arrays
from parcelweave.llm.columns import document_rank, text_or_empty, with_fields
from parcelweave.llm.hashing import mix64
from parcelweave.llm.messages import (
    MESSAGE_SCHEMA,
    first_two_per_key_mask,
    unpack_messages,
    pack_messages,
)
from parcelweave.llm.words import Words, concat_with_spaces, split_words, window_hashes
from parcelweave.sources.scratch import materialize

WINDOW_WORDS = 20
MIN_BLOCK_BYTES = 4 << 20
MAX_BLOCK_BYTES = 64 << 20
# Target bytes of text per block for each shard, to amortize the per-message overhead.
_BYTES_PER_MESSAGE = 100
# Estimated size of a row, excluding its text.
_ROW_BYTES = 20
_IDENTITY_BITS = 62
# Three rows of four counters per window give a false positive rate of about 1%.
SKETCH_DEPTH, COUNTERS_PER_WINDOW = 3, 4

# Windows are considered equal if their shard and 96-bit fingerprint (digest and key) match.
_CANDIDATE_DTYPE = np.dtype(
    [("digest", "<u8"), ("key", "<u4"), ("start", "<u4"), ("rank", "<i8")]
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"
# Sentinel sender for windows already identified as duplicates within their own block.
_RESOLVED = -1


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, block_bytes: int | None = None
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a lower offset in the same document, based
    on the original input. Words are removed with their trailing whitespace; all other text is
    preserved. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (half-open ranges of zero-based
    word positions).

    Every row is returned. Null texts and texts shorter than a window are unchanged. Null ids sort
    last. Ties on id are broken by a row hash, and duplicate rows count as later occurrences.
    ``documents`` is read more than once and must be deterministic.

    Each task processes one block of about ``block_bytes`` of text, or one longer text, and needs
    thirty times that much memory. Every block writes to every shard, so the default block size
    scales with the square root of the corpus size, from 4 MiB to 64 MiB. Block size never affects
    the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks_df, num_shards = assign_blocks(documents, block_bytes)
    passes = _BlockPasses(window, num_shards)
    result_schema = blocks_df.select("row", "text").schema
    result_schema = result_schema.add("n_words", "long").add("n_removed", "long")
    result_schema = result_schema.add(
        "removed_spans", result_schema.fromDDL(_SPANS_TYPE)
    )

    def map_shards(messages: DataFrame, func) -> DataFrame:
        return messages.groupBy("receiver").applyInArrow(
            lambda mail: func(mail), MESSAGE_SCHEMA
        )

    def map_blocks(messages: DataFrame, func, schema) -> DataFrame:
        cogrouped = blocks_df.groupBy("block").cogroup(messages.groupBy("receiver"))
        return cogrouped.applyInArrow(lambda block, mail: func(block, mail), schema)

    sketches = blocks_df.groupBy("block").applyInArrow(
        lambda block: passes.sketch(block), MESSAGE_SCHEMA
    )
    candidates = map_blocks(
        map_shards(sketches, _merge_sketches), passes.suspects, MESSAGE_SCHEMA
    )
    deduplicated = map_blocks(
        map_shards(candidates, _find_duplicate_occurrences), passes.cut, result_schema
    )
    text = col("text").cast("string").alias("text")
    return with_fields(
        deduplicated, struct(text, "n_words", "n_removed", "removed_spans"), "row.*"
    )


def assign_blocks(
    documents: DataFrame, block_bytes: int | None = None
) -> tuple[DataFrame, int]:
    """Assign each row a ``block``, and return the rows with a shard count sized to the corpus.

    Blocks are range partitions of ``identity``, a hash of id and text, so the block count does not
    affect the order of equal ids. If a row has enough duplicates to overflow its block, the later
    duplicates are salted across additional blocks, which sort after all others.
    """
    rows = documents.select(
        shiftrightunsigned(xxhash64("doc_id", "text"), 64 - _IDENTITY_BITS).alias(
            "identity"
        ),
        document_rank().alias("rank"),
        col("text").cast("string").cast("binary").alias("text"),
        struct("*").withField("text", lit("")).alias("row"),
    )
    row_bytes = zeroifnull(length("text")).cast("long") + _ROW_BYTES
    key_sizes = rows.groupBy("identity").agg(
        F.sum(row_bytes).alias("size"),
        (F.sum(row_bytes) - F.max(row_bytes)).alias("repeated"),
    )
    total_bytes, max_duplicate_bytes = (
        key_sizes.agg(F.sum("size"), F.max("repeated")).fillna(0).first()
    )
    default_bytes = min(
        max(math.isqrt(total_bytes * _BYTES_PER_MESSAGE), MIN_BLOCK_BYTES),
        MAX_BLOCK_BYTES,
    )
    block_bytes = block_bytes or default_bytes
    num_shards = total_bytes // block_bytes + 1
    base_block = expr(f"identity DIV {2**_IDENTITY_BITS // num_shards + 1}")
    if max_duplicate_bytes <= block_bytes:
        return rows.withColumn("block", base_block), num_shards

    hot_keys = materialize(
        key_sizes.where(col("repeated") > block_bytes).select("identity")
    )
    # Materialize the row ids so identical rows keep the same id across passes and retries.
    row_id = monotonically_increasing_id()
    hot_rows = materialize(
        rows.join(hot_keys, "identity", "semi").withColumn("serial", row_id)
    )
    first_ids = materialize(
        hot_rows.groupBy("identity").agg(F.min("serial").alias("first"))
    )
    salted_block = num_shards + pmod(xxhash64("serial"), lit(num_shards))
    block = when(col("serial") == col("first"), base_block).otherwise(salted_block)
    other_rows = rows.join(hot_keys, "identity", "anti").withColumn("block", base_block)
    return (
        other_rows.union(
            hot_rows.join(first_ids, "identity").select(*rows.columns, block)
        ),
        num_shards,
    )


def flag_possible_duplicates(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the ``keys`` whose count-min sketch estimate is at least 2."""
    width = COUNTERS_PER_WINDOW * len(keys) + 1
    is_candidate = np.ones(len(keys), bool)
    for row in range(SKETCH_DEPTH):
        buckets = (mix64(keys + np.uint64(row << 32)) % width).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, np.uint32(1))
        is_candidate &= counters[buckets] > 1
    return is_candidate


@dataclass(frozen=True)
class _BlockPasses:
    """The three deduplication passes applied to each block."""

    window: int
    shards: int

    def sketch(self, block: pa.Table) -> pa.Table:
        """Build the block's sparse sketch, emitting each key once per occurrence, at most twice."""
        _, words = _read_sorted_block(block)
        sharded_keys = np.sort(self._places(self._hash(words, words.hashes()[0])))
        sharded_keys = sharded_keys[first_two_per_key_mask(sharded_keys)]
        return pack_messages(
            sharded_keys >> 32, block["block"][0].as_py(), sharded_keys.astype("<u4")
        )

    def suspects(self, block: pa.Table, mail: pa.Table) -> pa.Table:
        """Emit each candidate window's first occurrence in the block, and its local duplicates."""
        block, words = _read_sorted_block(block)
        keys, shards = unpack_messages(mail, "<u4")
        key_hashes, digests = (
            self._hash(words, lane) for lane in words.hashes(lanes=2)
        )
        sharded_keys = self._places(key_hashes)
        indices = np.flatnonzero(
            _is_in(sharded_keys, shards.astype(np.uint64) << 32 | keys)
        )
        indices = indices[np.lexsort((digests[indices], sharded_keys[indices]))]

        window_counts = self._windows(words)
        candidates = np.empty(len(indices), _CANDIDATE_DTYPE)
        candidates["digest"], candidates["key"] = digests[indices], sharded_keys[
            indices
        ].astype("<u4")
        candidates["start"] = arrays.concat_ranges(
            arrays.counts_to_offsets(words.counts)[:-1], window_counts
        )[indices]
        candidates["rank"] = np.repeat(block["rank"].to_numpy(), window_counts)[indices]
        is_first = arrays.run_start_mask(sharded_keys[indices], candidates["digest"])
        block_id = block["block"][0].as_py()
        resolved_starts = candidates["start"][~is_first]
        return pa.concat_tables(
            [
                pack_messages(
                    sharded_keys[indices][is_first] >> 32,
                    block_id,
                    candidates[is_first],
                ),
                pack_messages(
                    np.full(len(resolved_starts), block_id), _RESOLVED, resolved_starts
                ),
            ]
        )

    def cut(self, block: pa.Table, mail: pa.Table) -> pa.Table:
        block, words = _read_sorted_block(block)
        starts = np.sort(unpack_messages(mail, "<u4")[0]).astype(np.int64)
        word_offsets = arrays.counts_to_offsets(words.counts)
        text_indices = np.searchsorted(word_offsets, starts, "right") - 1
        is_span_start = arrays.run_start_mask(text_indices) | (
            np.diff(starts, prepend=0) > self.window
        )
        begin = starts[is_span_start]
        end = starts[np.roll(is_span_start, -1)] + self.window
        text_indices = text_indices[is_span_start]

        texts = _remove_spans(
            block["text"].fill_null(b""), words, text_indices, begin, end
        )
        spans = [begin - word_offsets[text_indices], end - word_offsets[text_indices]]
        return pa.table(
            {
                "row": block["row"],
                "text": arrays.null_unless(block["text"].is_valid(), texts),
                "n_words": words.counts,
                "n_removed": np.bincount(text_indices, end - begin, len(block)).astype(
                    np.int64
                ),
                "removed_spans": arrays.to_lists(
                    pa.StructArray.from_arrays(spans, ["start", "end"]),
                    np.searchsorted(text_indices, np.arange(len(block) + 1)),
                ),
            }
        )

    def _windows(self, words: Words) -> np.ndarray:
        return np.maximum(words.counts - self.window + 1, 0)

    def _hash(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        return window_hashes(hashes, words.counts, self._windows(words), self.window)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """Map each window hash to a shard id (upper 32 bits) and a key within it (lower 32)."""
        return hashes % np.uint64(self.shards << 32)


def _merge_sketches(mail: pa.Table) -> pa.Table:
    """Merge one shard of all sketches and send each block its candidate duplicate keys."""
    keys, block_ids = unpack_messages(mail, "<u4")
    is_candidate = flag_possible_duplicates(keys) & arrays.run_start_mask(
        block_ids, keys
    )
    return pack_messages(
        block_ids[is_candidate], mail["receiver"][0].as_py(), keys[is_candidate]
    )


def _find_duplicate_occurrences(mail: pa.Table) -> pa.Table:
    """Group one shard's candidates by fingerprint and send each block its duplicates' offsets."""
    shard = mail["receiver"][0].as_py()
    is_resolved = mail["sender"].to_numpy() == _RESOLVED
    resolved_starts, _ = unpack_messages(mail.filter(is_resolved), "<u4")
    candidates, block_ids = unpack_messages(
        mail.filter(~is_resolved).sort_by("sender"), _CANDIDATE_DTYPE
    )
    order = np.lexsort((candidates["rank"], candidates["key"], candidates["digest"]))
    duplicate_indices = np.sort(
        order[
            ~arrays.run_start_mask(
                candidates["digest"][order], candidates["key"][order]
            )
        ]
    )
    return pa.concat_tables(
        [
            pack_messages(
                block_ids[duplicate_indices],
                shard,
                candidates["start"][duplicate_indices],
            ),
            pack_messages(np.full(len(resolved_starts), shard), shard, resolved_starts),
        ]
    )


def _read_sorted_block(block: pa.Table) -> tuple[pa.Table, Words]:
    """Sort and tokenize the block so that word positions are consistent across passes."""
    block = block.sort_by(
        [(name, "ascending") for name in ("rank", "identity", "text")]
    )
    return block, split_words(block["text"].fill_null(b""))


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, value_set=pa.array(value_set)).to_numpy(False)


def _remove_spans(
    texts: pa.Array,
    words: Words,
    text_indices: np.ndarray,
    begin: np.ndarray,
    end: np.ndarray,
) -> pa.Array:
    """Remove each word span ``[begin, end)`` and its trailing whitespace from ``texts``."""
    content, offsets = concat_with_spaces(texts)
    byte_starts = words.starts[begin]
    sizes = (
        np.minimum(
            np.append(words.starts, len(content))[end], offsets[text_indices + 1] - 1
        )
        - byte_starts
    )
    keep_mask = np.ones(len(content), bool)
    keep_mask[arrays.concat_ranges(byte_starts, sizes)] = keep_mask[offsets[1:] - 1] = (
        False
    )
    lengths = (
        np.diff(offsets)
        - 1
        - np.bincount(text_indices, sizes, len(texts)).astype(np.int64)
    )
    return arrays.to_binary(content[keep_mask], arrays.counts_to_offsets(lengths))
