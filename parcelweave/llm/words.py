"""Vectorized tokenization and word hashing for batches of texts within a task."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from parcelweave.functions.arrays import (
    from_binary,
    counts_to_offsets,
    concat_ranges,
    batch_slices,
    to_binary,
)
from parcelweave.llm.hashing import GOLDEN_GAMMA, mix64

# Bytes of text per batch. Temporary arrays take about thirty times as much memory.
BATCH_BYTES = 2 << 20
CACHE_BYTES = 32 << 20
SPACE = ord(" ")

# Byte translation tables that map every word delimiter to a space.
PRESERVE_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = PRESERVE_CASE.lower()

ArrayFunction = Callable[[pa.Array], pa.Array]


def map_texts(
    function: ArrayFunction,
    texts: Column,
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``function`` to non-null ``texts``, passed as binary arrays of bounded size."""

    def apply_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in batch_slices(
                pc.binary_length(batch).to_numpy(), batch_bytes
            ):
                yield function(batch[batch_slice])
                pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer does not copy the UDF into every filter on its result.
    return arrow_udf(apply_in_batches, result_type).asNondeterministic()(
        texts.cast("binary")
    )


def memoized(spark: SparkSession, function: ArrayFunction) -> ArrayFunction:
    """Cache an expensive per-word function so each Python worker only evaluates uncached words.

    The cache lives in the worker's copy of a broadcast variable, which persists across tasks. Once
    full, the cache stops growing; by then it already contains the frequent words.
    """
    broadcast_cache = spark.sparkContext.broadcast({})

    def lookup(words: pa.Array) -> pa.Array:
        cache = broadcast_cache.value
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary
        cached_words, results = cache.get("entries") or (
            unique_words[:0],
            function(unique_words[:0]),
        )
        positions = pc.index_in(cached_words, value_set=unique_words)
        result_indices = np.full(len(unique_words), -1)
        result_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(result_indices < 0)
        result_indices[misses] = len(cached_words) + np.arange(len(misses))
        results = pa.concat_arrays([results, function(unique_words.take(misses))])
        if cached_words.nbytes + results.nbytes <= CACHE_BYTES:
            cache["entries"] = (
                pa.concat_arrays([cached_words, unique_words.take(misses)]),
                results,
            )
        return results.take(result_indices).take(encoded.indices)

    return lookup


class Words(NamedTuple):
    """Tokenized texts. Words are byte ranges of ``content``, where a space follows each text."""

    content: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def array(self) -> pa.Array:
        return to_binary(
            self.content[self.content != SPACE],
            counts_to_offsets(self.ends - self.starts),
        )

    def hashes(self, lanes: int = 1) -> np.ndarray:
        """Return one or two independent 64-bit hashes of every word, with one row per lane."""
        encoded = self.array().dictionary_encode()
        digests = b"".join(
            map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(False))
        )
        by_lane = np.frombuffer(digests, "<u8").reshape(-1, 2).T[:lanes]
        return by_lane.take(encoded.indices.to_numpy(), axis=1)


def concat_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``texts`` with a space after each, and return the bytes and text offsets."""
    return from_binary(pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" "))


def split_words(texts: pa.Array, translation: bytes = PRESERVE_CASE) -> Words:
    content, offsets = concat_with_spaces(texts)
    content = np.frombuffer(content.tobytes().translate(translation), np.uint8)
    boundaries = np.flatnonzero(np.diff(content != SPACE, prepend=False))
    starts, ends = boundaries.reshape(-1, 2).T.copy()
    return Words(
        content, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets))
    )


def window_hashes(
    hashes: np.ndarray, word_counts: np.ndarray, window_counts: np.ndarray, width: int
) -> np.ndarray:
    """Hash the first ``window_counts`` sliding windows of ``width`` words in each text.

    Windows that extend past the end of their text are padded with a sentinel value.
    """
    starts = counts_to_offsets(word_counts + width - 1)
    ngram_hashes = np.zeros(starts[-1], np.uint64)
    ngram_hashes[concat_ranges(starts[:-1], word_counts)] = hashes
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        ngram_hashes = mix64(ngram_hashes[:-step] * GOLDEN_GAMMA + ngram_hashes[step:])
        current_width += step
    return ngram_hashes[concat_ranges(starts[:-1], window_counts)]
