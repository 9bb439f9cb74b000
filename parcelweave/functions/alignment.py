"""Affine-gap distance, which tolerates abbreviations: a run of missing characters costs only
slightly more than its length (Gotoh, J. Mol. Biol. 162, 1982).

Spark has no built-in equivalent, so it is implemented with vectorized Arrow UDFs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, bit_count, greatest, length, lit
from pyspark.sql.types import IntegerType, LongType

from parcelweave.functions import array_where

# Characters per chunk of pairs, sized so that the working arrays fit in the CPU cache.
_CHUNK_CHARACTERS = 100_000


@dataclass(frozen=True)
class GapCosts:
    """Penalties for a substitution, the first character of a gap, and each additional one."""

    substitution: int = 2
    gap_start: int = 2
    gap_extension: int = 1


def gap_cost(left: Column, right: Column, costs: GapCosts = GapCosts()) -> Column:
    """Return the minimum global alignment cost of two strings, or null if either is null."""

    @arrow_udf(IntegerType())
    def affine_gap(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return gap_costs(left_texts, right_texts, costs)

    return affine_gap(left, right)


def total_gap_cost(
    pairs: Sequence[tuple[Column, Column]], costs: GapCosts = GapCosts()
) -> Column:
    """Sum ``gap_cost`` over several string pairs, skipping pairs that contain a null.

    Equal strings have zero cost, so only unequal pairs are sent to Python, in a single UDF call.
    """

    @arrow_udf(IntegerType())
    def affine_gaps(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        pair_costs = gap_costs(lefts.flatten(), rights.flatten(), costs)
        totals = np.bincount(
            lefts.value_parent_indices(), weights=pair_costs, minlength=len(lefts)
        )
        return pa.array(totals.astype(np.int32))

    is_unequal = [left != right for left, right in pairs]
    return affine_gaps(*(array_where(texts, is_unequal) for texts in zip(*pairs)))


def normalize_by_length(cost: Column, left: Column, right: Column) -> Column:
    """Divide ``cost`` by the combined length of both strings."""
    return cost / greatest(length(left) + length(right), lit(1))


def gap_distance(left: Column, right: Column, costs: GapCosts = GapCosts()) -> Column:
    """Return ``gap_cost`` per character: 0 for equal strings and about 1 for unrelated ones."""
    return normalize_by_length(gap_cost(left, right, costs), left, right)


def letter_mask(text: Column) -> Column:
    """Return a bitmask over 32 character buckets: low bits mark presence, high bits repeats."""

    @arrow_udf(LongType())
    def letters(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        code_points, lengths = _code_points(encoded.dictionary)
        bucket_indices = (
            np.repeat(32 * np.arange(len(lengths)), lengths) + code_points % 32
        )
        counts = np.bincount(bucket_indices, minlength=32 * len(lengths)).reshape(
            -1, 32
        )
        masks = np.packbits(np.hstack([counts > 0, counts > 1]), bitorder="little")
        return pa.array(masks.view("<i8")).take(encoded.indices)

    return letters(text)


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the length of each string."""
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    )
    return code_points, pc.utf8_length(texts).to_numpy().astype(np.int64)


def least_gap_distance(left: Column, right: Column, masks: Sequence[Column]) -> Column:
    """Return a lower bound on default-cost ``gap_distance`` from each string's ``letter_mask``.

    Each unmatched character costs at least 1, and opening a gap costs 1 more.
    """
    length_diff = length(left) - length(right)
    diff_mask = masks[0].bitwiseXOR(masks[1])
    only_left, only_right = (bit_count(mask.bitwiseAND(diff_mask)) for mask in masks)
    unmatched = greatest(2 * only_left - length_diff, 2 * only_right + length_diff)
    cost = greatest(
        unmatched + (length_diff != 0).cast("int"), 2 * (left != right).cast("int")
    )
    return normalize_by_length(cost, left, right)


def gap_costs(
    lefts: pa.Array, rights: pa.Array, costs: GapCosts = GapCosts()
) -> pa.Array:
    """Compute ``gap_cost`` for a batch, aligning each distinct pair of unequal strings once."""
    is_unequal = pc.not_equal(lefts, rights)
    unequal_rows = np.flatnonzero(is_unequal.fill_null(False))
    encoded = pa.concat_arrays(
        [lefts.take(unequal_rows), rights.take(unequal_rows)]
    ).dictionary_encode()
    code_points, lengths = _code_points(encoded.dictionary)
    left, right = np.split(encoded.indices.to_numpy().astype(np.int64), 2)
    pair_keys, row_to_pair = np.unique(left * len(lengths) + right, return_inverse=True)
    left, right = np.divmod(pair_keys, max(len(lengths), 1))

    starts = np.cumsum(lengths) - lengths
    code_points = code_points.astype(np.min_scalar_type(code_points.max(initial=0)))

    def to_matrix(text_ids: np.ndarray) -> np.ndarray:
        indices = starts[text_ids] + np.arange(lengths[text_ids].max())[:, None]
        return code_points.take(indices, mode="clip")

    pair_costs = np.zeros(len(pair_keys), np.int32)
    for chunk in _chunk_by_length(lengths[left], lengths[right]):
        a, b = left[chunk], right[chunk]
        pair_costs[chunk] = _align(
            to_matrix(a), lengths[a], to_matrix(b), lengths[b], costs
        )
    results = np.zeros(len(lefts), np.int32)
    results[unequal_rows] = pair_costs[row_to_pair]
    return pa.array(results, mask=is_unequal.is_null().to_numpy(zero_copy_only=False))


def _chunk_by_length(left: np.ndarray, right: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket pairs by length so that short strings are not padded to the size of a long one."""
    total_lengths = left + right
    order = np.lexsort((left, total_lengths))
    size_class = np.frexp(total_lengths[order])[1]
    for bucket in np.split(order, np.flatnonzero(np.diff(size_class)) + 1):
        if len(bucket):
            num_chunks = min(
                len(bucket), 1 + total_lengths[bucket].sum() // _CHUNK_CHARACTERS
            )
            yield from np.array_split(bucket, num_chunks)


def _align(
    a: np.ndarray,
    a_lengths: np.ndarray,
    b: np.ndarray,
    b_lengths: np.ndarray,
    costs: GapCosts,
) -> np.ndarray:
    """Return the alignment costs of the strings in corresponding columns of ``a`` and ``b``.

    Cells on an anti-diagonal of the cost matrix are independent, so the matrix is filled one
    diagonal at a time, vectorized across all pairs. Arrays are indexed by position in ``a``.
    """
    (height, num_pairs), width = a.shape, len(b)
    max_penalty = max(costs.substitution, costs.gap_start, costs.gap_extension)
    sentinel_cost = max_penalty * (height + width)
    dtype = np.min_scalar_type(sentinel_cost + max_penalty).type
    prev2, prev, current = np.zeros((3, height + 1, num_pairs), dtype)
    deletion, insertion = np.full((2, height + 1, num_pairs), sentinel_cost, dtype)
    last_diagonal = a_lengths + b_lengths
    results = np.zeros(num_pairs, np.int32)
    for diagonal in range(1, last_diagonal.max() + 1):
        first = max(1, diagonal - width)
        last = min(height, diagonal - 1)
        rows = slice(first, last + 1)
        prev_rows = slice(first - 1, last)
        is_mismatch = a[prev_rows] != b[diagonal - last - 1 : diagonal - first][::-1]
        deletion[rows] = np.minimum(
            deletion[prev_rows] + costs.gap_extension, prev[prev_rows] + costs.gap_start
        )
        insertion[rows] = np.minimum(
            insertion[rows] + costs.gap_extension, prev[rows] + costs.gap_start
        )
        substitution = prev2[prev_rows] + is_mismatch * dtype(costs.substitution)
        np.minimum(
            np.minimum(deletion[rows], insertion[rows]), substitution, out=current[rows]
        )
        current[0] = costs.gap_start + (diagonal - 1) * costs.gap_extension
        if diagonal <= height:
            current[diagonal] = current[0]
        finished = np.flatnonzero(last_diagonal == diagonal)
        results[finished] = current[a_lengths[finished], finished]
        prev2, prev, current = prev, current, prev2
    return results
