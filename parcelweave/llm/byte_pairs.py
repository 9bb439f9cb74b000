"""Byte-level byte-pair encoding (BPE) and decoding using a table of merge ranks.

A pre-token starts as single bytes, and the adjacent pair with the lowest rank is merged until no
mergeable pair remains. Rescanning for that pair takes quadratic time on a long pre-token, such as a
line of one repeated character or a text without spaces. A bucket queue by rank avoids the rescan.
"""

import base64
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from parcelweave.functions.arrays import (
    from_binary,
    null_unless,
    counts_to_offsets,
    batch_slices,
    to_binary,
)
from parcelweave.llm.columns import valid_text, with_fields
from parcelweave.llm.segments import (
    SPLIT_PATTERN,
    make_segmented_encoder,
    read_vocabulary,
)
from parcelweave.llm.words import BATCH_BYTES, ArrayFunction, map_texts

RANKS_FILE = "byte_bpe_50k.tiktoken"

Ranks = Mapping[bytes, int]


def read_ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """Read Base64 tokens and their ranks, by default from ``RANKS_FILE`` in ``$TOKENIZER_DIR``."""
    fields = read_vocabulary(spark, path, RANKS_FILE).split()
    return dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )


def encode_documents(
    documents: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Add the token ``ids`` of each full text, encoding each match of ``pattern`` separately.

    With ``round_trip``, the same tasks also add the bytes ``decoded`` from those ids. There are no
    special tokens. Null and empty texts have no ids, and rank ties merge leftmost first. Rows are
    encoded independently with no shuffle, so document ids and duplicate rows have no effect.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    encode, decode = _make_encoder(ranks, pattern), _make_decoder(ranks)
    if pattern == SPLIT_PATTERN:
        encode = make_segmented_encoder(documents.sparkSession, encode)
    if not round_trip:
        return documents.withColumn(
            "ids", map_texts(encode, valid_text(), "array<int>")
        )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

    round_trip_col = map_texts(
        encode_and_decode, valid_text(), "ids array<int>, decoded binary"
    )
    return with_fields(documents, round_trip_col)


def decode_documents(documents: DataFrame, ranks: Ranks) -> DataFrame:
    """Add the bytes ``decoded`` from ``ids``, null if ``ids`` is null or has a null or unknown id.

    The output is binary because a slice of a text's ids may end in the middle of a character.
    """
    decode = _make_decoder(ranks)

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for batch_slice in batch_slices(_lengths(ids), BATCH_BYTES):
                yield decode(ids[batch_slice])

    return documents.withColumn("decoded", decode_batches("ids"))


class RankQueue:
    """A bucket priority queue of positions, ordered by lowest rank and then leftmost position.

    A three-level bitmap tracks the non-empty buckets: each bit of ``leaves`` represents a rank, and
    each bit of a higher level represents a 64-bit word of the level below.
    """

    def __init__(self, max_rank: int):
        self.buckets: dict[int, list[int]] = {}
        self.leaves = [0] * ((max_rank >> 6) + 1)
        self.branches = [0] * ((max_rank >> 12) + 1)
        self.root = 0

    def push(self, rank: int, position: int) -> None:
        if rank in self.buckets:
            heappush(self.buckets[rank], position)
            return
        self.buckets[rank] = [position]
        self.leaves[rank >> 6] |= 1 << (rank & 63)
        self.branches[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.root |= 1 << (rank >> 12)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop ``(rank, position)`` pairs until empty, including those pushed during iteration."""
        buckets = self.buckets
        leaves = self.leaves
        branches = self.branches
        while root := self.root:
            # ``bits & -bits`` isolates the lowest set bit, and ``bits & bits - 1`` clears it.
            branch = (root & -root).bit_length() - 1
            branch_bits = branches[branch]
            leaf = (branch << 6) + (branch_bits & -branch_bits).bit_length() - 1
            leaf_bits = leaves[leaf]
            rank = (leaf << 6) + (leaf_bits & -leaf_bits).bit_length() - 1
            position = heappop(buckets[rank])
            if not buckets[rank]:
                del buckets[rank]
                leaves[leaf] = leaf_bits & leaf_bits - 1
                if not leaves[leaf]:
                    branches[branch] = branch_bits & branch_bits - 1
                    if not branches[branch]:
                        self.root = root & root - 1
            yield rank, position


def merge_bytes(pretoken: bytes, ranks: Ranks, queue: RankQueue) -> list[int]:
    """Encode one pre-token as token ids. ``queue`` must be empty, and is empty again on return."""
    if pretoken in ranks:
        return [ranks[pretoken]]
    size = len(pretoken)
    # Tokens form a doubly linked list indexed by start offset. ``pair_ranks`` holds the rank of
    # merging each token with the next.
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    pair_ranks = [
        ranks.get(pretoken[start : start + 2]) for start in range(size - 1)
    ] + [None]
    for start, rank in enumerate(pair_ranks):
        if rank is not None:
            queue.push(rank, start)
    for rank, start in queue.drain():
        if pair_ranks[start] != rank:
            continue
        next_start = next_pos[start]
        end = next_pos[start] = next_pos[next_start]
        prev_pos[end] = start
        pair_ranks[start] = pair_ranks[next_start] = None
        for left, right in ((prev_pos[start], end), (start, next_pos[end])):
            if left >= 0 and right <= size:
                pair_ranks[left] = new_rank = ranks.get(pretoken[left:right])
                if new_rank is not None:
                    queue.push(new_rank, left)
    ids, start = [], 0
    while start < size:
        ids.append(ranks[pretoken[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def _make_encoder(ranks: Ranks, pattern: str) -> ArrayFunction:
    splitter = regex.compile(pattern)
    max_rank = max(ranks.values())

    def encode(texts: pa.Array) -> pa.Array:
        queue = RankQueue(max_rank)
        ids = [
            [
                token
                for match in splitter.finditer(text.decode())
                for token in merge_bytes(match[0].encode(), ranks, queue)
            ]
            for text in texts.to_numpy(False)
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    return encode


def _make_decoder(ranks: Ranks) -> ArrayFunction:
    token_by_rank = {rank: token for token, rank in ranks.items()}
    unknown_id = max(token_by_rank) + 1
    vocab = pa.array(map(token_by_rank.get, range(unknown_id + 1)), pa.binary())

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        offsets = counts_to_offsets(_lengths(id_lists))
        tokens = vocab.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        valid = id_lists.is_valid().to_numpy(False, writable=True)
        unknown_indices = (
            pc.indices_nonzero(tokens.is_null()).to_numpy().astype(np.int64)
        )
        valid[np.searchsorted(offsets, unknown_indices, "right") - 1] = False
        buffer, byte_offsets = from_binary(tokens)
        return null_unless(valid, to_binary(buffer, byte_offsets[offsets]))

    return decode


def _lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
