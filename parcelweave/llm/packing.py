"""Tokenize documents and pack them into training sequences with little padding.

Each document is split into pieces: full windows and a remainder. Only the histogram of piece
lengths is collected to the driver to build the packing plan. Each piece is then assigned a slot by
its index among pieces of the same length. Token ids are stored as little-endian unsigned 32-bit
integers in a binary column, readable with ``numpy.frombuffer(ids, "<u4")``.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from parcelweave.functions.arrays import to_binary
from parcelweave.llm.columns import valid_text
from parcelweave.llm.packing_plan import Slots, plan_slots
from parcelweave.llm.segments import make_segmented_encoder, read_vocabulary
from parcelweave.llm.words import ArrayFunction, map_texts
from parcelweave.sources.scratch import materialize
from parcelweave.sources.tables import create_local_df

TOKENIZER_FILE = "byte_bpe_50k.json"
WINDOW_TOKENS = 1024
END_ID = 0
MAX_PADDING = 0.05
_ID_BYTES = 4
# The tokenizers library uses about 1 KB of memory per text in a call, however short the text.
_TEXTS_PER_CALL = 4096
# Pieces are numbered in stripes (salted partitions) to avoid skew, as most may share one length.
_MIN_STRIPES, _STRIPE_PIECES = 256, 20_000
_PIECE_COLUMNS = ("doc_id", "start", "doc_tokens", "ids")


def tokenize_documents(
    documents: DataFrame, tokenizer_file: str | None = None, end_id: int = END_ID
) -> DataFrame:
    """Add the token ``ids`` of each text, followed by ``end_id``. Null texts get only ``end_id``.

    ``tokenizer_file`` is a ``tokenizers`` library file, by default ``TOKENIZER_FILE`` in
    ``$TOKENIZER_DIR``. No special tokens are added, and nothing is truncated or padded.
    """
    spark = documents.sparkSession
    encode = _make_encoder(
        spark, read_vocabulary(spark, tokenizer_file, TOKENIZER_FILE)
    )

    def encode_with_end_id(texts: pa.Array) -> pa.Array:
        id_lists = encode(texts)
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id).astype("<u4")
        return to_binary(ids, offsets + np.arange(len(offsets)))

    return documents.withColumn(
        "ids", map_texts(encode_with_end_id, valid_text(), "binary")
    )


def pack_documents(
    tokenized: DataFrame, window: int = WINDOW_TOKENS, max_padding: float = MAX_PADDING
) -> DataFrame:
    """Split the ``ids`` from ``tokenize_documents`` into pieces and assign each to a sequence.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``ids``, and its ``offset`` in sequence ``sequence_id``. Sequences are
    numbered from 0 and filled without gaps. In all but the last, the padding fraction is at most
    ``max_padding``; a remainder is split once more only when needed to meet that limit.

    Every token belongs to exactly one piece, regardless of text length. Duplicate rows and rows
    with a null ``doc_id`` are packed like any other. Pieces of equal length are placed by a hash of
    their source and content, so partitioning does not affect the result. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one token")
    pieces = materialize(
        _with_piece_ids(_split_into_windows(tokenized, window)), compression="zstd"
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    # The plan has only a few rows per length, regardless of corpus size.
    schema = ", ".join(f"{name} long" for name in Slots._fields)
    slots = create_local_df(
        tokenized.sparkSession, plan_slots(histogram, max_padding), schema
    )
    numbered = _number_by_length(
        pieces, max(_MIN_STRIPES, int(histogram.max()) // _STRIPE_PIECES)
    )
    assigned = (
        numbered.join(F.broadcast(slots), "length")
        .withColumn("nth", col("number") - col("first"))
        .where("nth >= 0 AND nth < count")
        .withColumn(
            "at",
            expr(f"position + nth DIV abreast * {window} + nth % abreast * length"),
        )
    )
    return _split_at_sequence_boundaries(assigned, window)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to each piece from ``pack_documents``."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW_TOKENS, pad_id: int = END_ID
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into one row per ``sequence_id``.

    ``ids`` is padded to the window size, unless ``n_tokens`` is a power of two and so fits a
    shorter batch. ``pieces`` records the document boundaries needed for attention masks.
    """
    fields = "offset", "length", "doc_id", "start"
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(*fields, "ids"))).alias("parts"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(window - col("n_tokens"))
    pad_hex = lit(pad_id.to_bytes(_ID_BYTES, "little").hex())
    content = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        concat(content, unhex(repeat(pad_hex, pad_length.cast("int")))).alias("ids"),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _make_encoder(spark: SparkSession, definition: str) -> ArrayFunction:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast = spark.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            strings = (
                texts[start : start + _TEXTS_PER_CALL].cast(pa.string()).to_numpy(False)
            )
            encodings = broadcast.value.encode_batch_fast(
                list(strings), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)

    return (
        make_segmented_encoder(spark, encode)
        if _supports_segment_encoding(json.loads(definition))
        else encode
    )


def _supports_segment_encoding(definition: dict) -> bool:
    """Check that a tokenizer splits only on ``SPLIT_PATTERN`` and no added token spans segments."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or set(token["content"]) & set(" \n,.")
            for token in definition.get("added_tokens", ())
        )
    )


def _slice_ids(start: Column, length: Column) -> Column:
    byte_pos = (start * _ID_BYTES + 1).cast("int")
    n_bytes = (length * _ID_BYTES).cast("int")
    return substring("ids", byte_pos, n_bytes).alias("ids")


def _split_into_windows(tokenized: DataFrame, window: int) -> DataFrame:
    n_tokens = col("doc_tokens")
    start = col("start")
    length = least(n_tokens - start, lit(window))
    return (
        tokenized.select(
            "doc_id", "ids", expr(f"length(ids) DIV {_ID_BYTES} AS doc_tokens")
        )
        .where(n_tokens > 0)
        .withColumn("start", explode(sequence(lit(0), n_tokens - 1, lit(window))))
        .select(
            "doc_id", start, length.alias("length"), n_tokens, _slice_ids(start, length)
        )
    )


def _with_piece_ids(pieces: DataFrame) -> DataFrame:
    """Add an ``origin`` hash shared only by duplicate pieces, and a unique ``serial`` id."""
    piece_hash = xxhash64(*_PIECE_COLUMNS)
    row_id = monotonically_increasing_id()
    return pieces.withColumns({"origin": piece_hash, "serial": row_id})


def _striped(pieces: DataFrame, stripes: int) -> DataFrame:
    """Add a ``stripe`` salt. Heavily duplicated pieces get their own stripes, keyed by ``heap``."""
    hot_counts = pieces.groupBy("origin").count().where(col("count") > _STRIPE_PIECES)
    hot_keys = hot_counts.select(
        "origin", ceil(col("count") / _STRIPE_PIECES).alias("own_stripes")
    )
    hot_key_salt = pmod(xxhash64("serial"), "own_stripes")
    return pieces.join(materialize(hot_keys), "origin", "left").select(
        *_PIECE_COLUMNS,
        "length",
        when(hot_key_salt.isNotNull(), col("origin")).otherwise(0).alias("heap"),
        coalesce(hot_key_salt, pmod("origin", lit(stripes))).alias("stripe"),
    )


def _number_by_length(pieces: DataFrame, stripes: int) -> DataFrame:
    """Add ``number``, a contiguous zero-based index among pieces of the same length."""
    striped = _striped(pieces, stripes)
    stripe_key = ["length", "heap", "stripe"]
    offset = F.sum("count").over(
        Window.partitionBy("length").orderBy(stripe_key)
    ) - col("count")
    offsets = (
        striped.groupBy(stripe_key).count().select(*stripe_key, offset.alias("earlier"))
    )
    stripe_window = Window.partitionBy(stripe_key).orderBy(*_PIECE_COLUMNS)
    return (
        striped.withColumn("number", row_number().over(stripe_window) - 1)
        .join(offsets, stripe_key)
        .withColumn("number", col("earlier") + col("number"))
    )


def _split_at_sequence_boundaries(assigned: DataFrame, window: int) -> DataFrame:
    """Map global position ``at`` to a sequence and offset, splitting pieces at sequence ends."""
    position = col("at")
    sequence_start = col("sequence_id") * window
    sequence_ids = expr(f"sequence(at DIV {window}, (at + length - 1) DIV {window})")
    piece_start = greatest(position, sequence_start)
    length = least(position + col("length"), sequence_start + window) - piece_start
    return assigned.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        (col("start") + piece_start - position).alias("start"),
        length.alias("length"),
        _slice_ids(piece_start - position, length),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
    )
