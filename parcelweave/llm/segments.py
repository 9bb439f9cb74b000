"""Split texts into segments that a byte-level tokenizer can encode independently.

Most segments repeat, so each is encoded once and cached. The token ids match those of the full
text as long as no ``SPLIT_PATTERN`` match crosses a segment boundary or depends on text beyond it.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from parcelweave.functions.arrays import from_binary, to_binary, to_lists
from parcelweave.llm.words import ArrayFunction, memoized
from parcelweave.sources.files import read_text

# Pre-tokenization pattern of GPT-2 and the vocabularies derived from it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> str:
    """Read ``path`` if given, otherwise ``default_name`` from the local ``$TOKENIZER_DIR``."""
    if path:
        return read_text(spark, path)
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], default_name), encoding="utf-8"
    ) as file:
        return file.read()


def make_segmented_encoder(spark: SparkSession, encode: ArrayFunction) -> ArrayFunction:
    """Add per-segment caching to ``encode``, which must pre-tokenize with ``SPLIT_PATTERN``."""
    encode_segments = memoized(spark, encode)

    def encode_texts(texts: pa.Array) -> pa.Array:
        content, offsets = from_binary(texts)
        is_boundary = np.append(safe_split_mask(content), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = encode_segments(to_binary(content, boundaries))
        return to_lists(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    return encode_texts


def safe_split_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes at which a new segment can safely start.

    These are spaces or newlines after a visible character, and commas or periods after an ASCII
    letter.
    """
    previous = np.roll(content, 1)
    after_visible = previous > ord(" ")
    non_ascii = np.flatnonzero(previous >= 0x80)
    after_visible[non_ascii] = ~np.isin(
        content.take(non_ascii - 2, mode="wrap"), _WIDE_SPACE_BYTES
    )
    lowercased = previous | 0x20
    after_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_space = (content == ord(" ")) | (content == ord("\n"))
    is_punctuation = (content == ord(",")) | (content == ord("."))
    return is_space & after_visible | is_punctuation & after_letter
