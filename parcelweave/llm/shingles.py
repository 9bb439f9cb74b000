"""Near-duplicate detection on word shingles: LSH, sketch filtering and exact Jaccard similarity."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from parcelweave.functions import arrays
from parcelweave.llm.hashing import GOLDEN_GAMMA, mix64
from parcelweave.llm.set_sketch import SetSketch
from parcelweave.llm.words import LOWER_CASE, split_words, window_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. ``percent`` is the Jaccard threshold for near-duplicates.

    The default bands have a false negative rate of 5e-6 at 80% similarity and near zero at 90%. For
    billions of documents, 64 bands of 8 give comparable recall with far fewer false positives.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_registers: int = 6

    def __post_init__(self):
        if min(self.shingle_words, self.percent, self.bands, self.band_registers) < 1:
            raise ValueError(f"all settings must be positive: {self}")

    @property
    def sketch(self) -> SetSketch:
        return SetSketch(self.bands * self.band_registers)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and per-text counts."""
    words = split_words(texts, LOWER_CASE)
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = window_hashes(words.hashes()[0], words.counts, shingle_counts, width)
    offsets = arrays.counts_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct = np.flatnonzero(
        arrays.run_start_mask(shingles, arrays.parent_indices(shingle_counts))
    )
    return shingles[distinct], np.diff(np.searchsorted(distinct, offsets))


class ShingleSets(NamedTuple):
    """Shingle sets, sketches and per-band LSH buckets for a batch of texts."""

    likeness: SimilarityConfig
    shingles: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    registers: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, config: SimilarityConfig) -> Self:
        shingles, sizes = hash_shingles(texts, config.shingle_words)
        registers = config.sketch.of(shingles, sizes)
        buckets = np.arange(1, config.bands + 1, dtype=np.uint64)
        for register_per_band in np.split(registers, config.band_registers, axis=1):
            buckets = mix64(buckets * GOLDEN_GAMMA + register_per_band)
        starts = arrays.counts_to_offsets(sizes)[:-1]
        return cls(config, shingles, starts, sizes, registers, buckets.view(np.int64))

    def digests(self) -> np.ndarray:
        """Return a 128-bit fingerprint per set, for detecting identical sets."""
        digests = np.zeros((2, len(self.sizes)), np.uint64)
        set_ids = arrays.parent_indices(self.sizes)
        np.add.at(digests[0], set_ids, self.shingles)
        np.add.at(digests[1], set_ids, mix64(self.shingles))
        return digests.T

    def linked(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that are near-duplicates of the set at index ``query``.

        A match must share an LSH bucket, pass the sketch filter and meet the exact Jaccard threshold.
        """
        size = self.sizes[query]
        percent = self.likeness.percent
        candidates = candidates[
            (self.buckets[candidates] == self.buckets[query]).any(axis=1)
        ]
        if not len(candidates):
            return candidates
        registers = self.registers[query], self.registers[candidates]
        likelihood = self.likeness.sketch.compare(
            *registers, size, self.sizes[candidates]
        )
        candidates = candidates[likelihood.allows(percent / 100)]
        query_hashes = self.shingles[self.starts[query] :][:size]
        sizes = self.sizes[candidates]
        candidate_hashes = self.shingles[
            arrays.concat_ranges(self.starts[candidates], sizes)
        ]
        is_shared = (
            query_hashes.take(
                np.searchsorted(query_hashes, candidate_hashes), mode="clip"
            )
            == candidate_hashes
        )
        overlap = np.bincount(
            arrays.parent_indices(sizes)[is_shared], minlength=len(candidates)
        )
        return candidates[100 * overlap >= percent * (size + sizes - overlap)]
