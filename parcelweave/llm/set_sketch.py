"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", VLDB 2021).

Each element generates increasing, exponentially spaced points, each assigned to a random register.
A register stores the quantized negative logarithm of its minimum point. Sketches therefore merge by
element-wise maximum, and the fraction of equal registers approximates the Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np

from parcelweave.functions.arrays import parent_indices, batch_slices
from parcelweave.llm.hashing import GOLDEN_GAMMA, mix64

# Likelihood-ratio threshold: reject a similarity a million times less likely than the best estimate.
_LOG_LIKELIHOOD_GAP = math.log(1e6)
_POINTS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SetSketch:
    """Builds sketches of ``size`` 16-bit registers, quantized with logarithm base ``base``."""

    size: int
    base: float = 1.001
    rate: float = 20.0

    def of(self, elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a register row per set from flattened 64-bit ``elements`` and per-set ``counts``."""
        sketches = np.zeros((len(counts), self.size), np.uint16)
        set_ids = parent_indices(counts)
        points_to_fill = int(self.size * (math.log(self.size) + 3))
        for batch in batch_slices(
            1 + points_to_fill // counts[set_ids], _POINTS_PER_BATCH
        ):
            rows = slice(set_ids[batch][0], set_ids[batch][-1] + 1)
            partial_sketches = self._sketch(
                elements[batch], set_ids[batch] - rows.start
            )
            sketches[rows] = self.merge(sketches[rows], partial_sketches)
        return sketches

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the sketch of the union of two sets."""
        return np.maximum(left, right)

    def compare(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_count: np.ndarray,
        right_count: np.ndarray,
    ) -> "JointLikelihood":
        """Return the joint likelihood for pairs of sketches with known set cardinalities."""
        left_fraction = left_count / (left_count + right_count)
        return JointLikelihood(
            self, (left > right).sum(-1), (left < right).sum(-1), left_fraction
        )

    def _sketch(self, elements: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Sketch one batch, sampling each element until it can lower no minimum of its set."""
        minima = np.full((set_ids[-1] + 1, self.size), np.inf)
        last_points, n_draws = np.zeros(len(elements)), 0
        while len(elements):
            draw_indices = np.arange(
                n_draws + 1, n_draws + 2 + n_draws // 2, dtype=np.uint64
            )
            bits = mix64(elements + GOLDEN_GAMMA * draw_indices[:, None]).view(np.int64)
            uniform = ((bits >> 24) + (2**39 + 0.5)) / 2**40
            points = last_points - np.log(uniform).cumsum(axis=0)
            flat_indices = set_ids * self.size + ((bits & 0xFFFFFF) * self.size >> 24)
            np.minimum.at(minima.reshape(-1), flat_indices.ravel(), points.ravel())
            active = points[-1] < minima.max(axis=1)[set_ids]
            elements = elements[active]
            set_ids = set_ids[active]
            last_points = points[-1][active]
            n_draws += len(draw_indices)
        registers = 1 - np.log(minima / (self.rate * self.size)) / math.log(self.base)
        return registers.clip(0, 2**16 - 1).astype(np.uint16)


@dataclass(frozen=True)
class JointLikelihood:
    """Jaccard similarity likelihood, from the number of ``higher`` and ``lower`` registers in the
    left sketch and the left set's ``share`` of the summed cardinalities."""

    sketch: SetSketch
    higher: np.ndarray
    lower: np.ndarray
    share: np.ndarray

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood Jaccard similarity (closed form for a base near 1)."""
        size = self.sketch.size
        share_product = self.share * (1 - self.share)
        left = self.share**2 * (size - self.higher)
        right = (1 - self.share) ** 2 * (size - self.lower)
        root = np.sqrt(
            (left - right) ** 2 + 4 * self.higher * self.lower * share_product**2
        )
        return (left + right - root) / (2 * size * share_product)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        base, share = self.sketch.base, self.share
        p_higher, p_lower = (
            -np.log1p((other_share * similarity - own_share) * (base - 1) / base)
            / math.log(base)
            for own_share, other_share in ((share, 1 - share), (1 - share, share))
        )
        counts = self.higher, self.lower, self.sketch.size - self.higher - self.lower
        probabilities = np.maximum([p_higher, p_lower, 1 - p_higher - p_lower], 1e-12)
        return (counts * np.log(probabilities)).sum(axis=0)

    def allows(self, threshold: float) -> np.ndarray:
        """Return a mask of the pairs whose similarity could plausibly reach ``threshold``."""
        min_share = np.minimum(self.share, 1 - self.share)
        size_mask = min_share / (1 - min_share) > threshold - 1e-9
        best_loglik = self.log_likelihood(np.minimum(self.estimate(), threshold))
        return size_mask & (
            best_loglik - self.log_likelihood(threshold) < _LOG_LIKELIHOOD_GAP
        )
