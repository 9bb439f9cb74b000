"""A support vector machine on words, with a subsequence string kernel.

The kernel scores two words by their shared character subsequences, down-weighting those with
gaps (Lodhi et al., "Text Classification using String Kernels", JMLR 2002). The kernel matrix is
approximated from its columns for a few landmarks (Williams and Seeger, "Using the Nyström Method to
Speed Up Kernel Machines", NIPS 2000), reducing training to a small linear problem. A landmark is a
word vector or the sum of several, so a few landmarks can cover any number of words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelweave.functions import arrays
from parcelweave.llm.hashing import mix64
from parcelweave.llm.sparse import SparseRows

SUBSEQUENCE_LENGTHS = (3, 4)
# Weight decay per skipped character. Subsequences that skip more than MAX_SKIPPED are ignored.
DECAY, MAX_SKIPPED = 0.8, 2
_FEATURE_BITS = 22
_SKIP_BITS = MAX_SKIPPED.bit_length()
_BYTES_PER_BATCH = 8192
_ROWS_PER_BATCH = 8192
_NEWTON_STEPS = 30


def subsequence_vectors(words: pa.Array) -> SparseRows:
    """Return an L2-normalized feature vector per word, whose dot products are the kernel values.

    Each word is padded with start and end markers, which count as characters.
    """
    padded = pc.binary_join_element_wise("\x02", words, "\x03", "")
    utf32_bytes = arrays.from_binary(padded)[0].tobytes().decode().encode("utf-32-le")
    code_points = np.frombuffer(utf32_bytes, "<u4").astype(np.uint64)
    lengths = pc.utf8_length(padded).to_numpy()
    word_ids = arrays.parent_indices(lengths)
    remaining = arrays.counts_to_offsets(lengths)[1:][word_ids] - np.arange(
        len(word_ids)
    )
    pos_hashes = [
        mix64(code_points + (pos << 32)) for pos in range(max(SUBSEQUENCE_LENGTHS))
    ]
    pos_hashes = [
        (hashes >> 64 - _FEATURE_BITS << _SKIP_BITS).view(np.int64)
        for hashes in pos_hashes
    ]
    base_keys = word_ids << _FEATURE_BITS + _SKIP_BITS | pos_hashes[0]
    key_arrays = []
    for length in SUBSEQUENCE_LENGTHS:
        for offsets in combinations(range(1, length + MAX_SKIPPED), length - 1):
            keys = base_keys[: -offsets[-1]] | offsets[-1] + 1 - length
            for hashes, offset in zip(pos_hashes[1:], offsets):
                keys ^= hashes[offset : offset + len(keys)]
            key_arrays.append(keys[remaining[: len(keys)] > offsets[-1]])
    keys = np.sort(np.concatenate(key_arrays))
    cells = keys >> _SKIP_BITS
    weights = DECAY ** np.arange(MAX_SKIPPED + 1)
    run_starts = arrays.run_start_mask(cells)
    values = np.bincount(run_starts.cumsum() - 1, weights[keys & (1 << _SKIP_BITS) - 1])
    rows = cells[run_starts] >> _FEATURE_BITS
    columns = cells[run_starts] & (1 << _FEATURE_BITS) - 1
    return SparseRows(len(words), rows, columns, values).normalized()


def _iter_vector_batches(words: pa.Array) -> Iterator[SparseRows]:
    for batch in arrays.batch_slices(
        pc.binary_length(words).to_numpy() + 2, _BYTES_PER_BATCH
    ):
        yield subsequence_vectors(words[batch])


def kernel_matrix(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Return the kernel similarity, in [0, 1], of each word to each landmark."""
    basis = subsequence_vectors(pa.array(landmarks, pa.string()))
    return np.concatenate(
        [rows.dot(basis) for rows in _iter_vector_batches(pa.array(words, pa.string()))]
    )


def _sum_group_vectors(groups: Sequence[Sequence[str]]) -> SparseRows:
    """Sum the word vectors within each group."""
    vectors = subsequence_vectors(
        pa.array([word for group in groups for word in group], pa.string())
    )
    group_ids = arrays.parent_indices(list(map(len, groups)))[vectors.row]
    cells, inverse = np.unique(
        group_ids << _FEATURE_BITS | vectors.column, return_inverse=True
    )
    rows = cells >> _FEATURE_BITS
    columns = cells & (1 << _FEATURE_BITS) - 1
    return SparseRows(len(groups), rows, columns, np.bincount(inverse, vectors.value))


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM whose margin is ``bias`` plus a weighted sum of landmark kernel values."""

    landmarks: Sequence[str]
    weights: Sequence[float]
    bias: float

    @classmethod
    def fit(
        cls,
        words: Sequence[str],
        signs: np.ndarray,
        costs: np.ndarray,
        landmarks: Sequence[Sequence[str]],
    ) -> Self:
        """Fit by minimizing the L2-regularized squared hinge loss, weighted per word by ``costs``.

        Each entry in ``landmarks`` is a group of words that share one weight.
        """
        basis = _sum_group_vectors(landmarks)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.dot(basis))
        whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )
        features = np.ones((len(words), whitening.shape[1] + 1))
        offset = 0
        for rows in _iter_vector_batches(pa.array(words, pa.string())):
            features[offset : offset + rows.height, :-1] = rows.dot(basis) @ whitening
            offset += rows.height
        features *= signs[:, None]
        solution = _minimize_squared_hinge(features, costs)
        weights = np.repeat(
            whitening @ solution[:-1], list(map(len, landmarks))
        ).tolist()
        return cls(
            [word for group in landmarks for word in group],
            weights,
            float(solution[-1]),
        )

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return the margin of each word.

        Landmarks are summed into one weight vector, so the per-word cost is independent of their count.
        """
        basis = subsequence_vectors(pa.array(self.landmarks, pa.string()))
        weighted_values = basis.value * np.asarray(self.weights)[basis.row]
        primal_weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        np.add.at(primal_weights, basis.column, weighted_values.astype(np.float32))
        batch_scores = (
            np.bincount(rows.row, rows.value * primal_weights[rows.column], rows.height)
            for rows in _iter_vector_batches(words)
        )
        return np.concatenate([[], *batch_scores]) + self.bias


def _minimize_squared_hinge(
    signed_features: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve the primal SVM problem with Newton's method (Keerthi and DeCoste, JMLR 2005)."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(_NEWTON_STEPS):
        active = np.flatnonzero(signed_features @ weights < 1)
        previous_loss = loss(weights)
        hessian = np.eye(len(weights))
        rhs = np.zeros(len(weights))
        for batch in np.split(
            active, range(_ROWS_PER_BATCH, len(active), _ROWS_PER_BATCH)
        ):
            scale = np.sqrt(costs[batch])
            rows = signed_features[batch] * scale[:, None]
            hessian += rows.T @ rows
            rhs += scale @ rows
        step = np.linalg.solve(hessian, rhs) - weights
        weights = min((weights + step / 2**halvings for halvings in range(6)), key=loss)
        if loss(weights) > previous_loss * (1 - 1e-3):
            break
    return weights
