"""Plan sequence packing using only a histogram of chunk lengths.

Implements non-negative least-squares histogram packing (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). The cost depends on the sequence length, not the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

# The solver stops once the summed residual of every combination is below this many chunks.
_TOLERANCE = 0.5
_STEPS_PER_LENGTH = 4


class Layout(NamedTuple):
    """A packing pattern of chunk ``lengths``, used ``repeats`` times, with ``room`` free tokens."""

    room: int
    lengths: tuple[int, ...]
    repeats: int


class Slots(NamedTuple):
    """Output positions for ``count`` chunks of one length, from index ``first`` within that length.

    The first chunk starts at the global token offset ``position``. Each sequence holds ``abreast``
    consecutive chunks, after which placement continues at the same offset in the next sequence.
    """

    length: int
    first: int
    count: int
    position: int
    abreast: int


def plan_slots(histogram: np.ndarray, max_padding: float) -> list[Slots]:
    """Pack ``histogram[n]`` chunks of each length ``n`` into sequences of ``len(histogram) - 1``.

    If a layout's padding fraction would exceed ``max_padding``, its chunks are instead concatenated
    after all other chunks and may cross sequence boundaries.
    """
    seq_len = len(histogram) - 1
    exact_layouts, residual = fit_layouts(histogram)
    slots, assigned, position = [], Counter(), 0
    for layout in exact_layouts + best_fit_layouts(residual):
        if layout.room > max_padding * seq_len:
            continue
        start = position
        for length, per_seq in Counter(layout.lengths).items():
            slots.append(
                Slots(
                    length, assigned[length], per_seq * layout.repeats, start, per_seq
                )
            )
            assigned[length] += per_seq * layout.repeats
            start += per_seq * length
        position += layout.repeats * seq_len
    for length in range(seq_len, 0, -1):
        if count := int(histogram[length]) - assigned[length]:
            slots.append(Slots(length, assigned[length], count, position, count))
            position += count * length
    return slots


def exact_combinations(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that exactly fill a sequence.

    Each column is one combination, padded with zeros.
    """
    seq_len = len(histogram) - 1
    observed = histogram > 0
    observed[0] = True
    shortest, middle = np.meshgrid(
        *(np.flatnonzero(observed[: seq_len // n + 1]) for n in (3, 2))
    )
    longest = seq_len - shortest - middle
    return np.stack([longest, middle, shortest])[
        :, (shortest <= middle) & (middle <= longest) & observed[longest]
    ].copy()


def fit_layouts(histogram: np.ndarray) -> tuple[list[Layout], np.ndarray]:
    """Return padding-free layouts from the rounded NNLS solution, and the residual histogram."""
    combinations = exact_combinations(histogram)
    solution = solve_repeats(combinations, histogram)
    layouts, residual = [], histogram.copy()
    for column in sorted(
        np.flatnonzero(solution >= 0.5), key=lambda column: -solution[column]
    ):
        lengths = tuple(int(length) for length in combinations[:, column] if length)
        available = min(
            int(residual[length]) // lengths.count(length) for length in lengths
        )
        if repeats := min(round(solution[column]), available):
            np.subtract.at(residual, list(lengths), repeats)
            layouts.append(Layout(0, lengths, repeats))
    return layouts, residual


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit each combination's repeat count to the histogram by non-negative least squares (NNLS).

    The Lawson-Hanson active-set method selects no more combinations than there are lengths, so the
    rounding error is small. The matrix has three entries per column and is never materialized.
    """
    solution = np.zeros(combinations.shape[1])
    active = _ActiveSet(combinations, len(histogram))

    def compute_residual() -> np.ndarray:
        lengths = combinations[:, active.columns].ravel()
        repeats = solution[active.columns]
        residual = histogram - np.bincount(lengths, np.tile(repeats, 3), len(histogram))
        residual[0] = 0
        return residual

    for _ in range(
        _STEPS_PER_LENGTH * np.count_nonzero(histogram) if len(solution) else 0
    ):
        gains = compute_residual()[combinations].sum(axis=0)
        if gains.max() < _TOLERANCE or not active.add(int(gains.argmax())):
            break
        while len(active.columns):
            step = active.solve(compute_residual())
            current = solution[active.columns]
            step_limits = np.divide(
                current, -step, out=np.full(len(step), np.inf), where=step < 0
            )
            solution[active.columns] = np.maximum(
                current + min(step_limits.min(), 1) * step, 0
            )
            if step_limits.min() >= 1:
                break
            solution[active.remove(int(step_limits.argmin()))] = 0
    return solution


class _ActiveSet:
    """The active columns and the incrementally updated inverse of their Gram matrix."""

    def __init__(self, combinations: np.ndarray, num_lengths: int):
        self.combinations = combinations
        self.lengths = num_lengths
        self.columns = np.empty(0, np.int64)
        self._storage = np.zeros((num_lengths, num_lengths))

    def solve(self, target: np.ndarray) -> np.ndarray:
        """Return the least-squares column weights for ``target``, which has a value per length."""
        return self._inverse() @ self._products(target)

    def add(self, column: int) -> bool:
        """Add a column if it is linearly independent of the others; return whether it was added."""
        vector = np.bincount(
            self.combinations[:, column], minlength=self.lengths
        ).astype(float)
        vector[0] = 0
        weights = self.solve(vector)
        schur_complement = vector @ vector - weights @ self._products(vector)
        if schur_complement < 1e-9 or len(weights) == self.lengths:
            return False
        self.columns = np.append(self.columns, column)
        inverse = self._inverse()
        weights = np.append(weights, -1)
        inverse[-1] = inverse[:, -1] = 0
        self._add_outer(weights, 1 / schur_complement)
        return True

    def remove(self, index: int) -> int:
        """Remove and return the column at ``index``, moving the last column into its position."""
        inverse = self._inverse()
        column = self.columns[index]
        self._add_outer(inverse[index].copy(), -1 / inverse[index, index])
        inverse[index] = inverse[-1]
        inverse[:, index] = inverse[:, -1]
        self.columns[index] = self.columns[-1]
        self.columns = self.columns[:-1]
        return column

    def _inverse(self) -> np.ndarray:
        return self._storage[: len(self.columns), : len(self.columns)]

    def _products(self, target: np.ndarray) -> np.ndarray:
        return target[self.combinations[:, self.columns]].sum(axis=0)

    def _add_outer(self, vector: np.ndarray, factor: float) -> None:
        inverse = self._inverse()
        for start in range(0, len(vector), 32):
            inverse[start : start + 32] += np.outer(
                factor * vector[start : start + 32], vector
            )


def best_fit_layouts(histogram: np.ndarray) -> list[Layout]:
    """Pack chunks with best-fit decreasing, assigning chunks of equal length in bulk."""
    seq_len, layouts = len(histogram) - 1, []
    for length in range(seq_len, 0, -1):
        count = int(histogram[length])
        while count:
            index = bisect_left(layouts, (length,))
            target = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(seq_len, (), count)
            )
            per_seq = min(target.room // length, count)
            repeats = min(target.repeats, count // per_seq)
            if target.lengths and repeats < target.repeats:
                insort(layouts, target._replace(repeats=target.repeats - repeats))
            lengths = target.lengths + (length,) * per_seq
            insort(layouts, Layout(target.room - per_seq * length, lengths, repeats))
            count -= per_seq * repeats
    return layouts
