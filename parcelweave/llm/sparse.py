"""Batched sparse vector operations in NumPy."""

from typing import NamedTuple, Self

import numpy as np

from parcelweave.functions.arrays import parent_indices, concat_ranges, batch_slices

_PRODUCTS_PER_BATCH = 1 << 19


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with ``height`` rows and no duplicate entries."""

    height: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def norms(self) -> np.ndarray:
        return np.sqrt(np.bincount(self.row, self.value**2, self.height))

    def normalized(self) -> Self:
        return self._replace(value=self.value / self.norms()[self.row])

    def where(self, indexer: np.ndarray) -> Self:
        return SparseRows(
            self.height, self.row[indexer], self.column[indexer], self.value[indexer]
        )

    def dot(self, other: Self) -> np.ndarray:
        """Return the dot product of each row with each of ``other``, visiting only shared columns."""
        other = other.where(np.argsort(other.column, kind="stable"))
        starts = np.searchsorted(other.column, self.column)
        counts = np.searchsorted(other.column, self.column, "right") - starts
        products = np.zeros(self.height * other.height)
        for batch in batch_slices(counts, _PRODUCTS_PER_BATCH):
            left = parent_indices(counts[batch]) + batch.start
            right = concat_ranges(starts[batch], counts[batch])
            flat_indices = self.row[left] * other.height + other.row[right]
            np.add.at(products, flat_indices, self.value[left] * other.value[right])
        return products.reshape(self.height, other.height)
