"""Sparse matrices of hashed features and the linear algebra used by the classifiers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from slicepost.llm.arrays import counts_to_segment_ids


class SparseRows(NamedTuple):
    """A sparse matrix of ``count`` rows in COO format: ``row``, ``feature`` and ``value``."""

    count: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray | float = 1.0

    @property
    def offsets(self) -> np.ndarray:
        """CSR-style row offsets. Assumes the entries are sorted by row."""
        return np.searchsorted(self.row, np.arange(self.count + 1))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.feature] * self.value, self.count)

    def gradient(self, output_grads: np.ndarray, n_features: int) -> np.ndarray:
        """Return the loss gradient w.r.t. the weights, given its gradient w.r.t. the dot products."""
        return np.bincount(
            self.feature, output_grads[self.row] * self.value, n_features
        )


def term_frequencies(
    n_rows: int, rows: np.ndarray, hashes: np.ndarray, bits: int
) -> SparseRows:
    """Return square-rooted relative frequencies of hashed terms, giving rows unit L2 norm."""
    keys, counts = np.unique(
        rows << bits | (hashes >> 64 - bits).view(np.int64), return_counts=True
    )
    totals = np.bincount(rows, minlength=n_rows)
    row = keys >> bits
    return SparseRows(
        n_rows, row, keys & (1 << bits) - 1, np.sqrt(counts / totals[row])
    )


def sparse_rows_from_lists(
    features: pa.ChunkedArray, values: pa.ChunkedArray | None = None
) -> SparseRows:
    """Build a sparse matrix with one row per list in ``features``."""
    lists = features.combine_chunks()
    row = counts_to_segment_ids(lists.value_lengths().to_numpy())
    value = 1.0 if values is None else values.combine_chunks().flatten().to_numpy()
    return SparseRows(len(lists), row, lists.flatten().to_numpy(), value)


class Adagrad:
    """Adagrad optimiser: each weight's step size decays with its accumulated squared gradients."""

    def __init__(
        self, shape: int | tuple[int, ...], rate: float, damping: float = 1e-6
    ):
        self.weights = np.zeros(shape, np.float32)
        self._squares = np.full(shape, damping, np.float32)
        self._rate = rate

    def step(
        self, gradient: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> None:
        self._squares[indices] += gradient**2
        self.weights[indices] -= self._rate * gradient / np.sqrt(self._squares[indices])
