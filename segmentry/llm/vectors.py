"""Double-precision cosine similarity between vectors within a single task."""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROWS_PER_BLOCK = 1024


class Vectors:
    """A column of non-zero, finite, equal-length vectors stored as a matrix."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        values = np.asarray(pc.list_flatten(column), np.float64).reshape(
            len(column), -1
        )
        # Power-of-two scaling preserves cosines and avoids overflow or underflow in the norms.
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        self.values = np.ldexp(values, -exponents)
        self.norms = np.sqrt((self.values**2).sum(axis=1))

    def cosines(self, rows: slice, other: "Vectors", other_rows: slice) -> np.ndarray:
        """Return the cosine similarity matrix between ``rows`` and ``other_rows`` of ``other``."""
        dot_products = self.values[rows] @ other.values[other_rows].T
        return dot_products / np.outer(self.norms[rows], other.norms[other_rows])

    def paired(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each row pair, with identical rounding in every task."""
        dot_products = np.empty(len(a))
        for block in _block_slices(len(a)):
            dot_products[block] = (self.values[a[block]] * self.values[b[block]]).sum(
                axis=1
            )
        return dot_products / (self.norms[a] * self.norms[b])

    def weigh_links(
        self, other: "Vectors", weights: np.ndarray, threshold: float
    ) -> np.ndarray:
        """For each vector, sum the weights of ``other`` rows with similarity >= ``threshold``."""
        sums = np.zeros((len(self.norms), *weights.shape[1:]), np.int64)
        for rows, other_rows in product(
            _block_slices(len(sums)), _block_slices(len(weights))
        ):
            sums[rows] += (
                self.cosines(rows, other, other_rows) >= threshold
            ) @ weights[other_rows]
        return sums

    def reaching(
        self, other: "Vectors", thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of index pairs whose similarity meets the ``other`` row's threshold."""
        for rows, other_rows in product(
            _block_slices(len(self.norms)), _block_slices(len(thresholds))
        ):
            a, b = np.nonzero(
                self.cosines(rows, other, other_rows) >= thresholds[other_rows]
            )
            yield rows.start + a, other_rows.start + b


def _block_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_BLOCK)
        for start in range(0, n_rows, _ROWS_PER_BLOCK)
    ]


def group_by_vector_length(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    """Yield each distinct ``vector`` length with its rows."""
    lengths = np.asarray(pc.list_value_length(batch["vector"]))
    for length in np.unique(lengths).tolist():
        yield length, batch.filter(lengths == length)


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        min_labels = min_labels[min_labels]
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels
