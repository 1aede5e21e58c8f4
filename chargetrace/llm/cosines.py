"""Cosine similarity of embeddings, computed in double precision."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from chargetrace.llm.ragged import Ragged

_ROWS_PER_BATCH = 128


@dataclass(frozen=True)
class Vectors:
    """Finite, non-zero vectors stored as matrix rows, with their L2 norms."""

    matrix: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build vectors from a list column, zero-padding the shorter ones."""
        lists = Ragged.of_lists(column)
        matrix = np.zeros((len(lists), lists.lengths.max(initial=0)))
        matrix[np.arange(matrix.shape[1]) < lists.lengths[:, None]] = lists.values
        # Scaling by a power of two is exact and prevents overflow or underflow when components are squared.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
        )
        return cls(matrix, np.linalg.norm(matrix, axis=1))

    def __len__(self) -> int:
        return len(self.norms)

    def __getitem__(self, rows: slice | np.ndarray) -> Self:
        return type(self)(self.matrix[rows], self.norms[rows])

    @property
    def directions(self) -> np.ndarray:
        """The vectors normalized to unit length."""
        return self.matrix / self.norms[:, None]

    def cosines(self, other: Self) -> np.ndarray:
        """Return the ``len(self)`` by ``len(other)`` cosine similarity matrix. Vector dimensions must match."""
        similarities = self.matrix @ other.matrix.T
        similarities /= np.outer(self.norms, other.norms)
        return similarities

    def strips(self) -> Iterator[slice]:
        """Return consecutive row slices small enough to compare against thousands of vectors at once."""
        return (
            slice(start, min(start + _ROWS_PER_BATCH, len(self)))
            for start in range(0, len(self), _ROWS_PER_BATCH)
        )
