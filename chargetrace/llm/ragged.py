"""Ragged arrays: variable-length rows stored as two NumPy arrays, with zero-copy Arrow interop."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = (starts - offsets[:-1]).repeat(lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal consecutive keys, followed by the number of keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def iter_batch_slices(lengths: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total length of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1, int(offsets.searchsorted(offsets[start] + max_size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> Self:
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array) -> Self:
        """Build from a numeric list column. Nulls become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls(
            column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> Self:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return type(self)(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.arange(len(self)).repeat(self.lengths)

    def room(self) -> np.ndarray:
        """Return the number of values remaining in the row at each position, including that position."""
        return self.offsets[1:].repeat(self.lengths) - np.arange(len(self.values))

    def sums(self, numbers: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``numbers``, which must be aligned with ``values``."""
        totals = np.zeros(
            len(self), np.float64 if numbers.dtype.kind == "f" else np.int64
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            numbers, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def take(self, rows: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        starts = self.offsets.take(rows)
        lengths = self.offsets.take(rows + 1) - starts
        return type(self)(
            self.values.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean ``mask``, preserving every row."""
        return type(self)(self.values[mask], lengths_to_offsets(self.sums(mask)))

    def view(self, dtype: str | type) -> Self:
        """Reinterpret the values as ``dtype`` without copying them."""
        values = self.values.view(dtype)
        return type(self)(
            values, self.offsets * self.values.itemsize // values.itemsize
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        raw = self.view(np.uint8)
        buffers = [None, pa.py_buffer(raw.offsets), pa.py_buffer(raw.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
