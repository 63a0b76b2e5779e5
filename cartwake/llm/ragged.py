"""Ragged arrays: variable-length rows in flat NumPy arrays, for vectorized batch processing."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges with the given starts, lengths and step."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + np.arange(
        0, step * offsets[-1], step
    )


def is_new(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sum_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of counts per key. Each count defaults to 1."""
    if counts is None:
        keys = np.sort(keys)
        run_starts = np.flatnonzero(is_new(keys))
        return keys[run_starts], np.diff(run_starts, append=len(keys))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    run_starts = np.flatnonzero(is_new(keys))
    return keys[run_starts], np.add.reduceat(counts[order], run_starts, dtype=np.int64)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array) -> "Ragged":
        """Build rows of bytes from an Arrow string or binary array, which must have no nulls."""
        _, offsets, data = (array := array.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values with a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sets(self) -> "Ragged":
        """Return the distinct values of each row, in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_run_start = is_new(values)
        is_run_start[self.offsets[:-1][self.lengths > 0]] = True
        return Ragged(values, self.offsets).where(is_run_start)

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row to a single value with ``ufunc``. Empty rows yield 0."""
        non_empty = self.lengths > 0
        reduced = ufunc.reduceat(self.values, self.offsets[:-1][non_empty])
        result = np.zeros(len(self), reduced.dtype)
        result[non_empty] = reduced
        return result

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the given ``values`` by row, using this array's offsets."""
        return Ragged(values, self.offsets).reduce(np.add)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        values = np.ascontiguousarray(self.values)
        byte_width = values.itemsize * int(np.prod(values.shape[1:]))
        buffers = [
            None,
            pa.py_buffer(self.offsets * byte_width),
            pa.py_buffer(values.reshape(-1)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
