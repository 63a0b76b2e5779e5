"""Sliding-window SimHash fingerprints and Hamming radius search."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from cartwake.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


class WindowShape(NamedTuple):
    """The stride and size of a sliding window, in words. The stride must divide the size."""

    stride: int
    size: int


class WindowHashes(NamedTuple):
    """Fingerprints of all windows of one shape, with start offsets into the flat word array."""

    shape: WindowShape
    starts: np.ndarray
    fingerprints: np.ndarray


def sliding_simhash(
    word_hashes: Ragged, shapes: Sequence[WindowShape]
) -> Iterator[WindowHashes]:
    """Fingerprint every full window of each text by a bitwise majority vote of its word hashes.

    The 64 per-bit counters are packed into a few integers, in lanes wide enough for the largest
    window. A window's counts are then the difference of two prefix sums.
    """
    lane_bits = next(
        bits for bits in (8, 16, 32) if all(shape.size < 2**bits for shape in shapes)
    )
    lsb_mask = np.uint64(sum(1 << bit for bit in range(0, 64, lane_bits)))
    shifts = np.arange(lane_bits, dtype=np.uint64)[:, None]
    prefix_sums = np.zeros((lane_bits, len(word_hashes.values) + 1), np.uint64)
    np.cumsum(word_hashes.values >> shifts & lsb_mask, axis=1, out=prefix_sums[:, 1:])
    for stride, shape_group in groupby(sorted(shapes), lambda shape: shape.stride):
        grid_sizes = word_hashes.lengths // stride + 1
        grid = Ragged(
            concat_ranges(word_hashes.offsets[:-1], grid_sizes, stride),
            lengths_to_offsets(grid_sizes),
        )
        grid_sums = prefix_sums.take(grid.values, axis=1)
        row_ids = grid.owners
        for shape in shape_group:
            steps = shape.size // stride
            counts = grid_sums[:, steps:] - grid_sums[:, :-steps]
            # Bias each lane so its top bit is set exactly when the count exceeds half the size.
            counts += lsb_mask * np.uint64(2 ** (lane_bits - 1) - 1 - shape.size // 2)
            counts &= lsb_mask << (lane_bits - 1)
            counts >>= lane_bits - 1 - shifts
            in_bounds = np.flatnonzero(row_ids[steps:] == row_ids[:-steps])
            yield WindowHashes(
                shape, grid.values[in_bounds], np.bitwise_or.reduce(counts)[in_bounds]
            )


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within ``radius`` differ by at most ``radius // 4`` bits in at least one of
    their four blocks. Each block is indexed under every value within that distance, so four exact
    lookups find all matches.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            bucket_keys = (block[:, None] ^ flip_masks).astype(np.uint16).reshape(-1)
            entries = (
                np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            ).astype(np.int32)
            counts = np.bincount(bucket_keys, minlength=_BLOCK_VALUES)
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius.

        A pair is returned once for each block in which it matches.
        """
        matches = []
        for block, (is_occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables, strict=True
        ):
            hits = np.flatnonzero(is_occupied[block])
            starts = offsets[block[hits]]
            counts = offsets[block[hits] + 1] - starts
            query_idx = np.repeat(hits, counts)
            entry_idx = entries[concat_ranges(starts, counts)]
            in_radius = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[entry_idx])
                <= self._radius
            )
            matches.append([query_idx[in_radius], entry_idx[in_radius]])
        return tuple(np.concatenate(matches, axis=1))


def _split_into_blocks(fingerprints: np.ndarray) -> list[np.ndarray]:
    return [
        block.astype(np.intp)
        for block in fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
    ]
