"""NumPy helpers for ragged arrays and 64-bit hashes, used inside tasks.

A ragged array is a flat array with ``bounds``: row ``i`` owns the items ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_VARINT_LIMITS = np.array([128**count for count in range(1, 10)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row that each item belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and size, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row, 0 for an empty one. Flags are counted."""
    kind = np.int64 if values.dtype == bool else values.dtype
    filled = np.flatnonzero(np.diff(bounds))
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), kind)
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=kind)
    return sums


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    begins = np.ones(len(ordered), bool)
    begins[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(begins)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each row."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def pack_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each non-empty row of 64-bit values as bytes, which are few if neighbours are close.

    Each difference is written with its sign in the lowest bit, seven bits to a byte, and the last byte marked.
    """
    steps = np.diff(values.view(np.int64), prepend=0)
    steps[bounds[:-1]] = values.view(np.int64)[bounds[:-1]]
    steps = ((steps << 1) ^ (steps >> 63)).view(np.uint64)
    sizes = 1 + np.searchsorted(_VARINT_LIMITS, steps, "right")
    septets = (np.repeat(steps, sizes) >> _varint_shifts(sizes)).astype(np.uint8) & 127
    ends = sizes_to_offsets(sizes)
    septets[ends[1:] - 1] |= 128
    return to_binary_array(septets, ends[bounds])


def unpack_rows(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The unsigned values and the bounds that ``pack_rows`` was given."""
    septets = np.frombuffer(b"".join(packed.to_numpy()), np.uint8)
    ends = np.append(0, np.flatnonzero(septets > 127) + 1)
    steps = np.add.reduceat((septets & 127) << _varint_shifts(np.diff(ends)), ends[:-1])
    sums = sizes_to_offsets(
        (steps >> np.uint64(1)).view(np.int64) ^ -(steps.view(np.int64) & 1)
    )
    bounds = np.searchsorted(
        ends, sizes_to_offsets(pc.binary_length(packed).to_numpy())
    )
    return (sums[1:] - np.repeat(sums[bounds[:-1]], np.diff(bounds))).view(
        np.uint64
    ), bounds


def _varint_shifts(sizes: np.ndarray) -> np.ndarray:
    return (7 * ranges(np.zeros_like(sizes), sizes)).view(np.uint64)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """The bounds of ``lists.flatten()``. A null list is empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


class SortedHashIndex:
    """An ascending array of evenly spread hashes, with a directory of leading bits that spares a binary search."""

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        bits = self.size.bit_length() + 1
        self._shift = np.uint64(64 - bits)
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))
        slots = np.bincount((hashes >> self._shift).view(np.int64), minlength=1 << bits)
        self._directory = sizes_to_offsets(slots).astype(np.int32)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The index of each wanted hash, or ``size`` for one that is absent."""
        places = self._directory.take((wanted >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._hashes.take(places) != wanted)
        while len(pending):
            met = self._hashes.take(places[pending])
            sought = wanted[pending]
            places[pending[met > sought]] = self.size
            pending = pending[met < sought]
            places[pending] += 1
        return places

    def contains(self, wanted: np.ndarray) -> np.ndarray:
        return self.find(wanted) < self.size


def is_duplicated(hashes: np.ndarray) -> np.ndarray:
    """Which of some evenly spread hashes occur more than once."""
    ordered = np.sort(hashes)
    return SortedHashIndex(distinct(ordered[1:][ordered[1:] == ordered[:-1]])).contains(
        hashes
    )
