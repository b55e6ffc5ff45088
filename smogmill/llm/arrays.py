"""NumPy helpers for ragged arrays in Arrow's layout: a flat values array plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, the usual odd multiplier for hashing.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)

RANGES_TYPE = "array<struct<start: bigint, end: bigint>>"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of every value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row indices of the values at ``positions``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def iter_chunks(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices that exceed ``target_size`` by at most their last row."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // target_size)
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * GOLDEN
    values ^= values >> np.uint64(29)
    return values


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte data and row offsets of ``texts``, which must not contain nulls."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    start_offset = np.frombuffer(offsets_buffer, np.int64)[texts.offset]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start_offset), offsets


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; inverse of :func:`to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_list_array(
    row_indices: np.ndarray, row_count: int, values: pa.Array
) -> pa.Array:
    """Group ``values`` into one list per row. They must be sorted by ``row_indices``."""
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=row_count))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes starting at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


class Ranges(NamedTuple):
    """Half-open ranges of positions, each relative to the start of its row."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> Ranges:
        """Read a column of ``RANGES_TYPE``, treating null lists as empty."""
        counts = pc.list_value_length(lists).fill_null(0).to_numpy()
        start, end = (field.to_numpy() for field in lists.flatten().flatten())
        return cls(lengths_to_row_indices(counts), start, end)

    @classmethod
    def from_mask(cls, mask: np.ndarray, offsets: np.ndarray) -> Ranges:
        """Return the maximal runs of true values, split at row boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
        continues_run[offsets] = False
        start = np.flatnonzero(mask > continues_run[:-1])
        last = np.flatnonzero(mask > continues_run[1:])
        row = lengths_to_row_indices(np.diff(np.searchsorted(start, offsets)))
        row_start = offsets[row]
        return cls(row, start - row_start, last + 1 - row_start)

    def to_arrow(self, row_count: int) -> pa.Array:
        """Convert to a column of ``RANGES_TYPE``. The ranges must be sorted by row."""
        pairs = pa.StructArray.from_arrays([self.start, self.end], ["start", "end"])
        return build_list_array(self.row, row_count, pairs)

    def to_mask(self, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ragged array's values that fall within any range."""
        row, start, end = self.merged()
        boundaries = np.stack(
            [offsets[row] + start, offsets[row] + end], axis=1
        ).ravel()
        lengths = np.diff(boundaries, prepend=0, append=offsets[-1])
        return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)

    def merged(self, *others: Ranges) -> Ranges:
        """Return the sorted union with ``others``, merging overlapping and adjacent ranges."""
        row, start, end = map(np.concatenate, zip(self, *others))
        row_key = row << 32
        order = np.argsort(row_key + start, kind="stable")
        row = row[order]
        row_key = row_key[order]
        start = start[order]
        max_end = np.maximum.accumulate(row_key + end[order])
        is_boundary = np.ones(len(row) + 1, bool)
        is_boundary[1:-1] = (row_key + start)[1:] > max_end[:-1]
        return Ranges(
            row[is_boundary[:-1]],
            start[is_boundary[:-1]],
            (max_end - row_key)[is_boundary[1:]],
        )

    def totals(self, row_count: int) -> np.ndarray:
        """Return the total length of each row's ranges."""
        return np.bincount(self.row, self.end - self.start, row_count).astype(np.int64)
