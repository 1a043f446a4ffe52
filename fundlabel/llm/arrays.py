"""NumPy utilities for ragged arrays and 64-bit hashes, for use on executors.

A ragged array is a flat array with ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each row. Empty rows sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(
            values[: offsets[-1]], offsets[non_empty], dtype=sums.dtype
        )
    return sums


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices covering all items, each with a total size of at most ``limit`` or a single item."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their counts. Sorts ``keys`` in place."""
    keys.sort()
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], np.diff(offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the SplitMix64 finaliser, which is bijective."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine pairs of integers or hashes into order-sensitive hashes."""
    return mix64(
        (left.astype(np.uint64) + 1) * HASH_MULTIPLIER
        + np.asarray(right).astype(np.uint64)
    )


class HashIndex:
    """Constant-time lookup in a sorted array of uniformly distributed 64-bit hashes, bucketed by leading bits."""

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        prefix_bits = max(16, len(sorted_hashes).bit_length())
        self.hashes = sorted_hashes
        self.shift = 64 - prefix_bits
        bucket_sizes = np.bincount(
            (sorted_hashes >> self.shift).view(np.int64), minlength=1 << prefix_bits
        )
        self.directory = lengths_to_offsets(bucket_sizes).astype(np.int32)

    def find(self, query_hashes: np.ndarray) -> np.ndarray:
        """Return the index of the first occurrence of each query hash, or -1 if it is absent."""
        buckets = (query_hashes >> self.shift).view(np.int64)
        cursor = self.directory[buckets]
        stop = self.directory[1:][buckets]
        positions = np.full(len(query_hashes), -1, np.int32)
        pending = np.flatnonzero(cursor < stop)
        cursor, stop = cursor[pending], stop[pending]
        while len(pending):
            probed = self.hashes[cursor]
            targets = query_hashes[pending]
            matched = np.flatnonzero(probed == targets)
            positions[pending[matched]] = cursor[matched]
            remaining = np.flatnonzero((probed < targets) & (cursor + 1 < stop))
            pending = pending[remaining]
            cursor = cursor[remaining] + 1
            stop = stop[remaining]
        return positions


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
