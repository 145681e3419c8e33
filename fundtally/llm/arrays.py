"""Executor-side NumPy helpers for runs, ranges and variable-length integers."""

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on large arrays of hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers from 0 to 2**35 - 1 as little-endian base-128 varints. Return the bytes and value offsets."""
    widths = sum(
        (values >= 1 << bits for bits in (7, 14, 21, 28)), np.ones(len(values), np.int8)
    )
    offsets = lengths_to_offsets(widths)
    encoded = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        encoded[positions] = values & 127 | has_more << 7
        values, positions = values[has_more] >> 7, positions[has_more] + 1
    return encoded, offsets


def decode_varints(encoded: bytes) -> np.ndarray:
    data = np.frombuffer(encoded, np.uint8)
    positions = np.concatenate([[0], np.flatnonzero(data < 128) + 1])[:-1]
    values = np.zeros(len(positions), np.int64)
    pending_indices = np.arange(len(positions))
    shift = 0
    while len(positions):
        values[pending_indices] |= (data[positions] & 127).astype(np.int64) << shift
        has_more = data[positions] > 127
        pending_indices = pending_indices[has_more]
        positions = positions[has_more] + 1
        shift = shift + 7
    return values
