"""NumPy helpers for hashing and for ragged arrays, stored as variable-length segments of one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# SplitMix64 constants.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits. Distinct integers never collide."""
    mixed = values.astype(np.uint64) + _INCREMENT
    mixed = (mixed ^ (mixed >> np.uint64(30))) * _MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _MULTIPLIERS[1]
    return mixed ^ (mixed >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one hash per sliding window of ``window_size`` hashes, indexed by the window's start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, window_size):
        combined *= _INCREMENT
        combined += hashes[shift : shift + num_windows]
    return hash_integers(combined)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to zero."""
    non_empty = lengths > 0
    totals = np.zeros(len(lengths), np.result_type(values.dtype, np.int64))
    totals[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def slices_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``budget``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class SortedHashIndex:
    """Binary search index over distinct 64-bit hashes sorted in ascending order.

    A bitmap of the hashes' leading bits filters out most misses before the search.
    """

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        prefix_bits = min(len(hashes).bit_length() + 5, 22)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[(hashes >> self._shift).view(np.int64)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, query_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matching hashes in ``query_hashes`` and in this index."""
        candidates = np.flatnonzero(
            self._occupied[(query_hashes >> self._shift).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self.hashes, query_hashes[candidates]), len(self) - 1
        )
        is_match = self.hashes[positions] == query_hashes[candidates]
        return candidates[is_match], positions[is_match]
