"""Vectorized sorting and comparison of slices of a shared buffer, using NumPy.

Slices are read in seven-byte tokens. A token's eighth byte stores the number of valid bytes, so
tokens sort in the same order as the bytes they encode without needing a sentinel value.
"""

from __future__ import annotations

import numpy as np

TOKEN_BYTES = 7
_PREFIX_MASKS = np.array([(1 << 64) - (1 << (64 - 8 * n)) for n in range(8)], np.uint64)
_BYTE_THRESHOLDS = np.array([1 << (8 * n) for n in range(1, 8)], np.uint64)
_COUNT_MASK = np.uint64(0xFF)


class ByteSlices:
    """The byte strings ``data[starts[i] : starts[i] + lengths[i]]``, which may overlap."""

    def __init__(self, data: bytes, starts: np.ndarray, lengths: np.ndarray):
        self._words = np.ndarray((len(data) + 1,), ">u8", data + bytes(8), strides=(1,))
        self._starts, self._lengths = starts, lengths

    def token(self, indices: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        n_valid = np.minimum(self._lengths[indices] - depth, TOKEN_BYTES)
        word = self._words[self._starts[indices] + depth]
        return word & _PREFIX_MASKS[n_valid] | n_valid.astype(np.uint64)

    def sort(self, indices: np.ndarray) -> np.ndarray:
        """Return ``indices`` in the lexicographic order of their slices.

        Uses multikey quicksort (Bentley and Sedgewick, 1997). Each partition is split three ways
        around a random pivot token, and only the equal partition advances to the next token. All
        unsorted partitions are processed together in each iteration.
        """
        order = indices.copy()
        rng = np.random.default_rng(0)
        positions = np.arange(len(order))
        partition_ids, depth = np.zeros((2, len(order)), np.int64)
        while len(positions):
            partition_starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
            sizes = np.diff(partition_starts, append=len(positions))
            active_indices = order[positions]
            tokens = self.token(active_indices, depth)
            pivots = np.repeat(tokens[partition_starts + rng.integers(sizes)], sizes)
            side = (tokens >= pivots).astype(np.int64) + (tokens > pivots)
            partition_ids = np.repeat(3 * np.arange(len(sizes)), sizes) + side

            perm = np.argsort(partition_ids, kind="stable")
            order[positions], partition_ids, tokens = (
                active_indices[perm],
                partition_ids[perm],
                tokens[perm],
            )
            equals_pivot = tokens == pivots
            is_exhausted = equals_pivot & (tokens & _COUNT_MASK < TOKEN_BYTES)
            is_unsorted = (
                np.bincount(partition_ids)[partition_ids] > 1
            ) & ~is_exhausted
            positions = positions[is_unsorted]
            partition_ids = partition_ids[is_unsorted]
            depth = (depth + TOKEN_BYTES * equals_pivot)[is_unsorted]
        return order

    def common_prefix(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length in bytes for each pair of slices."""
        lcp = np.zeros(len(left_indices), np.int64)
        active = np.arange(len(left_indices))
        depth = 0
        while len(active):
            left = self.token(left_indices[active], depth)
            right = self.token(right_indices[active], depth)
            n_matched = TOKEN_BYTES - np.searchsorted(
                _BYTE_THRESHOLDS, left ^ right, "right"
            )
            n_matched = np.minimum(
                n_matched,
                np.minimum(left & _COUNT_MASK, right & _COUNT_MASK).astype(np.int64),
            )
            lcp[active] += n_matched
            active = active[n_matched == TOKEN_BYTES]
            depth = depth + TOKEN_BYTES
        return lcp

    def adjacent_prefixes(self, order: np.ndarray) -> np.ndarray:
        """Return the LCP array: each slice's LCP with its predecessor, or 0 for the first."""
        lcp = np.zeros(len(order), np.int64)
        lcp[1:] = self.common_prefix(order[:-1], order[1:])
        return lcp
