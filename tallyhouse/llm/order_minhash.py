"""Order MinHash sketches and banded alignment of a text's word shingles.

Plain MinHash ignores order. Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) labels
each shingle with its occurrence index, takes several minima under one hash function, and keeps them
in text order. Two texts then collide only if they share those shingles with the same multiplicity
and order, which makes the sketch sensitive to edit similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import xxhash

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
    for byte in range(256)
)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MAX_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """What makes two texts near duplicates, and how hard to look for them.

    Their sequences of ``shingle_words``-word shingles must have an edit similarity, one minus the
    edit distance over the longer length, of ``similarity`` or more. Each of the ``bands`` samples
    ``minima`` shingles. With the defaults, a pair right at the threshold shares a band 99.5% of the
    time, and one at 0.9 all but twice in a million.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    minima: int = 4
    bands: int = 24

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.minima, self.bands) < 1
        ):
            raise ValueError(
                "similarity must lie in (0, 1], and all counts must be positive"
            )

    def shingles(self, text: str) -> np.ndarray:
        """Return one hash per shingle.

        A text with too few words yields a single shingle. If it has no words, the raw text is hashed.
        """
        data = text.encode()
        words = data.translate(_NORMALISATION_TABLE).split() or [data]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.shingle_words, len(words))
        shingles = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            shingles = (
                shingles * _GOLDEN_GAMMA + hashes[offset : offset + len(shingles)]
            )
        return shingles

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return one bucket key per band by hashing the band's minima in text order."""
        tokens = hash_with_occurrence(shingles)
        num_minima = min(self.minima, len(shingles))
        seeds = _mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        buckets = []
        batch_size = max(_MAX_CELLS_PER_BATCH // len(tokens), 1)
        for start in range(0, self.bands, batch_size):
            band_hashes = seeds[start : start + batch_size]
            ranks = tokens * (band_hashes[:, None] | np.uint64(1))
            min_indices = np.sort(
                np.argpartition(ranks, num_minima - 1)[:, :num_minima]
            )
            for column in tokens[min_indices].T:
                band_hashes = band_hashes * _GOLDEN_GAMMA + column
            buckets.append(band_hashes)
        return np.concatenate(buckets).view(np.int64)

    def allowed_edits(self, length: int) -> int:
        return length - math.ceil(self.similarity * length - 1e-9)

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Verify a candidate pair. Counting unmatched shingles rejects most pairs before alignment."""
        shorter, longer = sorted((left, right), key=len)
        max_edits = self.allowed_edits(len(longer))
        sorted_shorter = np.sort(shorter)
        unmatched = (
            sorted_shorter.take(np.searchsorted(sorted_shorter, longer), mode="clip")
            != longer
        )
        return (
            unmatched.sum() <= max_edits
            and banded_edit_distance(shorter, longer, max_edits) is not None
        )


def hash_with_occurrence(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index, so repeated shingles get distinct hashes."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = np.arange(len(order)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return _mix64(shingles + occurrence * _GOLDEN_GAMMA)


def banded_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> int | None:
    """Return the edit distance, or None if it exceeds ``max_edits``.

    Uses Ukkonen's diagonal algorithm. After each edit, ``frontier`` holds the furthest row reached
    on each diagonal of the band. The band contains the diagonals from which the final cell is still
    reachable within the edit limit.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_edits:
        return None
    diagonals = np.arange(-max_edits - 1, max_edits + 2)
    last_row = np.minimum(len(left), len(right) - diagonals)
    frontier = np.full(len(diagonals), -(1 << 40))
    frontier[max_edits + 1] = -1
    for edits in range(max_edits + 1):
        low = (
            max_edits
            + 1
            + max(-edits, target_diagonal - (max_edits - edits), -len(left))
        )
        high = (
            max_edits
            + 2
            + min(edits, target_diagonal + (max_edits - edits), len(right))
        )
        rows = np.maximum(frontier[low:high], frontier[low + 1 : high + 1]) + 1
        rows = np.minimum(
            np.maximum(rows, frontier[low - 1 : high - 1]), last_row[low:high]
        )
        frontier[low:high] = _extend_diagonals(
            left, right, rows, diagonals[low:high], last_row[low:high]
        )
        if frontier[max_edits + 1 + target_diagonal] == len(left):
            return edits
    return None


def _extend_diagonals(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    diagonals: np.ndarray,
    last_row: np.ndarray,
) -> np.ndarray:
    """Advance along each diagonal while the sequences match, using a growing lookahead window."""
    active = np.flatnonzero(rows < last_row)
    active = active[left[rows[active]] == right[(rows + diagonals)[active]]]
    lookahead = 16
    while len(active):
        lookahead = min(lookahead * 8, max(_MAX_CELLS_PER_BATCH // len(active), 1))
        left_indices = rows[active, None] + np.arange(lookahead + 1)
        right_indices = left_indices + diagonals[active, None]
        matches = left.take(left_indices, mode="clip") == right.take(
            right_indices, mode="clip"
        )
        matches[:, lookahead] = False
        run_lengths = np.minimum(
            matches.argmin(axis=1), last_row[active] - rows[active]
        )
        rows[active] += run_lengths
        active = active[run_lengths == lookahead]
    return rows


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
