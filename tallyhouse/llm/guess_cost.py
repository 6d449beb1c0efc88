"""Estimate a password's guess count from its minimum-cost segmentation into known patterns.

An attacker tries words, dates, repeats and keyboard walks before brute force, and combines them
(Wheeler, USENIX Security 2016). Costs are in bits (log2 of the number of guesses), so they are
additive across segments. Runtime is linear in the password's length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from math import inf, log2
from typing import NamedTuple

# Top entries from published lists of leaked passwords, most common first.
COMMON_PASSWORDS = tuple(
    """password qwerty iloveyou admin welcome monkey login letmein dragon football baseball master
    sunshine princess shadow superman batman trustno hunter secret freedom whatever starwars hello
    charlie michael jordan summer winter spring autumn love root guest test pass""".split()
)
# Digits and symbols commonly substituted for letters.
LEET_SUBSTITUTIONS = str.maketrans("4@310$57", "aaeiosst")
# US keyboard rows: unshifted keys, shifted keys, and indent in half-key widths.
KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
)
# Per-segment cost of choosing among the five pattern types.
SEGMENT_BITS = log2(5)
MIN_WORD, MIN_WALK = 3, 4

_KEY_POSITIONS = {
    key: (row, indent + 2 * column)
    for row, (unshifted, shifted, indent) in enumerate(KEYBOARD)
    for keys in (unshifted, shifted)
    for column, key in enumerate(keys)
}
_NEIGHBOUR_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}
_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DATE_PATTERNS = [(re.compile(f"(?=({_YEAR}))"), log2(200))] + [
    (re.compile(rf"(?=({a}([-/._]?){b}\2{c}))"), log2(n_years * 366 * 3))
    for year, n_years in ((_YEAR, 200), ("[0-9]{2}", 100))
    for a, b, c in ((year, _MONTH, _DAY), (_DAY, _MONTH, year), (_MONTH, _DAY, year))
]
_REPEAT = re.compile(r"(.{1,16}?)\1+", re.DOTALL)
_ALPHABETS = (("[a-z]", 26), ("[A-Z]", 26), ("[0-9]", 10), ("[^a-zA-Z0-9]", 33))


class Segment(NamedTuple):
    start: int
    end: int
    pattern: str
    bits: float


def total_guess_bits(segments: Iterable[Segment]) -> float:
    return sum(SEGMENT_BITS + segment.bits for segment in segments)


def brute_force_bits(password: str) -> float:
    """Return the brute-force cost per character, given the character classes in the password."""
    return log2(
        sum(size for pattern, size in _ALPHABETS if re.search(pattern, password)) or 1
    )


class PasswordStrengthEstimator:
    """Estimates guess cost from a dictionary of common passwords, then ``words``, in rank order."""

    def __init__(self, words: Iterable[str] = ()):
        vocab = dict.fromkeys(
            w for w in (*COMMON_PASSWORDS, *words) if len(w) >= MIN_WORD
        )
        self._ranks = {word: rank for rank, word in enumerate(vocab, 1)}
        self._beginnings = {
            word[:n] for word in vocab for n in range(MIN_WORD, len(word) + 1)
        }

    def segment(self, password: str) -> list[Segment]:
        """Return the minimum-cost segmentation, filling gaps between patterns with brute force."""
        matches_by_end = defaultdict(list)
        for match in self.matches(password):
            matches_by_end[match.end].append(match)
        bits_per_char = brute_force_bits(password)

        costs, backpointers = [0.0], [None]
        brute_start, min_base_cost = 0, inf
        for end in range(1, len(password) + 1):
            # Brute force has a constant cost per character, so only the best start is tracked.
            base_cost = costs[end - 1] - (end - 1) * bits_per_char
            if base_cost < min_base_cost:
                brute_start, min_base_cost = end - 1, base_cost
            brute = Segment(
                brute_start, end, "brute", (end - brute_start) * bits_per_char
            )
            best = min(
                [*matches_by_end.get(end, ()), brute],
                key=lambda s: costs[s.start] + s.bits,
            )
            costs.append(costs[best.start] + best.bits + SEGMENT_BITS)
            backpointers.append(best)

        path, end = [], len(password)
        while end:
            path.append(backpointers[end])
            end = backpointers[end].start
        return path[::-1]

    def matches(self, password: str) -> Iterator[Segment]:
        """Yield all dictionary and date matches, plus the maximal repeats and keyboard walks."""
        yield from self._words(password)
        yield from _find_keyboard_walks(password)
        for regex, bits in _DATE_PATTERNS:
            yield from (
                Segment(*match.span(1), "date", bits)
                for match in regex.finditer(password)
            )
        for match in _REPEAT.finditer(password):
            unit_bits = total_guess_bits(self.segment(match[1])) - SEGMENT_BITS
            yield Segment(
                *match.span(), "repeat", unit_bits + log2(len(match[0]) / len(match[1]))
            )

    def _words(self, password: str) -> Iterator[Segment]:
        lower = "".join(character.lower()[0] for character in password)
        normalised = lower.translate(LEET_SUBSTITUTIONS)
        for start in range(len(normalised)):
            end = start + MIN_WORD
            while (
                end <= len(normalised)
                and (word := normalised[start:end]) in self._beginnings
            ):
                if word in self._ranks:
                    leet_bits = sum(a != b for a, b in zip(word, lower[start:end]))
                    bits = (
                        log2(self._ranks[word])
                        + leet_bits
                        + _case_bits(password[start:end])
                    )
                    yield Segment(start, end, "word", bits)
                end += 1


def _case_bits(word: str) -> int:
    if word == word.lower():
        return 0
    return 1 if word in (word.upper(), word.capitalize()) else len(word)


def _find_keyboard_walks(password: str) -> Iterator[Segment]:
    """Yield runs of adjacent keys, with a cost for the starting key, the length and each turn."""
    positions = [_KEY_POSITIONS.get(key) for key in password]
    start, turns, direction = 0, 0, None
    for end, (pos, next_pos) in enumerate(zip(positions, [*positions[1:], None]), 1):
        offset = pos and next_pos and (next_pos[0] - pos[0], next_pos[1] - pos[1])
        if offset in _NEIGHBOUR_OFFSETS:
            turns = turns + (offset != direction)
            direction = offset
            continue
        if end - start >= MIN_WALK:
            bits = log2(len(_KEY_POSITIONS) * (end - start)) + turns * log2(
                len(_NEIGHBOUR_OFFSETS)
            )
            yield Segment(start, end, "walk", bits)
        start, turns, direction = end, 0, None
