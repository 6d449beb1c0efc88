"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

Rule = Callable[[Hashable, str], tuple[Hashable, str, float]]


@dataclass(frozen=True)
class Transducer:
    """A transducer where ``arcs[state][symbol]`` is (next state, output, weight). Starts in state 0."""

    arcs: tuple[dict[str, tuple[int, str, float]], ...]

    @classmethod
    def from_rule(
        cls, alphabet: Iterable[str], start: Hashable, rule: Rule
    ) -> Transducer:
        """Build a transducer from ``rule(state, symbol)`` over all states reachable from ``start``."""
        alphabet = list(alphabet)
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({})
            for symbol in alphabet:
                next_state, output, weight = rule(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1][symbol] = (state_ids[next_state], output, weight)
        return cls(tuple(arcs))

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output to ``other``, multiplying the weights."""

        def composed_rule(
            state: tuple[int, int], symbol: str
        ) -> tuple[tuple[int, int], str, float]:
            next_state, intermediate, weight = self.arcs[state[0]][symbol]
            other_next_state, output, other_weight = other.arcs[state[1]][intermediate]
            return (next_state, other_next_state), output, weight * other_weight

        return self.from_rule(self.arcs[0], (0, 0), composed_rule)

    def transduce(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
