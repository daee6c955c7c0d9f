"""Deterministic weighted transducers that can be composed and compiled to a transition table."""

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition's next state, output symbol and weight. Weights are summed along a path."""

    state: Hashable
    output: Hashable
    weight: float = 0.0


@dataclass(frozen=True)
class Transducer:
    """A transducer with initial state ``start`` and transition function ``arc(state, symbol)``."""

    start: Hashable
    arc: Callable[[Hashable, Hashable], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which consumes this output. Each keeps its own state."""

        def composed_arc(states: tuple, symbol: Hashable) -> Arc:
            first_arc = self.arc(states[0], symbol)
            second_arc = other.arc(states[1], first_arc.output)
            return Arc(
                (first_arc.state, second_arc.state),
                second_arc.output,
                first_arc.weight + second_arc.weight,
            )

        return Transducer((self.start, other.start), composed_arc)

    def table(self, alphabet: Sequence[Hashable]) -> list[list[Arc]]:
        """Build the transition table of reachable states, by state ID and ``alphabet`` index."""
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        while len(table) < len(states):
            arcs = [self.arc(states[len(table)], symbol) for symbol in alphabet]
            for arc in arcs:
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            table.append([arc._replace(state=state_ids[arc.state]) for arc in arcs])
        return table


def walk(table: list[list[Arc]], symbols: Iterable[int]) -> Iterable[Arc]:
    """Yield the arc taken for each input symbol, starting from the initial state."""
    state = 0
    for symbol in symbols:
        arc = table[state][symbol]
        state = arc.state
        yield arc
