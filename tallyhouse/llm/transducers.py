"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol.

An arc's weight is a sum of named terms, such as ``{"insult": -1, "negated": 1}``. Weights are
additive along a path and under composition, so each term's coefficient can be fitted afterwards.
"""

from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

START = "start"
OTHERWISE = "otherwise"


class Arc(NamedTuple):
    to: Hashable
    writes: str | None = None
    weight: Mapping[str, int] = {}


class Transducer:
    """A mapping from each state to its arcs, keyed by input symbol. ``START`` is the initial state.

    A symbol with no arc falls back to the state's ``OTHERWISE`` arc, or else resets to ``START``.
    An arc with no output symbol passes its input through.
    """

    def __init__(self, states: Mapping[Hashable, Mapping[str, Arc]]):
        self.states = states

    def follow(self, state: Hashable, symbol: str) -> Arc:
        arcs = self.states[state]
        arc = arcs.get(symbol) or arcs.get(OTHERWISE) or Arc(START)
        return arc._replace(writes=arc.writes or symbol)


def compose(cascade: Sequence[Transducer], alphabet: Sequence[str]) -> Transducer:
    """Compose a cascade into one transducer, feeding each stage's output into the next."""
    initial = (START,) * len(cascade)
    names = {initial: START}
    pending = [initial]
    states = {}
    while pending:
        sources = pending.pop()
        arcs = states[names[sources]] = {}
        for input_symbol in alphabet:
            symbol = input_symbol
            targets = ()
            weight = Counter()
            for transducer, state in zip(cascade, sources):
                arc = transducer.follow(state, symbol)
                symbol, targets = arc.writes, (*targets, arc.to)
                weight.update(arc.weight)
            if targets not in names:
                names[targets] = targets
                pending.append(targets)
            arcs[input_symbol] = Arc(names[targets], symbol, weight)
    return Transducer(states)


class Tables:
    """A transducer's transition and weight tables, indexed in ``alphabet`` and ``terms`` order."""

    def __init__(
        self, transducer: Transducer, alphabet: Sequence[str], terms: Sequence[str]
    ):
        state_ids = {state: index for index, state in enumerate(transducer.states)}
        arcs = [
            [transducer.follow(state, symbol) for symbol in alphabet]
            for state in state_ids
        ]
        self._start = state_ids[START]
        self._targets = [[state_ids[arc.to] for arc in row] for row in arcs]
        self._weights = np.array(
            [
                [[arc.weight.get(term, 0) for term in terms] for arc in row]
                for row in arcs
            ],
            np.int8,
        )

    def weigh(self, symbols: np.ndarray) -> np.ndarray:
        """Run the transducer over ``symbols`` and return the weight terms of each arc taken."""
        targets = self._targets
        path = accumulate(
            symbols.tolist(),
            lambda state, sym: targets[state][sym],
            initial=self._start,
        )
        return self._weights[np.fromiter(path, np.int32, len(symbols)), symbols]
