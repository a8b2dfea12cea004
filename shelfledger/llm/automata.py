"""Probabilistic automata that model the formats of short strings, inferred by state merging.

See Carrasco and Oncina, "Learning stochastic regular grammars by means of a state merging method" (1994).
"""

import math
import string
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Character classes used to describe formats. A string's shape maps each character to the first member of its class.
CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    "+/",
    *"_-.=?",
)

_END_SYMBOL = len(CHAR_CLASSES)
_SYMBOLS = {members[0]: index for index, members in enumerate(CHAR_CLASSES)}
_SMOOTHING = 0.05


class Automaton(NamedTuple):
    """Transition and log probability tables, indexed by state and symbol. The last symbol marks end of string."""

    successors: list[list[int]]
    log_probabilities: list[list[float]]

    def log_likelihood(self, shape: str) -> float:
        state, total = 0, 0.0
        for symbol in map(_SYMBOLS.get, shape):
            total += self.log_probabilities[state][symbol]
            state = self.successors[state][symbol]
        return total + self.log_probabilities[state][_END_SYMBOL]


class _State:
    def __init__(self) -> None:
        self.counts: Counter[int] = Counter()
        self.children: dict[int, _State] = {}


def infer_automaton(
    shape_counts: Mapping[str, int], significance: float = 0.01
) -> Automaton:
    """Build a prefix tree from shape counts and merge states that are indistinguishable under a Hoeffding test.

    States are processed in descending frequency, and each is merged into the closest compatible red (retained) state.
    Unseen symbols transition to a sink state with a uniform distribution, so every shape has a nonzero likelihood.
    """
    root = _State()
    for shape, count in sorted(shape_counts.items()):
        state = root
        for symbol in map(_SYMBOLS.get, shape):
            state.counts[symbol] += count
            if symbol not in state.children:
                state.children[symbol] = _State()
            state = state.children[symbol]
        state.counts[_END_SYMBOL] += count

    red_states = {root: 0}
    margin = math.sqrt(math.log(2 / significance) / 2)
    while fringe := [
        (p, symbol, child)
        for p in red_states
        for symbol, child in p.children.items()
        if child not in red_states
    ]:
        parent, symbol, state = max(fringe, key=lambda edge: edge[2].counts.total())
        candidates = sorted(
            red_states, key=lambda candidate: _max_frequency_diff(candidate, state)
        )
        merge_target = next(
            (
                candidate
                for candidate in candidates
                if _is_compatible(candidate, state, margin)
            ),
            None,
        )
        if merge_target is None:
            red_states[state] = len(red_states)
        else:
            parent.children[symbol] = merge_target
            _fold(merge_target, state)

    states = [*red_states, _State()]
    counts = (
        np.array(
            [
                [state.counts[symbol] for symbol in range(_END_SYMBOL + 1)]
                for state in states
            ]
        )
        + _SMOOTHING
    )
    successors = [
        [
            red_states.get(state.children.get(symbol), len(red_states))
            for symbol in range(_END_SYMBOL)
        ]
        for state in states
    ]
    return Automaton(
        successors, np.log(counts / counts.sum(axis=1, keepdims=True)).tolist()
    )


def _max_frequency_diff(left: _State, right: _State) -> float:
    """Return the maximum absolute difference in relative symbol frequency between two states."""
    n, m = left.counts.total(), right.counts.total()
    return max(
        abs(left.counts[symbol] / n - right.counts[symbol] / m)
        for symbol in left.counts.keys() | right.counts
    )


def _is_compatible(merge_target: _State, subtree: _State, margin: float) -> bool:
    pairs = [(merge_target, subtree)]
    while pairs:
        target, source = pairs.pop()
        tolerance = margin * (
            target.counts.total() ** -0.5 + source.counts.total() ** -0.5
        )
        if _max_frequency_diff(target, source) > tolerance:
            return False
        if source.counts.total() > margin**2:
            pairs += [
                (target.children[symbol], child)
                for symbol, child in source.children.items()
                if symbol in target.children
            ]
    return True


def _fold(merge_target: _State, subtree: _State) -> None:
    pairs = [(merge_target, subtree)]
    while pairs:
        target, source = pairs.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                pairs.append((target.children[symbol], child))
