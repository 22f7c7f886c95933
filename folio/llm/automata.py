"""Probabilistic automata learned from example strings by merging the states of their prefix tree.

Two states are merged when their continuations are statistically compatible: by Hoeffding's bound
the observed frequencies of every symbol, and of stopping, may come from one distribution, and the
same holds for the states they lead to.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

#: Chance of keeping two states apart although their distributions are the same.
ALPHA = 0.05
#: Characters that behave alike in credential formats are one symbol.
_CLASSES = (("0", "0123456789"), ("a", "abcdef"), ("g", "ghijklmnopqrstuvwxyz"), ("A", "ABCDEF"), ("G", "GHIJKLMNOPQRSTUVWXYZ"))
_SYMBOL = {ord(c): symbol for symbol, characters in _CLASSES for c in characters}
_LOG_SIZE = {symbol: math.log(len(characters)) for symbol, characters in _CLASSES}
_N_SYMBOLS = len(_CLASSES) + 7
_STOP = "stop"


def _alike(n: int, of: int, m: int, out_of: int) -> bool:
    bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(of) + 1 / math.sqrt(out_of))
    return abs(n / of - m / out_of) < bound


class Automaton:
    """States numbered from 0 (the start), each with counts of the symbols seen there and where they lead."""

    def __init__(self, examples: Iterable[str]):
        self.counts: list[dict[str, int]] = [{}]
        self.next: list[dict[str, int]] = [{}]
        for example in examples:
            state = 0
            for symbol in example.translate(_SYMBOL):
                self.counts[state][symbol] = self.counts[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.counts.append({})
                state = self.next[state][symbol]
            self.counts[state][_STOP] = self.counts[state].get(_STOP, 0) + 1
        self._merge_states()
        self._step = self._steps()

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            of, out_of = sum(self.counts[a].values()), sum(self.counts[b].values())
            for symbol in self.counts[a].keys() | self.counts[b].keys():
                if not _alike(self.counts[a].get(symbol, 0), of, self.counts[b].get(symbol, 0), out_of):
                    return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a state and everything below it, which is still a tree, to another state."""
        pairs = [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            for symbol, n in self.counts[tree].items():
                self.counts[into][symbol] = self.counts[into].get(symbol, 0) + n
            for symbol, child in self.next[tree].items():
                if symbol in self.next[into]:
                    pairs.append((self.next[into][symbol], child))
                else:
                    self.next[into][symbol] = child

    def _merge_states(self) -> None:
        """Settle states outward from the start; each next one joins a compatible settled state or is settled itself."""
        settled = {0: None}
        while True:
            onward = ((s, x) for s in settled for x in sorted(self.next[s]) if self.next[s][x] not in settled)
            parent, symbol = next(onward, (None, None))
            if parent is None:
                return
            state = self.next[parent][symbol]
            same = next((s for s in settled if self._compatible(s, state)), None)
            if same is None:
                settled[state] = None
            else:
                self.next[parent][symbol] = same
                self._fold(same, state)

    def _steps(self) -> list[tuple[dict[str, tuple[float, int]], float]]:
        """For each state what every symbol seen there adds to a likelihood and where it leads, and what others add."""
        steps = []
        for counts, onward in zip(self.counts, self.next):
            total = math.log(sum(counts.values()) + 0.1 * _N_SYMBOLS)
            seen = {x: (math.log(n + 0.1) - total - _LOG_SIZE.get(x, 0.0), onward.get(x, 0)) for x, n in counts.items()}
            steps.append((seen, math.log(0.1) - total))
        return steps

    def log_likelihood(self, text: str) -> float:
        """The natural logarithm of the probability of ``text``, each symbol's characters being equally likely."""
        state, total = 0, 0.0
        for symbol in [*text.translate(_SYMBOL), _STOP]:
            seen, unseen = self._step[state]
            if symbol in seen:
                added, state = seen[symbol]
                total += added
            else:
                total += unseen - _LOG_SIZE.get(symbol, 0.0)
                state = 0
        return total
