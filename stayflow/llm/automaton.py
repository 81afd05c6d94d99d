"""A suffix automaton: a compact index of every run of symbols in a set of sequences."""

from __future__ import annotations

from collections.abc import Iterable


class SuffixAutomaton:
    """States of runs of symbols; ``steps`` leads from one to the next, ``link`` to the next shorter ending.

    A run within any sequence is a path from state 0, and every path is such a run.
    """

    def __init__(self, sequences: Iterable[list[int]]):
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for symbol in sequence:
                last = self._extend(last, symbol)

    def _add(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, at: int, symbol: int) -> int:
        """The state of the run that ends with ``symbol`` after state ``at``, apart from longer ones."""
        old = self.steps[at][symbol]
        if self.length[old] == self.length[at] + 1:
            return old
        new = self._add(self.length[at] + 1, dict(self.steps[old]), self.link[old])
        self.link[old] = new
        while at != -1 and self.steps[at].get(symbol) == old:
            self.steps[at][symbol] = new
            at = self.link[at]
        return new

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.steps[last]:
            return self._split(last, symbol)
        state = self._add(self.length[last] + 1, {}, 0)
        while last != -1 and symbol not in self.steps[last]:
            self.steps[last][symbol] = state
            last = self.link[last]
        if last != -1:
            self.link[state] = self._split(last, symbol)
        return state
