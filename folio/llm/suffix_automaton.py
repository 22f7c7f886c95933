"""A generalised suffix automaton: every run of words of several texts, in one small machine.

Reading a document word by word, it tells for each place the longest run ending there that any of
the texts holds (the matching statistics), in time proportional to the document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """All runs of the given texts, each a sequence of words.

    States hold runs that end at the same places. ``ends[state]`` lists these places as
    ``(text number, position after the run)``; ``length[state]`` is the length of its longest run.
    """

    def __init__(self, texts: Sequence[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for number, text in enumerate(texts):
            last = 0
            for at, word in enumerate(text, start=1):
                last = self._append(last, word)
                self.ends[last].append((number, at))
        # A shorter run also ends wherever the longer runs do that it is a suffix of.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]].extend(self.ends[state])
        self.ends[0] = []

    def _state(self, length: int, next_: dict[int, int], link: int) -> int:
        self.next.append(next_)
        self.length.append(length)
        self.link.append(link)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly the run of ``state`` and ``word``, parted from longer runs where needed."""
        known = self.next[state][word]
        if self.length[known] == self.length[state] + 1:
            return known
        part = self._state(self.length[state] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = part
        while state >= 0 and self.next[state].get(word) == known:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _append(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matches(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """For each place of ``words`` the length of the longest run ending there, and its state."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length, state
