"""Suffix automata over words: where a text repeats passages of a reference."""

from __future__ import annotations

from collections.abc import Iterable


class SuffixAutomaton:
    """All runs of words of the given texts. A word can be any hashable value but None."""

    def __init__(self, texts: Iterable[list]):
        #: For each state: the following states by word, the length of its longest run, and the
        #: state of the longest ending of that run which also occurs in other places.
        self.following, self.length, self.shorter = [{}], [0], [-1]
        for text in texts:
            last = 0
            for word in text:
                last = self._extended(last, word)

    def _extended(self, last: int, word) -> int:
        """The state of the run that ends in `word` after the longest run of `last`."""
        if word in self.following[last]:
            return self._longest(last, word)
        new, at = len(self.following), last
        self.following.append({})
        self.length.append(self.length[last] + 1)
        while at != -1 and word not in self.following[at]:
            self.following[at][word] = new
            at = self.shorter[at]
        self.shorter.append(0)
        if at != -1:
            self.shorter[new] = self._longest(at, word)
        return new

    def _longest(self, at: int, word) -> int:
        """The state after `word`, parted from longer runs, so that the longest run of `at` and `word` is its longest."""
        state = self.following[at][word]
        if self.length[state] == self.length[at] + 1:
            return state
        part = len(self.following)
        self.following.append(dict(self.following[state]))
        self.length.append(self.length[at] + 1)
        self.shorter.append(self.shorter[state])
        self.shorter[state] = part
        while at != -1 and self.following[at].get(word) == state:
            self.following[at][word] = part
            at = self.shorter[at]
        return part

    def matched(self, text: list, least: int) -> list[int]:
        """The places in `text` at which a run of `least` or more words ends that a reference text has."""
        following, length, shorter = self.following, self.length, self.shorter
        state = run = 0
        found = []
        for place, word in enumerate(text):
            onward = following[state].get(word)
            while onward is None and state:
                state = shorter[state]
                run = length[state]
                onward = following[state].get(word)
            if onward is not None:
                state = onward
                run += 1
                if run >= least:
                    found.append(place)
        return found
