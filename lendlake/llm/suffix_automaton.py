"""Minimal automaton for matching every substring of a set of passages (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Suffix automaton that is built and queried in time and space linear in the word count.

    Each state represents the substrings that share the same end positions. It stores the length of
    the longest one and a suffix link to the state of the next shorter suffix.
    """

    def __init__(self) -> None:
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._last = 0

    def add(self, words: Iterable[int]) -> list[int]:
        """Add a passage; return the length of the longest previously seen suffix at each word.

        A match may occur in an earlier passage or in this one, but never crosses passages.
        """
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        separator = ("end", len(transitions))
        match_lengths, last = [], self._last
        for word in (*words, separator):
            state, link, last = last, 0, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                link = transitions[state][word]
                if lengths[link] > lengths[state] + 1:
                    link = self._split(link, state, word)
                links[last] = link
            match_lengths.append(lengths[link])
        self._last = last
        return match_lengths[:-1]

    def matching_statistics(self, words: Iterable[int]) -> list[int]:
        """Return the length of the longest indexed substring ending at each word."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        match_lengths, state, length = [], 0, 0
        for word in words:
            while (target := transitions[state].get(word)) is None and state:
                state = links[state]
                length = lengths[state]
            if target is not None:
                state, length = target, length + 1
            match_lengths.append(length)
        return match_lengths

    def _split(self, target: int, state: int, word: Hashable) -> int:
        """Clone ``target`` into a new state for its shorter substrings, which just recurred."""
        transitions, links = self._moves, self._links
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        links.append(links[target])
        self._lengths.append(self._lengths[state] + 1)
        links[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        return clone
