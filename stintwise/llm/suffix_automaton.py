"""Generalised suffix automaton (Blumer et al., 1987) over token sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple, Self

ROOT = 0


class SuffixAutomaton(NamedTuple):
    """Automaton accepting every substring of its input sequences, with at most two states per token.

    A state represents the substrings that share the same end positions. These are the suffixes of a
    string of length ``longest`` that are longer than any string in the state's suffix ``link``.
    """

    edges: list[dict[Hashable, int]]
    link: list[int]
    longest: list[int]

    @classmethod
    def of(cls, sequences: Iterable[Iterable[Hashable]]) -> Self:
        """Build the automaton in linear time. Substrings never span two sequences."""
        automaton = cls([{}], [-1], [0])
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = automaton._extended(state, token)
        return automaton

    def matches(
        self, tokens: Iterable[Hashable], min_lengths: Sequence[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Scan ``tokens``, tracking the longest match that ends at each position.

        Yields ``(end, state, length)`` for each match of at least ``min_lengths[state]`` tokens,
        where ``end`` is the number of tokens consumed.
        """
        edges, link, longest = self
        state = length = ROOT
        for end, token in enumerate(tokens, 1):
            while (next_state := edges[state].get(token)) is None and state != ROOT:
                state = link[state]
                length = longest[state]
            if next_state is not None:
                state, length = next_state, length + 1
                if length >= min_lengths[state]:
                    yield end, state, length

    def window_states(
        self, sequence: Iterable[Hashable], window_size: int
    ) -> Iterator[int]:
        """Yield the state of each sliding window over one of the automaton's input sequences."""
        state = ROOT
        for end, token in enumerate(sequence, 1):
            state = self.edges[state][token]
            while self.longest[self.link[state]] >= window_size:
                state = self.link[state]
            if end >= window_size:
                yield state

    def _extended(self, last: int, token: Hashable) -> int:
        """Append ``token`` to the longest string of state ``last`` and return the resulting state."""
        if token in self.edges[last]:
            return self._split(last, token)
        new_state = self._added({}, ROOT, self.longest[last] + 1)
        state = last
        while state >= ROOT and token not in self.edges[state]:
            self.edges[state][token] = new_state
            state = self.link[state]
        if state >= ROOT:
            self.link[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: Hashable) -> int:
        """Return a transition's target, cloning it first if it also represents longer strings."""
        target = self.edges[state][token]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._added(dict(self.edges[target]), self.link[target], length)
        self.link[target] = clone
        while state >= ROOT and self.edges[state][token] == target:
            self.edges[state][token] = clone
            state = self.link[state]
        return clone

    def _added(self, edges: dict[Hashable, int], link: int, longest: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.link) - 1
