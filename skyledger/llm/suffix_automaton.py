"""Generalised suffix automaton over multiple token sequences (Blumer et al., 1987)."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Accepts every substring of every sequence, with at most two states per token.

    A state represents the substrings with the same end positions: the suffixes of its longest
    substring that are longer than those of its suffix link.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._longest = [-1], [0]
        prefixes = []
        for sequence_index, sequence in enumerate(sequences):
            state = ROOT
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, sequence_index, end))
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, sequence_index, end in prefixes:
            while state != ROOT:
                self._ends[state].append((sequence_index, end))
                state = self._links[state]

    def matching_statistics(
        self, tokens: Iterable[int], min_length: int = 0
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the position, state and length of the longest match ending at each token.

        Positions where the match is shorter than `min_length` are skipped.
        """
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        state = length = ROOT
        for position, token in enumerate(tokens):
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            if length >= min_length:
                yield position, state, length

    def occurrences(self, state: int, length: int) -> list[tuple[int, int]]:
        """Return (sequence index, end) for each occurrence of a match's last `length` tokens."""
        while self._longest[self._links[state]] >= length:
            state = self._links[state]
        return self._ends[state]

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._follow_exactly(last, token)
        new_state = self._add_state({}, ROOT, self._longest[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._follow_exactly(last, token)
        return new_state

    def _follow_exactly(self, state: int, token: int) -> int:
        """Return the state whose longest string is this state's plus `token`, cloning if needed."""
        target = self._moves[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
