"""A generalised suffix automaton that recognises every substring of a set of token sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents the substrings that share the same end positions; state 0 is the empty string.

    Attributes:
        places: For each state, the (sequence index, end position) of every occurrence of its substrings.
        whole_sequences: For each state, the indices of the sequences that equal one of its substrings.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]):
        self._moves: list[dict] = [{}]
        self._links = [-1]
        self._lengths = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self.places: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        self.whole_sequences: list[list[int]] = [[] for _ in self._moves]
        for sequence_index, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                for suffix_state in self.suffix_states(state):
                    self.places[suffix_state].append((sequence_index, end))
                if end == len(sequence):
                    self.whole_sequences[state].append(sequence_index)

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._links[state]
                length = self._lengths[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def suffix_states(self, state: int) -> Iterator[int]:
        """Yield `state` and the states reached by following its suffix links, excluding the root."""
        while state > 0:
            yield state
            state = self._links[state]

    def runs_by_place(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each (sequence index, end position) to its longest suffix match length, if at least `min_length`."""
        match_lengths = {}
        for suffix_state in self.suffix_states(state):
            if (suffix_length := min(length, self._lengths[suffix_state])) < min_length:
                break
            match_lengths = (
                dict.fromkeys(self.places[suffix_state], suffix_length) | match_lengths
            )
        return match_lengths

    def _add_state(self, length: int, transitions: dict, suffix_link: int) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _extend(self, state: int, token: Hashable) -> int:
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state(self._lengths[state] + 1, {}, 0)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning a state if needed."""
        target = self._moves[state][token]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(length, dict(self._moves[target]), self._links[target])
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone
