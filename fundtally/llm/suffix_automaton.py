"""A generalised suffix automaton that recognises every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence

_ROOT, _NONE = 0, -1


class SuffixAutomaton:
    """Each state represents the substrings that share an endpos set, stored in ``ends`` as (sequence, position) pairs.

    These are the suffixes of the state's longest substring that are too long to belong to its suffix link, ``link``.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [_NONE], [0]
        prefixes = []
        for sequence_id, sequence in enumerate(sequences):
            state = _ROOT
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, sequence_id, end))
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, sequence_id, end in prefixes:
            while state != _ROOT:
                self.ends[state].append((sequence_id, end))
                state = self.link[state]

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.longest.append(max_length)
        self.link.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _exactly_after(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state != _NONE and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exactly_after(state, token)
        new_state = self._add_state(self.longest[state] + 1, _ROOT, {})
        while state != _NONE and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state != _NONE:
            self.link[new_state] = self._exactly_after(state, token)
        return new_state

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest matching substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state != _ROOT and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield length, state
