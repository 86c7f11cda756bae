"""A generalised suffix automaton that indexes every word n-gram of multiple templates."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton in which each state represents the n-grams with the same end positions.

    `ends[state]` lists those positions as (template index, exclusive end offset). `longest[state]`
    is the length in words of the state's longest n-gram, and `link[state]` is its suffix link: the
    state of the longest suffix that also ends at other positions.
    """

    def __init__(self, templates: Sequence[Sequence[bytes]]):
        self.moves: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for words in templates:
            state = ROOT
            for word in words:
                state = self._extend(state, word)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for template_index, words in enumerate(templates):
            for end, state, _ in self.matching_statistics(words):
                while state != ROOT:
                    self.ends[state].append((template_index, end))
                    state = self.link[state]

    def matching_statistics(
        self, words: Iterable[bytes], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Find the longest template match ending at each word, in one linear-time streaming pass.

        Yields (exclusive end offset, state, length) for matches of at least `min_length` words.
        """
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        vocabulary = transitions[ROOT]
        state = ROOT
        length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state, length = ROOT, 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][word]
            length = length + 1
            if length >= min_length:
                yield end, state, length

    def places(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each template position where a suffix of a match ends to its longest match length."""
        match_lengths = {}
        while length >= min_length:
            for position in self.ends[state]:
                match_lengths.setdefault(position, length)
            state = self.link[state]
            length = self.longest[state]
        return match_lengths

    def _extend(self, last_state: int, word: bytes) -> int:
        if word in self.moves[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state({}, ROOT, self.longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of `state` plus `word`; clone if needed."""
        target = self.moves[state][word]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.link[target], length)
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
