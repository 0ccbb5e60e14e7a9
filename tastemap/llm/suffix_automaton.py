"""A generalized suffix automaton (Blumer et al., 1987) that indexes every word n-gram in a set of benchmark items."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A suffix automaton over ``items``, given as (ID, word sequence) pairs, with at most two states per word.

    An item's windows are its n-grams, where n is ``window`` or the ``coverage`` fraction of its word count
    (rounded up), whichever is smaller.
    """

    def __init__(
        self,
        items: Sequence[tuple[Hashable, Sequence[int]]],
        window: int,
        coverage: float,
    ):
        self._moves = [{}]
        self._link = [-1]
        self._longest = [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        item_ids_by_state = defaultdict(lambda: defaultdict(set))
        for item_id, words in items:
            window_size, state = min(window, math.ceil(coverage * len(words))), 0
            for prefix_length, word in enumerate(words, 1):
                state = self._moves[state][word]
                while self._longest[self._link[state]] >= window_size:
                    state = self._link[state]
                if prefix_length >= window_size:
                    item_ids_by_state[state][window_size].add(item_id)

        # Each state inherits the windows of its suffix link. A state has at most one window of each size.
        self._windows = [()] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            state_windows = tuple(
                (size, frozenset(ids))
                for size, ids in item_ids_by_state.get(state, {}).items()
            )
            self._windows[state] = self._windows[self._link[state]] + state_windows

    def occurrences(
        self, words: Iterable[int]
    ) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield (start, end, length of the longest match ending there, item IDs) for each window found in ``words``."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        windows = self._windows
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            if state := transitions[state].get(word, 0):
                match_length += 1
                for window_size, item_ids in windows[state]:
                    if window_size <= match_length:
                        yield end - window_size, end, match_length, item_ids

    def _extend(self, last_state: int, word: int) -> int:
        if word in self._moves[last_state]:
            return self._exact_target(last_state, word)
        new_state = self._add({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1
