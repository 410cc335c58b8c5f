"""A generalised suffix automaton over the words of multiple benchmark items (Blumer et al., 1985)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every contiguous token sequence of any item and reports matching windows.

    A window is ``window`` consecutive tokens of an item, or the entire item if it is shorter.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[int]]], window: int):
        self.window = window
        self.shortest = min([window, *(len(tokens) for _, tokens in items if tokens)])
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        for _, tokens in items:
            state = 0
            for token in tokens:
                state = self._extend(state, token)

        # Follow suffix links to find the state of a match's last ``window`` tokens and the nearest complete short item.
        states_by_length = sorted(
            range(1, len(self._links)), key=self._lengths.__getitem__
        )
        self._window_state = list(range(len(self._links)))
        for state in states_by_length:
            if self._lengths[self._links[state]] >= window:
                self._window_state[state] = self._window_state[self._links[state]]
        self._window_items: dict[int, set] = {}
        self._short_items: dict[int, set] = {}
        for item_id, tokens in items:
            for state, length in self.longest_matches(tokens):
                if length >= window:
                    self._window_items.setdefault(self._window_state[state], set()).add(
                        item_id
                    )
                elif length == len(tokens):
                    self._short_items.setdefault(state, set()).add(item_id)
        self._short_state = [0] * len(self._links)
        for state in states_by_length:
            self._short_state[state] = (
                state
                if state in self._short_items
                else self._short_state[self._links[state]]
            )

    def longest_matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each token, yield the state and length of the longest match against any item that ends at that token."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def windows(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, set]]:
        """Yield the start index, exclusive end index and matching item ids for every occurrence of a window."""
        for end, (state, length) in enumerate(self.longest_matches(tokens), start=1):
            if length >= self.window:
                yield end - self.window, end, self._window_items[
                    self._window_state[state]
                ]
            short_state = self._short_state[state]
            while short_state:
                if self._lengths[short_state] <= length:
                    yield end - self._lengths[short_state], end, self._short_items[
                        short_state
                    ]
                short_state = self._short_state[self._links[short_state]]

    def _extend(self, last_state: int, token: int) -> int:
        """Return the state whose longest sequence is that of ``last_state`` plus ``token``, creating it if needed."""
        if token in self._moves[last_state]:
            return self._split(last_state, token)
        new_state = self._add_state({}, 0, self._lengths[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Return the target state of a transition, cloning it if it also represents longer sequences."""
        target = self._moves[state][token]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._lengths[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._lengths.append(length)
        return len(self._links) - 1
