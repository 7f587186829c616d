"""The suffix automaton of a text (Blumer et al., 1985), which accepts exactly its substrings."""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Pads a column past the end of its text; this byte never occurs in valid UTF-8.
PADDING = 0xFF


@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton stored as (source state, byte, target state) arcs, at most 3 per input byte."""

    arcs: np.ndarray

    @classmethod
    def build(cls, text: bytes) -> Self:
        """Build the automaton byte by byte, in linear time."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links, lengths, last = [-1], [0], 0

        def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
            transitions.append(outgoing)
            suffix_links.append(suffix_link)
            lengths.append(length)
            return len(transitions) - 1

        for byte in text:
            state, last = last, add_state({}, 0, lengths[last] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = transitions[state][byte]
            if lengths[target] > lengths[state] + 1:
                clone = add_state(
                    dict(transitions[target]), suffix_links[target], lengths[state] + 1
                )
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state].get(byte) == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]
        arcs = (
            (state, *transition)
            for state, outgoing in enumerate(transitions)
            for transition in outgoing.items()
        )
        return cls(np.fromiter(arcs, np.dtype((np.int32, 3))))

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in each column's greedy longest-match parse, vectorised over columns.

        A byte that does not occur in the automaton's text counts as its own phrase.
        """
        byte_to_column, table = self._table()
        transitions = np.zeros(byte_matrix.shape[1], np.int32)
        phrase_counts = np.zeros_like(transitions)
        for byte_row in byte_matrix:
            transitions = table.take((transitions >> 1) + byte_to_column.take(byte_row))
            phrase_counts += transitions & 1
        return phrase_counts

    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the byte-to-column lookup and a dense transition table. Each entry is twice the
        target state's row offset, plus 1 if it starts a phrase. Missing transitions restart the
        match at the root."""
        sources, labels, targets = self.arcs.T
        from_root = sources == 0
        width = from_root.sum() + 2
        byte_to_column = np.ones(256, np.int32)
        byte_to_column[PADDING], byte_to_column[labels[from_root]] = 0, np.arange(
            2, width
        )
        restart_row = np.concatenate(
            [[0, 1], 2 * width * targets[from_root] + 1]
        ).astype(np.int32)
        table = np.tile(restart_row, targets.max(initial=0) + 1)
        table[sources * width + byte_to_column[labels]] = (
            2 * width * targets + from_root
        )
        return byte_to_column, table
