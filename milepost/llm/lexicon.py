"""Minimal acyclic finite-state transducer (FST) from words to token ids (Mihov and Maurel, 2001).

Each arc consumes one byte and emits the ids common to all words that pass through it. Emitting
outputs as early as possible lets words share suffix states. The FST is serialised as one flat
array, so it can be queried in place from a memory-mapped file shared by all workers on a host.
"""

import os
from collections.abc import Mapping, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa

from milepost.llm.blocks import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)

MAX_WORD_BYTES = 64

# This byte never occurs in UTF-8, so it is safe to use as an end-of-word sentinel.
_END_OF_WORD = 0xFF


def compile_lexicon(entries: Mapping[str, Sequence[int]]) -> np.ndarray:
    """Compile a mapping of words to token ids into a minimal FST array for ``Lexicon``."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        words: list[tuple[bytes, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for byte, group in groupby(words, key=lambda word: word[0][depth]):
            arc_words = list(group)
            prefix = os.path.commonprefix([ids for _, ids in arc_words])
            target = (
                0
                if byte == _END_OF_WORD
                else build_state(arc_words, depth + 1, len(prefix))
            )
            arcs.append((byte, target, prefix[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    encoded = (
        (word.encode() + bytes([_END_OF_WORD]), tuple(ids))
        for word, ids in entries.items()
    )
    start = build_state(sorted(encoded), 0, 0)
    keys = [state << 8 | byte for arcs, state in states.items() for byte, _, _ in arcs]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [output for arcs in states for _, _, output in arcs]
    offsets = sizes_to_offsets([len(output) for output in outputs])
    return np.fromiter(
        chain([start, len(keys)], keys, targets, offsets, *outputs), np.int64
    )


class Lexicon:
    """A view over a compiled FST array: arcs keyed by (state, byte), with targets and outputs."""

    def __init__(self, compiled: np.ndarray):
        self.start, num_arcs = compiled[:2]
        sections = np.split(
            np.asarray(compiled[2:]), [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )
        self._keys, self._targets, self._offsets, self._outputs = sections

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found in the lexicon and their token ids, in input order.

        Traversal is vectorised: all words advance one byte per step and stop if no arc matches.
        """
        sizes, data = to_utf8_bytes(words)
        data = np.insert(data, sizes.cumsum(), _END_OF_WORD)
        pos = sizes_to_offsets(sizes + 1)[:-1]
        path = np.zeros(len(data), np.int64)
        found = np.zeros(len(sizes), bool)
        active = np.arange(len(sizes))
        states = np.full(len(sizes), self.start)
        while len(active) and len(self._keys):
            keys = states << 8 | data[pos]
            path[pos] = arcs = self._keys[:-1].searchsorted(keys)
            is_match = self._keys[arcs] == keys
            is_end = data[pos] == _END_OF_WORD
            found[active[is_match & is_end]] = True
            pending = np.flatnonzero(is_match & ~is_end)
            active = active[pending]
            pos = pos[pending] + 1
            states = self._targets[arcs[pending]]
        arcs = path[found.repeat(sizes + 1)]
        counts = self._offsets[arcs + 1] - self._offsets[arcs]
        ids = self._outputs[concat_ranges(self._offsets[arcs], counts)].astype(np.int32)
        return found, to_list_array(
            np.diff(sizes_to_offsets(counts)[sizes_to_offsets(sizes[found] + 1)]), ids
        )
