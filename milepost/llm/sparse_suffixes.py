"""Word-level sparse suffix arrays: suffix selection and comparison of sorted suffixes.

A *window* is a sequence of ``min_words`` consecutive words. Its *minimiser* is its lowest-hash
n-gram of ``seed_words`` words, taking the leftmost on ties (Roberts et al., 2004). This depends
only on the window's words, so identical windows have their minimisers at the same offset, and only
suffixes that start at a minimiser need sorting. Each suffix is stored as its seed hash plus 32-bit
hashes of the words its windows cover to the ``right`` of the seed and, in reverse order, to the
``left``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.blocks import (
    CodePointBuffer,
    SpanHasher,
    iter_block_slices,
    to_list_array,
    sizes_to_offsets,
    to_padded_matrix,
    concat_ranges,
    mix64,
)

SUFFIX_SCHEMA = (
    "id long, doc long, position int, seed long, left array<int>, right array<int>"
)
MATCH_SCHEMA = "id long, doc long, start int, end int, is_copy boolean, is_shared boolean, window long"


@dataclass(frozen=True)
class _Minimisers:
    """Word hashes for a block of texts, with each minimiser's first and last window offsets."""

    word_hashes: np.ndarray
    text_starts: np.ndarray
    text: np.ndarray
    place: np.ndarray
    seed: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray


@dataclass(frozen=True)
class SparseSuffixes:
    """Executor-side suffix array operations for a given window length and seed length."""

    min_words: int
    seed_words: int

    @property
    def reach(self) -> int:
        """The number of words in a window outside its seed."""
        return self.min_words - self.seed_words

    def seeds(self, texts: pa.Array) -> pa.Array:
        """Return each text's minimiser hashes in order of position."""
        minimisers = self._minimisers(texts)
        return to_list_array(
            np.bincount(minimisers.text, minlength=len(texts)), minimisers.seed
        )

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``SUFFIX_SCHEMA`` batches for the ``wanted`` minimiser indices of each ``text``."""
        for docs in (
            batch[block]
            for batch in batches
            for block in iter_block_slices(batch["text"])
        ):
            minimisers = self._minimisers(docs["text"])
            text_idx = np.arange(len(docs)).repeat(
                pc.list_value_length(docs["wanted"]).to_numpy()
            )
            minimiser_idx = (
                minimisers.text.searchsorted(text_idx)
                + docs["wanted"].flatten().to_numpy()
            )
            positions = minimisers.place[minimiser_idx]
            word_hashes = minimisers.word_hashes.astype(np.int32)
            left_lengths = positions - minimisers.first_window[minimiser_idx]
            right_lengths = (
                minimisers.last_window[minimiser_idx] + self.reach - positions
            )
            yield pa.record_batch(
                {
                    "id": docs["id"].take(text_idx),
                    "doc": docs["doc"].take(text_idx),
                    "position": (positions - minimisers.text_starts[text_idx]).astype(
                        np.int32
                    ),
                    "seed": minimisers.seed[minimiser_idx],
                    "left": to_list_array(
                        left_lengths,
                        word_hashes[-concat_ranges(1 - positions, left_lengths)],
                    ),
                    "right": to_list_array(
                        right_lengths,
                        word_hashes[
                            concat_ranges(positions + self.seed_words, right_lengths)
                        ],
                    ),
                }
            )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find ``MATCH_SCHEMA`` rows in ``SUFFIX_SCHEMA`` batches sorted by ``seed`` and ``right``.

        A run of windows is flagged ``is_shared`` if it occurs in another document, and ``is_copy``
        if it occurs in an earlier one. A seed at a batch boundary may continue in other batches,
        so its windows with no earlier document in this batch are emitted individually with a
        ``window`` hash, to be resolved later.
        """
        return map(self._compare, batches)

    def _minimisers(self, texts: pa.Array) -> _Minimisers:
        buffer = CodePointBuffer(texts.to_pylist())
        starts, ends = buffer.words()
        word_hashes = SpanHasher(buffer.codes)(starts, ends)
        word_counts = buffer.count_per_text(starts)
        text_starts = sizes_to_offsets(word_counts)[:-1]
        seed_starts = np.arange(max(len(word_hashes) - self.seed_words + 1, 0))
        seeds = SpanHasher(word_hashes)(
            seed_starts, seed_starts + self.seed_words
        ).view(np.int64)

        rolling_min = seeds >> 32 << 32 | seed_starts
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        window_starts = concat_ranges(
            text_starts, (word_counts - self.min_words + 1).clip(0)
        )
        window_minimisers = rolling_min[window_starts] & 0xFFFFFFFF
        first_idx, last_idx = _find_run_bounds(window_minimisers)
        positions = window_minimisers[first_idx]
        text_idx = text_starts.searchsorted(positions, "right") - 1
        return _Minimisers(
            word_hashes,
            text_starts,
            text_idx,
            positions,
            seeds[positions],
            window_starts[first_idx],
            window_starts[last_idx],
        )

    def _compare(self, suffixes: pa.RecordBatch) -> pa.RecordBatch:
        ids, doc_hashes, positions, seeds = (
            column.to_numpy() for column in suffixes.columns[:4]
        )
        seed_groups = np.concatenate([[0], (seeds[1:] != seeds[:-1]).cumsum()]).astype(
            np.int32
        )
        left, right = (
            np.column_stack([seed_groups, to_padded_matrix(suffixes[side], self.reach)])
            for side in ("left", "right")
        )
        # Enumerate each suffix's windows in start order, by the number of words left of the seed.
        max_left_lengths = pc.list_value_length(suffixes["left"]).to_numpy()
        window_counts = (
            max_left_lengths
            + pc.list_value_length(suffixes["right"]).to_numpy()
            - self.reach
            + 1
        )
        row_idx = np.arange(len(ids)).repeat(window_counts)
        left_lengths = -concat_ranges(-max_left_lengths, window_counts)
        right_lengths = self.reach - left_lengths

        left_order = left.view(f"V{left[0].nbytes}").ravel().argsort()
        left_class = _assign_prefix_classes(left[left_order])[
            left_order.argsort()[row_idx], left_lengths
        ]
        right_class = _assign_prefix_classes(right)[row_idx, right_lengths]
        window_keys = (left_lengths * len(ids) + left_class) * len(ids) + right_class
        doc_ranks = np.unique(
            np.rec.fromarrays([ids, doc_hashes]), return_inverse=True
        )[1][row_idx]
        min_ranks, max_ranks = _min_max_by_key(window_keys, doc_ranks)
        is_copy = doc_ranks > min_ranks
        is_shared = max_ranks > min_ranks
        is_pending = ~is_copy & (
            (seed_groups[row_idx] == 0) | (seed_groups[row_idx] == seed_groups[-1])
        )

        window_hashes = np.zeros(len(row_idx), np.uint64)
        pending_rows, inverse_idx = np.unique(row_idx[is_pending], return_inverse=True)
        window_hashes[is_pending] = (
            seeds[row_idx[is_pending]].view(np.uint64)
            + mix64(
                _compute_prefix_hashes(left[pending_rows, 1:])[
                    inverse_idx, left_lengths[is_pending]
                ]
            )
            + _compute_prefix_hashes(right[pending_rows, 1:])[
                inverse_idx, right_lengths[is_pending]
            ]
        )
        run_keys = np.where(
            is_pending, -1 - np.arange(len(row_idx)), 3 * row_idx + is_copy + is_shared
        )
        first_idx, last_idx = _find_run_bounds(run_keys)
        should_emit = (is_pending | is_shared)[first_idx]
        first_idx = first_idx[should_emit]
        last_idx = last_idx[should_emit]
        window_starts = (positions[row_idx] - left_lengths).astype(np.int32)
        return pa.record_batch(
            {
                "id": ids[row_idx[first_idx]],
                "doc": doc_hashes[row_idx[first_idx]],
                "start": window_starts[first_idx],
                "end": window_starts[last_idx] + self.min_words,
                "is_copy": is_copy[first_idx],
                "is_shared": is_shared[first_idx],
                "window": pa.array(
                    window_hashes[first_idx].view(np.int64), mask=~is_pending[first_idx]
                ),
            }
        )


def shared_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filter rows sorted by ``seed`` to seeds in more than one ``doc`` or at a batch boundary."""
    for batch in batches:
        first_idx, last_idx = _find_run_bounds(batch["seed"].to_numpy())
        doc_hashes = batch["doc"].to_numpy()
        is_candidate = np.minimum.reduceat(doc_hashes, first_idx) < np.maximum.reduceat(
            doc_hashes, first_idx
        )
        is_candidate[[0, -1]] = True
        yield batch.filter(is_candidate.repeat(last_idx - first_idx + 1))


def _find_run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary[:-1]), np.flatnonzero(is_boundary[1:])


def _assign_prefix_classes(sorted_rows: np.ndarray) -> np.ndarray:
    """Assign prefix equivalence classes by comparing adjacent sorted rows. Two rows share a class
    id in a column if and only if they are equal up to and including that column."""
    prefix_differs = np.logical_or.accumulate(
        sorted_rows[1:] != sorted_rows[:-1], axis=1
    )
    return np.pad(prefix_differs.cumsum(axis=0), [(1, 0), (0, 0)])


def _min_max_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, return the minimum and maximum value among entries with the same key."""
    unique_keys, group_idx = np.unique(keys, return_inverse=True)
    min_values = np.full(len(unique_keys), values.max())
    max_values = np.full(len(unique_keys), values.min())
    np.minimum.at(min_values, group_idx, values)
    np.maximum.at(max_values, group_idx, values)
    return min_values[group_idx], max_values[group_idx]


def _compute_prefix_hashes(word_hashes: np.ndarray) -> np.ndarray:
    """Hash every prefix of each row, starting with the empty prefix."""
    hashes_with_position = word_hashes.astype(np.int64) << 32 | np.arange(
        1, word_hashes.shape[1] + 1
    )
    return np.pad(
        mix64(hashes_with_position.view(np.uint64)).cumsum(axis=1), [(0, 0), (1, 0)]
    )
