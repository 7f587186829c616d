"""NumPy helpers for processing text in size-bounded blocks within a Spark task."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from milepost.llm.columns import sanitize_text

BLOCK_BYTES = 512 * 1024

_ROW_OVERHEAD_BYTES = 256
_HASH_BASE = 0x9E3779B97F4A7C15


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split a batch into row slices, each exceeding ``block_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // block_bytes, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def make_text_udf(
    block_fn: Callable[..., pa.Array], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``block_fn`` to blocks of text and any extra columns."""

    @arrow_udf(return_type)
    def process_blocks(*columns: pa.Array) -> pa.Array:
        blocks = iter_block_slices(columns[0], block_bytes)
        return pa.concat_arrays(
            [block_fn(*(column[block] for column in columns)) for block in blocks]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each expression using it.
    udf = process_blocks.asNondeterministic()
    return lambda text, *extra_cols: udf(sanitize_text(text), *extra_cols)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Group a flat array of values into Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by ``mask``, restoring the original order."""
    indices = np.where(mask, mask.cumsum(), len(true_values) + (~mask).cumsum()) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def to_utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte length of each string and their concatenated UTF-8 bytes."""
    buffer = pc.binary_join(to_list_array([len(strings)], strings), "")[0].as_buffer()
    return pc.binary_length(strings).to_numpy(), np.frombuffer(buffer, np.uint8)


def to_padded_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert numeric Arrow lists to matrix rows, truncated or zero-padded to ``width``."""
    sizes = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    clipped_sizes = np.minimum(sizes, width)
    matrix = np.zeros((len(sizes), width), values.dtype)
    matrix[np.arange(width) < clipped_sizes[:, None]] = values[
        concat_ranges(sizes_to_offsets(sizes)[:-1], clipped_sizes)
    ]
    return matrix


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to distribute 64-bit integers uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class SpanHasher:
    """Computes the polynomial hash of any span of an integer array in constant time."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.view(np.uint64) + 1) * self._powers[:-1], out=self._sums[1:])
        self._unshift = np.uint64(pow(_HASH_BASE, -len(values), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return unsigned 64-bit hashes that depend on each span's content, not its position."""
        aligned = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][starts]
        return mix64(aligned * self._unshift)


class CodePointBuffer:
    """A flat array of code points for a batch of texts, with a newline after each text."""

    def __init__(self, texts: Sequence[str]):
        buffer = "\n".join([*texts, ""]).encode("utf-32-le")
        self.codes = np.frombuffer(buffer, np.uint32).astype(np.int64)
        self.offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        self._alphabet = np.arange(self.codes.max(initial=0) + 1, dtype=np.uint32).view(
            "U1"
        )

    def passing(self, predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return a mask of the characters matching a predicate such as ``np.strings.isalpha``."""
        return predicate(self._alphabet).take(self.codes)

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the positions that hold any of ``characters``."""
        code_points = [ord(character) for character in characters]
        return self.passing(
            lambda alphabet: np.isin(alphabet.view(np.uint32), code_points)
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of words delimited by ASCII whitespace."""
        return find_true_runs(~self.among(" \t\n\v\f\r"))

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions within each text. ``positions`` must be ascending."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each position. ``positions`` must be ascending."""
        return np.repeat(
            np.arange(len(self.offsets) - 1), self.count_per_text(positions)
        )
