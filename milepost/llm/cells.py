"""Partition the unit sphere into cells with spherical k-means (Dhillon and Modha, 2001).

A large cluster of near duplicates attracts a centroid. The vectors within half the threshold angle
of that centroid form the cell's *core*. By the triangle inequality they all match each other, so
they only need to be compared with vectors outside the core. The core of cell ``c`` has ID ``~c``.

Each vector is assigned a home cell and *probes* every cell whose boundary is within half the
maximum near-duplicate distance. For any matching pair with different home cells, at least one
vector therefore probes the other's home cell, regardless of the data distribution.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from milepost.llm.blocks import to_list_array, to_padded_matrix
from milepost.llm.sampling import sample_lowest_hashes

_VECTOR_BATCH_SIZE = 1024
_SAMPLE_ROWS_PER_CELL = 32
# Dot products of unit vectors quantized to this step are exact in double precision, regardless of
# summation order, so all tasks agree on which cells a vector probes.
_QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class CellSettings:
    """Configuration for the vector index.

    The cell count is roughly the square root of the distinct vector count, up to ``max_cells``.
    Centroids are fitted on at most ``sample_rows`` vectors, and cells are compared in blocks of
    ``block_rows``. These settings only affect performance, never which matches are found.
    """

    max_cells: int = 16_384
    sample_rows: int = 131_072
    iterations: int = 10
    block_rows: int = 2048


@dataclass(frozen=True)
class CellIndex:
    """Index of quantized unit centroids. Vectors are truncated or padded for cell assignment."""

    centroids: np.ndarray
    has_core: np.ndarray
    min_cosine: float

    @classmethod
    def fit(
        cls, distinct_df: DataFrame, min_cosine: float, settings: CellSettings
    ) -> Self:
        """Fit centroids on the ``vector`` column of the rows with the lowest ``digest`` values.

        A cell gets a core if the core would hold at least as many samples as an average cell.
        """
        num_cells = min(math.isqrt(distinct_df.count()), settings.max_cells)
        sample_size = min(num_cells * _SAMPLE_ROWS_PER_CELL, settings.sample_rows)
        sample = sample_lowest_hashes(
            distinct_df, distinct_df.digest, sample_size
        ).toArrow()["vector"]
        if not len(sample):
            return cls(np.ones((1, 1)), np.zeros(1, bool), min_cosine)
        vectors = to_unit_matrix(sample, pc.max(pc.list_value_length(sample)).as_py())
        blocks = np.array_split(vectors, math.ceil(len(vectors) / _VECTOR_BATCH_SIZE))
        centroids = vectors[:num_cells]
        for _ in range(settings.iterations):
            centroids = _deduplicate_centroids(centroids, min_cosine)
            sums = np.zeros_like(centroids)
            for block in blocks:
                np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
            centroids = _l2_normalize(
                np.where(sums.any(axis=1, keepdims=True), sums, centroids)
            )
        core_counts = (
            _is_in_core(block @ centroids.T, min_cosine).sum(axis=0) for block in blocks
        )
        has_core = sum(core_counts) >= len(vectors) / num_cells
        return cls(_quantize(centroids, centroids.shape[1]), has_core, min_cosine)

    @property
    def width(self) -> int:
        """The centroid dimension."""
        return self.centroids.shape[1]

    def place(self, vectors: pa.Array, num_regions: int | None = None) -> pa.Array:
        """Return each vector's ``home`` cell or core and the ``cells`` it probes.

        If ``num_regions`` is set, ``cells`` holds distinct region IDs from ``assign_regions``
        instead. ``region`` is the region of the home cell.
        """
        num_regions = num_regions or len(self.centroids)
        starts = range(0, len(vectors), _VECTOR_BATCH_SIZE)
        blocks = (vectors.slice(start, _VECTOR_BATCH_SIZE) for start in starts)
        return pa.concat_arrays([self._place(block, num_regions) for block in blocks])

    def visits(
        self, unit_vectors: np.ndarray, home_ids: np.ndarray, cell_ids: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of which of the given cells or cores each unit vector probes."""
        points = _quantize(unit_vectors, self.width)
        home_idx = _decode_cell_ids(home_ids)
        cell_idx = _decode_cell_ids(cell_ids)
        home_centroids = self.centroids[home_idx]
        cell_centroids = self.centroids[cell_idx]
        cosines = points @ cell_centroids.T
        cosine_gaps = np.vecdot(points, home_centroids)[:, None] - cosines
        squared_distances = (
            np.vecdot(home_centroids, home_centroids)[:, None]
            + np.vecdot(cell_centroids, cell_centroids)
            - 2 * home_centroids @ cell_centroids.T
        )
        # Matching vectors with different home cells lie on opposite sides of the cell boundary,
        # so one of them is within half their distance of that boundary.
        margin = math.sqrt(2 - 2 * self.min_cosine) / 2 + _quantization_error_bound(
            self.width
        )
        # Any match of a core member is within 1.5 times the threshold angle of the core's centroid.
        min_probe_cosine = math.cos(
            min(1.5 * math.acos(self.min_cosine), math.pi)
        ) - _quantization_error_bound(self.width)
        far_from_core = (cell_ids < 0) & (cosines < min_probe_cosine)
        in_own_core = (home_ids < 0)[:, None] & (home_idx[:, None] == cell_idx)
        return (
            (cosine_gaps <= margin * np.sqrt(squared_distances))
            & ~far_from_core
            & ~in_own_core
        )

    def _place(self, vectors: pa.Array, num_regions: int) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        points = np.zeros((len(vectors), self.width))
        # Normalize before truncating, so truncation cannot increase the distance between vectors.
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            points[rows] = _quantize(
                to_unit_matrix(vectors.take(rows), dim), self.width
            )
        cosines = points @ self.centroids.T
        home_ids = cosines.argmax(axis=1)
        near_centroid = _is_in_core(
            cosines.max(axis=1) - _quantization_error_bound(self.width), self.min_cosine
        )
        in_core = (dims == self.width) & self.has_core[home_ids] & near_centroid
        home_ids = np.where(in_core, ~home_ids, home_ids).astype(np.int32)

        cell_ids = np.concatenate(
            [np.arange(len(self.centroids)), ~np.flatnonzero(self.has_core)]
        )
        region_ids, region_idx = np.unique(
            assign_regions(cell_ids, num_regions), return_inverse=True
        )
        rows, probed_idx = np.nonzero(self.visits(points, home_ids, cell_ids))
        region_mask = np.zeros((len(home_ids), len(region_ids)), bool)
        region_mask[rows, region_idx[probed_idx]] = True
        probed_regions = to_list_array(
            region_mask.sum(axis=1),
            region_ids[np.nonzero(region_mask)[1]].astype(np.int32),
        )
        return pa.StructArray.from_arrays(
            [home_ids, assign_regions(home_ids, num_regions), probed_regions],
            ["home", "region", "cells"],
        )


def assign_regions(cell_ids: np.ndarray, num_regions: int) -> np.ndarray:
    """Assign cells to regions round-robin. Cores get as many separate regions with negative IDs."""
    return np.where(cell_ids < 0, ~(~cell_ids % num_regions), cell_ids % num_regions)


def to_unit_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with L2-normalized rows."""
    return _l2_normalize(to_padded_matrix(vectors, width).astype(np.float64))


def _decode_cell_ids(cell_ids: np.ndarray) -> np.ndarray:
    return np.where(cell_ids < 0, ~cell_ids, cell_ids)


def _quantize(unit_vectors: np.ndarray, width: int) -> np.ndarray:
    """Quantize unit vectors and truncate or zero-pad them to ``width``."""
    rounded = np.rint(unit_vectors[:, :width] / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    return np.pad(rounded, [(0, 0), (0, width - rounded.shape[1])])


def _quantization_error_bound(width: int) -> float:
    """Return an upper bound on the quantization error of a unit-vector cosine or distance."""
    return 2 * math.sqrt(width) * _QUANTIZATION_STEP


def _is_in_core(cosines: np.ndarray, min_cosine: float) -> np.ndarray:
    """Check whether each cosine to a centroid corresponds to less than half the threshold angle."""
    return cosines >= math.sqrt((1 + min_cosine) / 2) + 1e-9


def _deduplicate_centroids(centroids: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop centroids that match an earlier one. Multiple centroids in a near-duplicate cluster
    would split it into cells that every member has to probe."""
    duplicate_masks = []
    for start in range(0, len(centroids), _VECTOR_BATCH_SIZE):
        matches = (
            centroids[start : start + _VECTOR_BATCH_SIZE] @ centroids.T >= min_cosine
        )
        duplicate_masks.append(np.tril(matches, start - 1).any(axis=1))
    return centroids[~np.concatenate(duplicate_masks)]


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, scaling by its max magnitude first to avoid overflow or underflow."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    matrix = matrix / np.where(max_abs > 0, max_abs, 1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1)
