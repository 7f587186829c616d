"""Detect near-duplicate embeddings using k-means cells and blockwise cosine similarity.

Identical vectors are deduplicated first. The vectors assigned to each cell (residents) are then
compared with all vectors that probe it (members), one tile at a time. Each tile returns match
counts and a spanning forest rather than the matching pairs. A very large near-duplicate cluster
forms its cell's core, whose internal matches are counted without pairwise comparison. Cells are
grouped into tile-sized regions, so a vector is replicated per region rather than per probed cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from milepost.llm.cells import CellIndex, CellSettings, to_unit_matrix
from milepost.llm.components import find_component_roots, assign_component_ids
from milepost.llm.representatives import deduplicate_by_group
from milepost.llm.skew import attach
from milepost.operators.joins import TILE, split_into_tiles
from milepost.sources.workspace import materialize

MIN_COSINE = 0.95

_DIGEST_COLUMNS = ["digest", "second_digest"]
# Maximum blocks per side of a tile, reduced if the total vector elements would exceed the limit.
_TILE_BLOCKS = 8
_TILE_COMPONENTS = 2**22


@dataclass(frozen=True)
class _VectorBlock:
    """A block of rows from one side of a tile, with L2-normalized vectors."""

    nodes: np.ndarray
    copies: np.ndarray
    homes: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        unit_vectors = to_unit_matrix(table["vector"], table["width"][0].as_py())
        return cls(
            *(table[name].to_numpy() for name in ("node", "copies", "home")),
            unit_vectors
        )

    def take(self, indices: np.ndarray) -> Self:
        return type(self)(
            self.nodes[indices],
            self.copies[indices],
            self.homes[indices],
            self.units[indices],
        )

    def blocks(self, mask: np.ndarray, size: int) -> Iterator[Self]:
        indices = np.flatnonzero(mask)
        return (
            self.take(indices[start : start + size])
            for start in range(0, len(indices), size)
        )


def group_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: CellSettings = CellSettings(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows match if the cosine similarity of their ``embedding`` is at least ``min_cosine`` in double
    precision. ``n_links`` counts direct matches with other rows, including exact duplicates.
    ``component_id`` is the minimum ID in the connected component, and ``kept`` marks rows with that
    ID. Vectors never match if they are null, empty or zero, contain a null or non-finite element,
    or differ in dimension. If all IDs in a group are null, its ``component_id`` is null and all
    its rows are marked as kept.
    """
    component_id = coalesce("component_id", "vec_id")
    return _assign_groups(vectors, min_cosine, settings).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def drop_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: CellSettings = CellSettings(),
) -> DataFrame:
    """Keep exactly one row, with the minimum ID, per ``group_near_duplicate_vectors`` group."""
    members = _assign_groups(vectors, min_cosine, settings).select(
        "root", "vec_id", "digest"
    )
    return deduplicate_by_group(vectors, "vec_id", xxhash64("embedding"), members)


def _assign_groups(
    vectors: DataFrame, min_cosine: float, settings: CellSettings
) -> DataFrame:
    """Return row IDs and digests, plus ``root``, ``component_id`` and ``n_links`` if matched."""
    cleaned_df = vectors.select(
        "vec_id", _null_if_invalid(col("embedding")).alias("vector")
    )
    distinct_df = materialize(
        cleaned_df.dropna(subset="vector")
        .groupBy("vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .select(
            "*", *_build_digest_columns(), monotonically_increasing_id().alias("node")
        )
    )
    matches = materialize(_compare_within_cells(distinct_df, min_cosine, settings))
    match_counts = matches.groupBy("node").agg(F.sum("linked").alias("linked"))
    n_links = coalesce("linked", lit(0)) + col("copies") - 1
    groups = (
        assign_component_ids(distinct_df.drop("vector"), matches.select("node", "root"))
        .join(match_counts, "node", "left")
        .select(*_DIGEST_COLUMNS, "root", "component_id", n_links.alias("n_links"))
    )
    return attach(
        cleaned_df.select("vec_id", *_build_digest_columns()),
        groups,
        _DIGEST_COLUMNS,
        "vec_id",
    )


def _null_if_invalid(vector: Column) -> Column:
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(all_finite & exists(vector, lambda x: x != 0), vector)


def _build_digest_columns() -> list[Column]:
    """Build a 128-bit digest to use as the join key in place of the full vector."""
    hashes = xxhash64("vector"), xxhash64(lit(1), "vector")
    return [hash_col.alias(name) for hash_col, name in zip(hashes, _DIGEST_COLUMNS)]


def _compare_within_cells(
    distinct_df: DataFrame, min_cosine: float, settings: CellSettings
) -> DataFrame:
    cells = CellIndex.fit(distinct_df, min_cosine, settings)
    num_blocks = min(
        max(_TILE_COMPONENTS // (cells.width * settings.block_rows), 1), _TILE_BLOCKS
    )
    tile_rows = num_blocks * settings.block_rows
    num_regions = math.ceil(distinct_df.count() / tile_rows)

    @arrow_udf("struct<home: int, region: int, cells: array<int>>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return cells.place(vectors, num_regions)

    assigned_df = distinct_df.select(
        "node", "copies", "vector", assign_cells("vector").alias("place")
    )
    assigned_df = materialize(
        assigned_df.select(
            "node", "copies", "vector", F.size("vector").alias("width"), "place.*"
        )
    )
    join_keys = ["region", "width"]
    residents, members = split_into_tiles(
        assigned_df.drop("cells"),
        assigned_df.withColumn("region", explode("cells")).drop("cells"),
        join_keys,
        "node",
        tile_rows,
    )
    # Both sides derive from one DataFrame; re-alias the columns to avoid self-join ambiguity.
    members = members.toDF(*members.columns)
    tiles = residents.groupBy(*join_keys, *TILE).cogroup(
        members.groupBy(*join_keys, *TILE)
    )
    compare = partial(_compare_tile, cells, settings.block_rows)
    matches = tiles.applyInArrow(compare, "node long, root long, linked long")
    return matches.union(_link_within_cores(assigned_df))


def _link_within_cores(assigned_df: DataFrame) -> DataFrame:
    """Connect all vectors in each core and count their matches. Each cell has at most one core,
    so ``max_cells`` bounds the broadcast size."""
    members = assigned_df.where("home < 0").select("home", "node", "copies")
    cores = members.groupBy("home").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    match_count = (col("rows") - col("copies")).alias("linked")
    return members.join(broadcast(cores), "home").select("node", "root", match_count)


def _compare_tile(
    cells: CellIndex, block_rows: int, residents: pa.Table, members: pa.Table
) -> pa.Table:
    """Compare the vectors assigned to each cell in a tile with those that probe the cell."""
    results = [
        pa.table(dict.fromkeys(["node", "root", "linked"], np.zeros(0, np.int64)))
    ]
    if len(residents) and len(members):
        left = _VectorBlock.of(residents)
        right = _VectorBlock.of(members)
        home_ids = np.unique(left.homes)
        for home_id, probe_mask in zip(
            home_ids, cells.visits(right.units, right.homes, home_ids).T
        ):
            for left_block in left.blocks(left.homes == home_id, block_rows):
                for right_block in right.blocks(probe_mask, block_rows):
                    matches = left_block.units @ right_block.units.T >= cells.min_cosine
                    if matches.any():
                        results.append(
                            _summarise_links(cells, left_block, right_block, matches)
                        )
    return pa.concat_tables(results).combine_chunks()


def _summarise_links(
    cells: CellIndex,
    residents: _VectorBlock,
    members: _VectorBlock,
    matches: np.ndarray,
) -> pa.Table:
    """Return each matched node's local root and matching row count (``linked``) for two blocks.

    Every match is counted for the resident. It is counted for the member only if the resident does
    not probe the member's home cell, so each match is counted exactly once per endpoint.
    """
    matches = matches & (residents.nodes[:, None] != members.nodes)
    left_idx = np.flatnonzero(matches.any(axis=1))
    right_idx = np.flatnonzero(matches.any(axis=0))
    left = residents.take(left_idx)
    right = members.take(right_idx)
    matches = matches[left_idx][:, right_idx]
    home_ids, home_idx = np.unique(right.homes, return_inverse=True)
    counted_in_reverse = cells.visits(left.units, left.homes, home_ids)[:, home_idx]
    match_counts = [
        matches @ right.copies,
        left.copies @ (matches & ~counted_in_reverse),
    ]
    nodes, node_idx = np.unique(
        np.concatenate([left.nodes, right.nodes]), return_inverse=True
    )
    endpoints = np.nonzero(matches)
    roots = find_component_roots(
        len(nodes), node_idx[endpoints[0]], node_idx[len(left_idx) + endpoints[1]]
    )
    totals = np.bincount(node_idx, np.concatenate(match_counts)).astype(np.int64)
    return pa.table({"node": nodes, "root": nodes[roots], "linked": totals})
