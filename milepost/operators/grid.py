"""Connected components (areas) of grid cells, computed in three passes regardless of their size.

Each pass partitions the grid into square tiles and merges connected cells within each tile. A
component that does not touch its tile's edge is complete. For the others, only the edge cells
continue to the next pass, which uses larger tiles, carrying the component's id and totals. Task
size is therefore bounded by geometry rather than by the data: at most 262,144 cells in the first
pass, 130,816 in the second and, for a grid of 18,001 by 36,001 cells, 737,100 in the third.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from milepost.sources.workspace import materialize

# Each tile size divides the next, and the last tile covers the whole grid.
TILE_SIDES = (512, 4_096, 65_536)

# A cell's id is `row * _ROW_STRIDE + column`. The stride includes padding, so the last cell of a
# row is never treated as a neighbour of the first cell of the next.
_ROW_STRIDE = 2 * TILE_SIDES[-1]
_FORWARD_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def find_connected_areas(cells_df: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Merge cells that share an edge or a corner, summing the integer ``sum_columns``.

    ``cells_df`` has one row per ``row`` and ``column``, both from 0 to 65,535. The result has one
    row per component, identified by the ``row`` and ``column`` of its cell with the lowest id.
    """
    cell_id = col("row").cast("long") * _ROW_STRIDE + col("column")
    pending_df = cells_df.select(
        *(col(name).cast("long") for name in ("row", "column", *sum_columns)),
        cell_id.alias("area"),
        lit(False).alias("is_complete"),
    )
    complete_dfs = []
    for tile_size in TILE_SIDES[:-1]:
        merged_df = materialize(_merge_within_tiles(pending_df, tile_size, sum_columns))
        complete_dfs.append(merged_df.where("is_complete"))
        pending_df = merged_df.where(~col("is_complete"))
    complete_dfs.append(_merge_within_tiles(pending_df, TILE_SIDES[-1], sum_columns))
    return reduce(DataFrame.union, complete_dfs).select(
        floor(col("area") / _ROW_STRIDE).alias("row"),
        (col("area") % _ROW_STRIDE).alias("column"),
        *sum_columns,
    )


def _merge_within_tiles(
    cells_df: DataFrame, tile_size: int, sum_columns: Sequence[str]
) -> DataFrame:
    tile_keys = [
        floor(col(name) / tile_size).alias(f"tile_{name}") for name in ("row", "column")
    ]

    def merge(cells_pdf: pd.DataFrame) -> pd.DataFrame:
        return _merge_tile(cells_pdf, tile_size, list(sum_columns))

    return cells_df.groupBy(tile_keys).applyInPandas(merge, cells_df.schema)


def _merge_tile(
    cells_pdf: pd.DataFrame, tile_size: int, sum_columns: list[str]
) -> pd.DataFrame:
    """Return one row per complete component in a tile, plus the edge cells of incomplete ones."""
    at_edge = _is_on_tile_edge(cells_pdf, tile_size)
    components = cells_pdf.assign(at_edge=at_edge).groupby(_label_components(cells_pdf))
    merged_pdf = cells_pdf.assign(
        area=components["area"].transform("min"),
        is_complete=~components["at_edge"].transform("any"),
        **components[sum_columns].transform("sum"),
    )
    is_complete_representative = (
        merged_pdf["is_complete"] & ~merged_pdf["area"].duplicated()
    )
    result_pdf = merged_pdf[at_edge | is_complete_representative].copy()
    # Keep each component's totals on a single row so the next pass does not double-count them.
    result_pdf.loc[result_pdf["area"].duplicated(), sum_columns] = 0
    return result_pdf


def _is_on_tile_edge(cells_pdf: pd.DataFrame, tile_size: int) -> pd.Series:
    """Return whether each cell could be adjacent to a cell in another tile."""
    edge_offsets = [] if tile_size == TILE_SIDES[-1] else [0, tile_size - 1]
    return (
        (cells_pdf[["row", "column"]] % tile_size)
        .isin(edge_offsets)
        .any(axis="columns")
    )


def _label_components(cells_pdf: pd.DataFrame) -> np.ndarray:
    """Return a component label per cell, connecting cells that are adjacent or already merged."""
    cell_ids = pd.Index(cells_pdf["row"] * _ROW_STRIDE + cells_pdf["column"])
    _, first_indexes, area_codes = np.unique(
        cells_pdf["area"], return_index=True, return_inverse=True
    )
    neighbours = [
        cell_ids.get_indexer(cell_ids + offset) for offset in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    link_targets = np.stack([first_indexes[area_codes], *neighbours])
    links = np.stack(
        [np.nonzero(link_targets >= 0)[1], link_targets[link_targets >= 0]]
    )

    # Union-find: attach each root to its lowest linked root, compress paths, and repeat.
    parent = np.arange(len(cells_pdf))
    while links.size:
        np.minimum.at(parent, links.max(axis=0), links.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        links = parent[links]
        links = links[:, links[0] != links[1]]
    return parent
