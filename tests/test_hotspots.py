"""Tests for connected components on the grid, using flood fill as a reference implementation."""

import math
import random
from collections import defaultdict
from itertools import product

import pytest

from milepost.operators.grid import find_connected_areas
from milepost.queries.places import accident_hotspots
from milepost.reports.places import find_hotspots
from tests.records import make_accidents_table
from tests.support import assert_same_rows, connect_duckdb, collect_rows


def flood_fill(cells: dict[tuple[int, int], tuple[int, ...]]) -> list[tuple]:
    """Return the minimum cell and the summed cell values of each connected component."""
    unvisited, components = set(cells), []
    while unvisited:
        component = [unvisited.pop()]
        for row, column in component:
            neighborhood = product(
                range(row - 1, row + 2), range(column - 1, column + 2)
            )
            neighbors = unvisited.intersection(neighborhood)
            unvisited -= neighbors
            component.extend(neighbors)
        components.append((*min(component), *map(sum, zip(*map(cells.get, component)))))
    return components


def generate_random_cells(
    row: int, column: int, density: float
) -> list[tuple[int, int]]:
    rng = random.Random(row)
    candidate_cells = product(
        range(row - 40, row + 40), range(column - 40, column + 40)
    )
    return [cell for cell in candidate_cells if rng.random() < density]


SHAPES = {
    "speckles over tile corners": generate_random_cells(512, 1024, 0.38)
    + generate_random_cells(4096, 8192, 0.42),
    "diagonals that cross tiles at their corners": [(n, n) for n in range(9_000)]
    + [(n, 24_575 - n) for n in range(9_000)],
    "two arms that meet several tiles away": [
        (n, column) for n in range(100, 9_000) for column in (5, 9)
    ]
    + [(9_000, column) for column in range(6, 9)],
    "the edges of the grid, which do not wrap": list(
        product([0, 1, 65_535], [0, 65_535])
    ),
    "nothing": [],
}


@pytest.mark.parametrize("shape", SHAPES)
def test_connected_areas_match_flood_fill(spark, shape):
    cells = {cell: (1, 2**40 + sum(cell)) for cell in SHAPES[shape]}
    cells_df = spark.createDataFrame(
        [(*cell, *values) for cell, values in cells.items()],
        "row int, column int, size int, weight long",
    )
    assert_same_rows(
        collect_rows(find_connected_areas(cells_df, ["size", "weight"])),
        flood_fill(cells),
    )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_hotspots_match_flood_fill(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    severities_by_cell = defaultdict(list)
    points = connect_duckdb(data_dir).sql(
        "SELECT start_lat, start_lng, severity FROM accidents"
    )
    for lat, lng, severity in points.fetchall():
        if lat is not None and lng is not None and abs(lat) <= 90 and abs(lng) <= 180:
            severities_by_cell[math.floor(lat * 100), math.floor(lng * 100)].append(
                severity
            )
    dense_cells = {
        cell: (1, len(values), values.count(4))
        for cell, values in severities_by_cell.items()
        if values[1:]
    }
    assert_same_rows(
        collect_rows(accident_hotspots(spark, data_dir)), flood_fill(dense_cells)
    )


def test_hotspots_include_boundary_and_exclude_out_of_range_coordinates(spark):
    points = [
        (90.0, 180.0),
        (90.0, -180.0),
        (-90.0, -0.001),
        (90.01, 0.0),
        (0.0, math.inf),
    ] * 2
    accidents_df = make_accidents_table(
        spark, *({"start_lat": lat, "start_lng": lng} for lat, lng in points)
    )
    assert_same_rows(
        collect_rows(find_hotspots(accidents_df)),
        [(9000, 18000, 1, 2, 0), (9000, -18000, 1, 2, 0), (-9000, -1, 1, 2, 0)],
    )
