"""Accident reports by location."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, lit

from milepost.functions.numbers import whole_percent
from milepost.operators.counts import (
    COUNT_COLUMN,
    Countable,
    AggregatedCounts,
    count_by,
    grand_total,
    descending_order,
    rank_all_groups,
    count_by_descending,
    top_k_groups,
    top_k_groups_within,
)
from milepost.operators.grid import find_connected_areas
from milepost.operators.joins import join_null_safe
from milepost.reports.severity import severity_level_counts, is_severe

CELLS_PER_DEGREE = 100


def count_by_state(accidents: Countable) -> DataFrame:
    """Count accidents per state, in descending order."""
    return count_by_descending(accidents, ["state"])


def count_by_state_severity(accidents: Countable) -> DataFrame:
    """Count accidents per state and severity, in descending order."""
    return count_by_descending(accidents, ["state", "severity"])


def count_by_city(accidents: Countable) -> DataFrame:
    """Count accidents per city, in descending order. Same-named cities are separated by state."""
    return count_by_descending(accidents, ["state", "city"])


def count_by_city_severity(accidents: Countable) -> DataFrame:
    """Count accidents per city and severity, in descending order."""
    return count_by_descending(accidents, ["state", "city", "severity"])


def count_by_timezone(accidents: Countable) -> DataFrame:
    """Count accidents per time zone."""
    return count_by(accidents, ["timezone"])


def severe_count_by_state(accidents: Countable) -> DataFrame:
    """Count accidents of the highest severity per state."""
    return count_by(accidents.where(is_severe()), ["state"])


def share_by_state(accidents: Countable) -> DataFrame:
    """Return each state's share of all accidents as a whole percentage, in descending order."""
    return _state_shares(accidents).orderBy(descending_order(["state"], "percentage"))


def top_states(accidents: Countable, k: int = 10) -> DataFrame:
    """Return the top ``k`` states by accident count."""
    return top_k_groups(count_by(accidents, ["state"]), ["state"], k)


def top_state_shares(accidents: Countable, k: int = 15) -> DataFrame:
    """Return the top ``k`` states by accident count, with their percentages of all accidents."""
    return top_k_groups(_state_shares(accidents), ["state"], k)


def top_cities(accidents: Countable, k: int = 10) -> DataFrame:
    """Return the top ``k`` cities by accident count."""
    return top_k_groups(count_by(accidents, ["state", "city"]), ["state", "city"], k)


def top_cities_by_severity(accidents: Countable, k: int = 3) -> DataFrame:
    """Return each severity's top ``k`` cities by accident count, with their share of its total."""
    counts = count_by(accidents, ["severity", "state", "city"])
    top_counts = top_k_groups_within(counts, "severity", ["state", "city"], k)
    totals = count_by(AggregatedCounts(counts), ["severity"]).withColumnRenamed(
        COUNT_COLUMN, "total"
    )
    share = (col(COUNT_COLUMN) / col("total")).alias("severity_share")
    return join_null_safe(top_counts, totals, ["severity"], "inner").select(
        "severity", "rank_no", "state", "city", COUNT_COLUMN, share
    )


def state_concentration(accidents: Countable) -> DataFrame:
    """Rank states by accident count with cumulative share, flagging those needed to reach 50%."""
    ranked = rank_all_groups(count_by(accidents, ["state"]), ["state"])
    total = grand_total(ranked)
    running_count = col("running_count")
    return ranked.select(
        "state",
        COUNT_COLUMN,
        "rank_no",
        (running_count / total).alias("running_share"),
        ((running_count - col(COUNT_COLUMN)) * 2 < total).alias("in_top_half"),
    )


def place_severity_totals(accidents: Countable) -> DataFrame:
    """Roll up severity counts to city, state and overall totals, labeled by ``place_level``."""
    severity_aggs = severity_level_counts(accidents)
    cities = count_by(accidents, ["state", "city"], **severity_aggs)
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in (COUNT_COLUMN, *severity_aggs)
    ]
    levels = {
        "city": cities,
        "state": cities.groupBy("state").agg(*sums),
        "all": cities.agg(*sums),
    }
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            df.select(lit(level).alias("place_level"), "*")
            for level, df in levels.items()
        ),
    )


def find_hotspots(accidents: DataFrame, min_per_cell: int = 2) -> DataFrame:
    """Find spatial clusters of accidents, independent of city boundaries and spellings.

    Coordinates are bucketed into a 0.01-degree grid. Adjacent cells with at least ``min_per_cell``
    accidents each form one hotspot, identified by its minimum cell.
    """
    row_offset = 90 * CELLS_PER_DEGREE
    column_offset = 180 * CELLS_PER_DEGREE
    latitude = col("start_lat")
    longitude = col("start_lng")
    valid_points = accidents.where(
        latitude.between(-90, 90) & longitude.between(-180, 180)
    )
    cell_keys = [
        (floor(latitude * CELLS_PER_DEGREE) + row_offset).alias("row"),
        (floor(longitude * CELLS_PER_DEGREE) + column_offset).alias("column"),
    ]
    cells = count_by(
        valid_points, cell_keys, severe_count=count_if(is_severe()), cell_count=lit(1)
    )
    sum_columns = ["cell_count", COUNT_COLUMN, "severe_count"]
    return find_connected_areas(
        cells.where(col(COUNT_COLUMN) >= min_per_cell), sum_columns
    ).select(
        (col("row") - row_offset).cast("int").alias("cell_lat"),
        (col("column") - column_offset).cast("int").alias("cell_lng"),
        *sum_columns,
    )


def _state_shares(accidents: Countable) -> DataFrame:
    counts = count_by(accidents, ["state"])
    return counts.withColumn(
        "percentage", whole_percent(col(COUNT_COLUMN), grand_total(counts))
    )
