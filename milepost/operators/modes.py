"""Value counts and modes for multiple columns in a single scan.

Spark's ``mode`` holds all distinct values of a group in one task's memory. Here values are counted
first, which distributes a skewed group by value and can spill to disk. Modes are then selected
from the counts, keeping one candidate per group in each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    min_by,
    row_number,
    struct,
    when,
)

from milepost.functions.missing import nan_to_null
from milepost.operators.counts import (
    COUNT_COLUMN,
    Countable,
    AggregatedCounts,
    count_by,
    get_weighted_rows,
)
from milepost.operators.joins import broadcast_if_small
from milepost.sources.workspace import materialize


def count_text_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count accidents per group, ``column_name`` and non-null ``column_value`` for text columns."""
    name_value_columns = ["column_name", "column_value"]
    unpivoted_df = df.unpivot(list(by), list(columns), *name_value_columns)
    return count_by(
        unpivoted_df.where(isnotnull("column_value")), [*by, *name_value_columns]
    )


def value_counts(
    table: Countable, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one count per group, column and non-missing value, for columns of any type.

    Each row has its value in the original column and null in the other ``columns``.
    """
    df, weight = get_weighted_rows(table)
    values_df = df.withColumns({name: nan_to_null(df, name) for name in columns})
    return (
        values_df.groupingSets([[*by, name] for name in columns], *by, *columns)
        .agg(F.sum(weight).alias(COUNT_COLUMN))
        .dropna(how="all", subset=list(columns))
    )


def mode_from_counts(column: str) -> Column:
    """Return an aggregate expression for the mode of value counts. Ties go to the lowest value."""
    return F.min(when(isnotnull(column), struct(-col(COUNT_COLUMN), column)))[column]


def compute_group_modes(
    table: Countable, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with each column's mode, or null if all its values are missing."""
    return (
        value_counts(table, columns, by)
        .groupBy(*by)
        .agg(*(mode_from_counts(name).alias(name) for name in columns))
    )


def tied_modes(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the ``value_counts`` rows that have their group's highest count, with ``column_name``.

    Groups with a null key are excluded.
    """
    counts_df = materialize(_value_counts_with_column_name(df, columns, by))
    max_counts_df = counts_df.groupBy("column_name", *by).agg(
        F.max(COUNT_COLUMN).alias(COUNT_COLUMN)
    )
    return counts_df.join(
        broadcast_if_small(max_counts_df),
        ["column_name", *by, COUNT_COLUMN],
        "left_semi",
    )


def count_mode_matches(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count non-missing values that equal their group's leave-one-out mode, per ``column_name``.

    Only a group's most frequent value can match, and only if it still ranks first after its count
    is reduced by one. Groups with a null key are excluded.
    """
    group_keys = ["column_name", *by]
    value = struct(*columns)
    rank_window = Window.partitionBy(group_keys).orderBy(desc(COUNT_COLUMN), value)
    counts_df = _value_counts_with_column_name(df.dropna(subset=list(by)), columns, by)
    top_two_df = counts_df.withColumn("place", row_number().over(rank_window)).where(
        "place <= 2"
    )
    adjusted_count = col(COUNT_COLUMN) - (col("place") == 1).cast("int")
    mode = min_by(struct("place", COUNT_COLUMN), struct(-adjusted_count, value)).alias(
        "winner"
    )
    modes_df = (
        top_two_df.where(adjusted_count > 0)
        .groupBy(group_keys)
        .agg(mode)
        .select(*group_keys, "winner.*")
    )
    return count_by(AggregatedCounts(modes_df.where("place = 1")), ["column_name"])


def _value_counts_with_column_name(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    source_column_name = coalesce(*(when(isnotnull(name), name) for name in columns))
    return value_counts(df, columns, by).withColumn("column_name", source_column_name)
