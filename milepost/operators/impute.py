"""Missing value imputation. Never drops or duplicates rows, or changes non-missing values."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull

from milepost.functions.missing import nan_to_null
from milepost.operators.counts import Countable, AggregatedCounts
from milepost.operators.joins import Lookup
from milepost.operators.modes import compute_group_modes
from milepost.sources.workspace import materialize


def fill(
    df: DataFrame, fill_values: Mapping[str, Column | float | str | None]
) -> DataFrame:
    """Impute each column from a constant or an expression. A null fill value has no effect."""
    expressions, constants = {}, {}
    for name, value in fill_values.items():
        if isinstance(value, Column):
            expressions[name] = coalesce(nan_to_null(df, name), value, name)
        elif value is not None:
            constants[name] = value
    return df.withColumns(expressions).fillna(constants)


def fill_from_lookup(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Join on the lookup's keys and impute missing values from its non-key columns."""
    fill_aliases = {
        name: f"_fill_{name}" for name in lookup.rows.columns if name not in lookup.keys
    }
    joined_df = replace(
        lookup, rows=lookup.rows.withColumnsRenamed(fill_aliases)
    ).attach(df)
    filled_df = fill(
        joined_df, {name: col(alias) for name, alias in fill_aliases.items()}
    )
    return filled_df.select(df.columns)


def build_mode_lookup(
    table: Countable, columns: Sequence[str], by: Sequence[str]
) -> Lookup:
    """Build a lookup of each column's mode per group."""
    return Lookup.measure(materialize(compute_group_modes(table, columns, by)), by)


def fill_counts_with_mode(
    counts: AggregatedCounts, column: str, by: Sequence[str]
) -> AggregatedCounts:
    """Impute null ``column`` values in aggregated counts with their group's mode.

    Summing the result is equivalent to imputing the raw records and recounting, but avoids a
    second scan. Only rows with a null value are joined. ``counts`` should be materialized.
    """
    missing_df = counts.rows.where(isnull(column)).drop(column)
    filled_df = missing_df.join(
        compute_group_modes(counts, [column], by), list(by), "left"
    )
    return AggregatedCounts(counts.rows.where(isnotnull(column)).unionByName(filled_df))
