"""Missing-value checks. Nulls and floating-point NaNs count as missing; empty strings do not.

These checks are applied to dozens of columns at a time, so they are built as SQL strings that need
only one JVM call.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType


def nan_to_null(df: DataFrame, col_name: str) -> Column:
    """Convert NaN to null so that aggregates and ``coalesce`` skip it."""
    return expr(_nan_to_null_sql(df, col_name))


def is_missing(df: DataFrame, col_name: str) -> Column:
    """Check whether the column's value is null or NaN. The result is never null."""
    return expr(_is_missing_sql(df, col_name))


def all_present(df: DataFrame, col_names: Iterable[str]) -> Column:
    """Check that none of the given columns has a missing value.

    Unlike ``dropna``, this uses a separate predicate per column, so Spark can prune columns that a
    constant fill has made non-nullable.
    """
    return expr(
        " AND ".join(f"NOT {_is_missing_sql(df, col_name)}" for col_name in col_names)
    )


def _can_be_nan(df: DataFrame, col_name: str) -> bool:
    return isinstance(df.schema[col_name].dataType, (DoubleType, FloatType))


def _nan_to_null_sql(df: DataFrame, col_name: str) -> str:
    return (
        f"nanvl(`{col_name}`, NULL)" if _can_be_nan(df, col_name) else f"`{col_name}`"
    )


def _is_missing_sql(df: DataFrame, col_name: str) -> str:
    return f"isnull({_nan_to_null_sql(df, col_name)})"
