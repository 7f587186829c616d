"""A skew-resistant join that keeps partitions balanced when a hot key dominates the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from milepost.operators.joins import Lookup
from milepost.sources.workspace import materialize


def attach(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` to ``df``, broadcasting it if small and salting hot keys otherwise."""
    return Lookup.measure(materialize(lookup_df), join_keys).attach(df, how, salt_by)
