"""Counting accidents by group, and ranking the groups."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    grouping_id,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from milepost.sources.workspace import materialize

COUNT_COLUMN = "accident_count"


@dataclass(frozen=True)
class AggregatedCounts:
    """A pre-aggregated DataFrame in which each row represents ``accident_count`` accidents.

    Counting functions accept it in place of raw records, so one scan can serve many reports. In a
    plain DataFrame every row counts once, regardless of its column names.
    """

    rows: DataFrame

    def where(self, condition: Column | str) -> Self:
        """Return the counts filtered by ``condition``."""
        return type(self)(self.rows.where(condition))


Countable = DataFrame | AggregatedCounts


def get_weighted_rows(table: Countable) -> tuple[DataFrame, Column]:
    """Return the underlying DataFrame and a weight column giving the accidents per row."""
    return (
        (table.rows, col(COUNT_COLUMN))
        if isinstance(table, AggregatedCounts)
        else (table, lit(1))
    )


def count_where(table: Countable, condition: Column) -> Column:
    """Return an aggregate expression that counts the accidents matching ``condition``."""
    _, weight = get_weighted_rows(table)
    return F.sum(when(condition, weight).otherwise(0))


def count_by(
    table: Countable, keys: Sequence[str | Column], **measures: Column
) -> DataFrame:
    """Count accidents per group and append any named aggregates. Null keys are included."""
    df, weight = get_weighted_rows(table)
    return df.groupBy(*keys).agg(
        F.sum(weight).alias(COUNT_COLUMN),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def count_by_grouping_sets(
    df: DataFrame, *key_sets: Sequence[str]
) -> list[AggregatedCounts]:
    """Return materialized counts for each of several distinct grouping sets, in a single scan."""
    keys = list(dict.fromkeys(chain.from_iterable(key_sets)))
    counts_df = materialize(
        df.groupingSets([list(key_set) for key_set in key_sets], *keys).agg(
            count("*").alias(COUNT_COLUMN), grouping_id().alias("_left_out")
        )
    )

    def get_grouping_id(key_set: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in key_set
        )

    return [
        AggregatedCounts(
            counts_df.where(col("_left_out") == get_grouping_id(key_set)).select(
                *key_set, COUNT_COLUMN
            )
        )
        for key_set in key_sets
    ]


def grand_total(counts_df: DataFrame) -> Column:
    """Return the sum of all counts as a scalar subquery."""
    return counts_df.agg(F.sum(COUNT_COLUMN)).scalar()


def descending_order(keys: Sequence[str], measure: str = COUNT_COLUMN) -> list[Column]:
    """Return the report sort order: measure descending, then keys ascending with nulls last."""
    return [desc(measure), *map(asc_nulls_last, keys)]


def count_by_descending(table: Countable, keys: Sequence[str]) -> DataFrame:
    """Count accidents per group, sorted by descending count."""
    return count_by(table, keys).orderBy(descending_order(keys))


def top_k_groups(counts_df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` largest groups in order, with ``rank_no``.

    Each task emits only its local top ``k`` rows.
    """
    sort_order = descending_order(keys)
    rank = row_number().over(Window.orderBy(sort_order))
    return counts_df.orderBy(sort_order).limit(k).select(rank.alias("rank_no"), "*")


def top_k_groups_within(
    counts_df: DataFrame, by: str, keys: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` largest groups for each value of ``by``, with ``rank_no``.

    Spark also applies the row number limit before the shuffle, so each task sends at most ``k``
    rows per value, however many groups that value has.
    """
    rank = row_number().over(Window.partitionBy(by).orderBy(descending_order(keys)))
    return counts_df.withColumn("rank_no", rank).where(col("rank_no") <= k)


def rank_all_groups(
    counts_df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_no`` and ``running_count`` by descending count, partitioned by ``by``.

    A plain window would sort the whole ranking in one task. Instead, the rows are range-partitioned
    and ranked within each partition, and only one row per partition goes through the window that
    computes the cumulative offsets. The ``by`` columns must not be null.
    """
    sort_order = descending_order(keys)
    partition_keys = [*by, "_range"]
    # Range bounds are sampled, so materialize the partitions to keep both reads consistent.
    partitioned_df = materialize(
        counts_df.repartitionByRange(*by, *sort_order).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_totals_df = count_by(
        AggregatedCounts(partitioned_df), partition_keys, groups=count("*")
    )
    offset_window = Window.partitionBy(*by).orderBy("_range")
    offsets_df = partition_totals_df.select(
        *partition_keys,
        (F.sum("groups").over(offset_window) - col("groups")).alias("_groups_before"),
        (F.sum(COUNT_COLUMN).over(offset_window) - col(COUNT_COLUMN)).alias(
            "_count_before"
        ),
    )
    local_window = Window.partitionBy(partition_keys).orderBy(sort_order)
    return partitioned_df.join(offsets_df, partition_keys).select(
        *counts_df.columns,
        (col("_groups_before") + row_number().over(local_window))
        .cast("int")
        .alias("rank_no"),
        (col("_count_before") + F.sum(COUNT_COLUMN).over(local_window)).alias(
            "running_count"
        ),
    )
