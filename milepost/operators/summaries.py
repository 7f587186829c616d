"""Multi-column summary statistics, each computed in one scan with fixed-size partial aggregates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)

from milepost.functions.missing import nan_to_null

# The rank error of a quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 20_000

# Distinct counts use 2 ** 15 HyperLogLog registers, for a standard error of 0.6%.
DISTINCT_PRECISION = 15

# A single task merges all quantile sketches of a group. Capping the number of scan tasks keeps the
# merge cost from growing with the table. The session setting overrides this default.
MAX_PARTIAL_SKETCHES = 10_000
PARTIAL_SKETCHES_SETTING = "spark.milepost.partialSketches"

# HyperLogLog sketches are merged in two stages, first in groups of this many partitions.
_SKETCHES_PER_MERGE = 1_000


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    label: str = "column_name",
    **measures: Callable[[str], Column],
) -> DataFrame:
    """Return one row per group and column. Each measure maps a column name to an aggregate.

    Columns are aggregated in wide format and unpivoted afterwards, so the input rows are never
    exploded.
    """
    summaries = [
        struct(
            lit(column).alias(label),
            *(measure(column).alias(name) for name, measure in measures.items()),
        )
        for column in columns
    ]
    wide_df = df.groupBy(*by).agg(array(summaries).alias("_summaries"))
    return wide_df.select(*by, inline("_summaries"))


def rounded_means(df: DataFrame, *columns: str) -> list[Column]:
    """Build ``mean_<column>`` aggregates that ignore nulls and NaNs, rounded to 2 decimals."""
    return [
        F.round(avg(nan_to_null(df, name)), 2).alias(f"mean_{name}") for name in columns
    ]


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count so that quantile sketches can be merged quickly."""
    max_partitions = df.sparkSession.conf.get(
        PARTIAL_SKETCHES_SETTING, str(MAX_PARTIAL_SKETCHES)
    )
    return df.coalesce(int(max_partitions))


def quantiles(
    column: Column | str, percents: Sequence[int], accuracy: int = QUANTILE_ACCURACY
) -> Column:
    """Aggregate to a struct of approximate quantiles ``p<percent>``, each an observed value."""
    values = percentile_approx(
        column, [percent / 100 for percent in percents], accuracy
    )
    return struct(
        *(values[index].alias(f"p{percent}") for index, percent in enumerate(percents))
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate the number of distinct non-null values in each column, regardless of its type."""
    # Hash in a separate projection, which benefits from codegen. Inside the aggregate, Spark would
    # interpret the expression.
    hashed_df = df.selectExpr(
        *(
            f"nvl2(`{name}`, xxhash64(`{name}`), NULL) AS `{name}`"
            for name in df.columns
        )
    )
    sketches_df = hashed_df.groupBy(
        expr(f"spark_partition_id() div {_SKETCHES_PER_MERGE}")
    ).agg(
        *(hll_sketch_agg(name, DISTINCT_PRECISION).alias(name) for name in df.columns)
    )

    def estimate_distinct(name: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(name))

    return summarize_columns(
        sketches_df, df.columns, distinct_estimate=estimate_distinct
    )
