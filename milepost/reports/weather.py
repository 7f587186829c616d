"""Reports on weather conditions at the time of accidents.

Cleaning fills missing wind, humidity, visibility and precipitation readings with 0, which biases
statistics on cleaned records toward 0. ``zero_fill_bias`` quantifies this bias.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit

from milepost.cleaning import ZERO_FILL_COLUMNS
from milepost.functions.missing import is_missing, nan_to_null
from milepost.operators.counts import COUNT_COLUMN, Countable, count_by, top_k_groups
from milepost.operators.summaries import (
    limit_sketch_partitions,
    quantiles,
    rounded_means,
    summarize_columns,
)
from milepost.reports.severity import severity_level_counts
from milepost.schema import HIGHEST_SEVERITY, WEATHER_MEASURES

QUARTILES = (25, 50, 75)


def wind_speed_quantiles(
    accidents: DataFrame,
    percents: Sequence[int] = QUARTILES,
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Return approximate wind speed quantiles per severity, plus any aggregates in ``beside``."""
    speed_quantiles = quantiles(
        nan_to_null(accidents, "wind_speed_mph"), percents
    ).alias("speeds")
    summary = (
        limit_sketch_partitions(accidents)
        .groupBy("severity")
        .agg(speed_quantiles, *beside)
    )
    return summary.select("*", "speeds.*").drop("speeds")


def weather_means(
    accidents: DataFrame, measures: Sequence[str] = WEATHER_MEASURES
) -> DataFrame:
    """Return the mean of each weather measure per severity."""
    return accidents.groupBy("severity").agg(*rounded_means(accidents, *measures))


def weather_quartiles_by_severity(accidents: DataFrame) -> DataFrame:
    """Return approximate quartiles per weather measure and severity, ignoring missing values."""
    summary = summarize_columns(
        limit_sketch_partitions(accidents),
        WEATHER_MEASURES,
        by=["severity"],
        present_count=lambda name: count(nan_to_null(accidents, name)),
        quartiles=lambda name: quantiles(nan_to_null(accidents, name), QUARTILES),
    )
    return summary.select("severity", "column_name", "present_count", "quartiles.*")


def top_weather_conditions(accidents: Countable, k: int = 10) -> DataFrame:
    """Return the top ``k`` weather conditions by accident count."""
    return top_k_groups(
        count_by(accidents, ["weather_condition"]), ["weather_condition"], k
    )


def weather_severity_mix(accidents: Countable) -> DataFrame:
    """Return the severity distribution by weather condition and day/night."""
    keys = ["weather_condition", "sunrise_sunset"]
    counts = count_by(accidents, keys, **severity_level_counts(accidents))
    return counts.withColumn(
        "severe_share", col(f"severity_{HIGHEST_SEVERITY}") / col(COUNT_COLUMN)
    )


def zero_fill_bias(raw: DataFrame) -> DataFrame:
    """Compare each zero-filled measure's mean before and after filling, per severity."""

    def fill_with_zero(name: str) -> Column:
        return coalesce(nan_to_null(raw, name), lit(0.0))

    return summarize_columns(
        raw,
        ZERO_FILL_COLUMNS,
        by=["severity"],
        row_count=lambda _: count("*"),
        missing_count=lambda name: count_if(is_missing(raw, name)),
        mean_present=lambda name: avg(nan_to_null(raw, name)),
        mean_zero_filled=lambda name: avg(fill_with_zero(name)),
    )
