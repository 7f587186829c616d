"""Accident reports by start time and duration.

These reports read the columns that ``with_time_fields`` adds.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    floor,
    isnotnull,
    lit,
    try_divide,
    when,
)

from milepost.functions.times import DAY_NAMES, calendar_fields, duration_hours
from milepost.operators.counts import (
    COUNT_COLUMN,
    Countable,
    count_by,
    count_by_descending,
)
from milepost.operators.summaries import (
    limit_sketch_partitions,
    quantiles,
    rounded_means,
)
from milepost.reports.severity import is_severe

HOURS_PER_DAY = 24


def with_time_fields(accidents: DataFrame) -> DataFrame:
    """Add ``duration_hr`` and the calendar fields derived from ``start_time``."""
    duration = duration_hours("start_time", "end_time")
    return accidents.withColumns(
        {"duration_hr": duration, **calendar_fields("start_time")}
    )


def count_by_hour(accidents: Countable) -> DataFrame:
    """Count accidents per hour of the day."""
    return count_by(accidents, ["hour"])


def count_by_hour_severity(accidents: Countable) -> DataFrame:
    """Count accidents per hour of the day and severity."""
    return count_by(accidents, ["hour", "severity"])


def count_by_weekday(accidents: Countable) -> DataFrame:
    """Count accidents per day of the week, including the day number and name."""
    return count_by(accidents, ["day_of_week", "day_name"])


def count_by_day_of_month(accidents: Countable) -> DataFrame:
    """Count accidents per day of the month."""
    return count_by(accidents, ["day_of_month"])


def count_by_month(accidents: Countable) -> DataFrame:
    """Count accidents per calendar month across all years, in descending order."""
    return count_by_descending(accidents, ["month"])


def count_by_month_severity(accidents: Countable) -> DataFrame:
    """Count accidents per calendar month and severity across all years, in descending order."""
    return count_by_descending(accidents, ["month", "severity"])


def count_by_year_month(accidents: Countable) -> DataFrame:
    """Count accidents per year and month."""
    return count_by(accidents, ["year", "month"])


def count_by_day_night(accidents: Countable) -> DataFrame:
    """Count daytime and nighttime accidents."""
    return count_by(accidents, ["sunrise_sunset"])


def mean_duration(accidents: DataFrame) -> DataFrame:
    """Return the mean hours of traffic impact per severity, including negative durations."""
    return accidents.groupBy("severity").agg(*rounded_means(accidents, "duration_hr"))


def duration_quantiles_by_city(accidents: DataFrame) -> DataFrame:
    """Return the median, 90th and 99th percentiles of non-negative durations per city."""
    valid_durations = limit_sketch_partitions(accidents.where(col("duration_hr") >= 0))
    summary = count_by(
        valid_durations,
        ["state", "city"],
        quantiles=quantiles("duration_hr", [50, 90, 99]),
    )
    return summary.select("state", "city", COUNT_COLUMN, "quantiles.*")


def weekday_hour_grid(accidents: DataFrame) -> DataFrame:
    """Return counts and mean non-negative duration per hour of the week, including empty hours."""
    keys = ["day_of_week", "hour"]
    duration = col("duration_hr")
    hourly_stats = count_by(
        accidents,
        keys,
        severe_count=count_if(is_severe()),
        mean_duration_hr=avg(when(duration >= 0, duration)),
    )
    all_hours = accidents.sparkSession.range(
        len(DAY_NAMES) * HOURS_PER_DAY, numPartitions=1
    ).select(
        (floor(col("id") / HOURS_PER_DAY) + 1).cast("int").alias("day_of_week"),
        (col("id") % HOURS_PER_DAY).cast("int").alias("hour"),
    )
    # At most 169 rows are broadcast: one per hour of the week, plus one for null start times.
    return all_hours.join(broadcast(hourly_stats), keys, "left").fillna(
        0, [COUNT_COLUMN, "severe_count"]
    )


def monthly_trend(*releases: DataFrame) -> DataFrame:
    """Count monthly accidents per state across dataset releases, with the year-over-year ratio."""
    keys = ["state", "year", "month"]
    combined = reduce(DataFrame.union, (release.select(keys) for release in releases))
    prior_year_window = (
        Window.partitionBy("state", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        count_by(combined.where(isnotnull("year")), keys)
        .withColumn(
            "previous_count",
            coalesce(F.sum(COUNT_COLUMN).over(prior_year_window), lit(0)),
        )
        .withColumn("growth", try_divide(COUNT_COLUMN, "previous_count"))
    )
