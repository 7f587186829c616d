"""Queries about when accidents happen and how long they last."""

from pyspark.sql import DataFrame, SparkSession

from milepost.cleaning import clean_but_places
from milepost.plans.publishing import publish_report
from milepost.queries.sql_parts import counts_sql
from milepost.reports import times
from milepost.sources.tables import read_accidents

# The raw table with each accident's duration and calendar fields.
TIMED_SQL = """
    SELECT *,
        round(date_diff('second', start_time, end_time) / 36)::BIGINT / 100 AS duration_hr,
        hour(start_time)::INT AS hour,
        month(start_time)::INT AS month,
        year(start_time)::INT AS year,
        dayofweek(start_time)::INT + 1 AS day_of_week,
        dayname(start_time) AS day_name,
        day(start_time)::INT AS day_of_month
    FROM accidents"""


def _load_with_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return times.with_time_fields(read_accidents(spark, data_dir))


def _counts_by_time_sql(group_keys: str, largest_first: bool = False) -> str:
    return counts_sql(group_keys, largest_first, records=TIMED_SQL)


def accident_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident's duration in hours and the calendar fields of its start time."""
    return _load_with_time_fields(spark, data_dir).select(
        "id",
        "duration_hr",
        "hour",
        "month",
        "year",
        "day_of_week",
        "day_name",
        "day_of_month",
    )


ACCIDENT_TIME_FEATURES_SQL = f"""
    SELECT id, duration_hr, hour, month, year, day_of_week, day_name, day_of_month
    FROM ({TIMED_SQL})"""


def count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accident counts per hour of the day."""
    return publish_report(read_accidents(spark, data_dir), "count_by_hour")


COUNT_BY_HOUR_SQL = _counts_by_time_sql("hour")


def count_by_hour_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accident counts per hour of the day and severity."""
    return publish_report(read_accidents(spark, data_dir), "count_by_hour_severity")


COUNT_BY_HOUR_SEVERITY_SQL = _counts_by_time_sql("hour, severity")


def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accident counts per calendar month, sorted by descending count."""
    return publish_report(read_accidents(spark, data_dir), "count_by_month")


COUNT_BY_MONTH_SQL = _counts_by_time_sql("month", largest_first=True)


def count_by_month_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per calendar month and severity, sorted by descending count."""
    return times.count_by_month_severity(_load_with_time_fields(spark, data_dir))


COUNT_BY_MONTH_SEVERITY_SQL = _counts_by_time_sql("month, severity", largest_first=True)


def count_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accident counts per day of the week."""
    return publish_report(read_accidents(spark, data_dir), "count_by_weekday")


COUNT_BY_WEEKDAY_SQL = _counts_by_time_sql("day_of_week, day_name")


def count_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per day of the month."""
    return times.count_by_day_of_month(_load_with_time_fields(spark, data_dir))


COUNT_BY_DAY_OF_MONTH_SQL = _counts_by_time_sql("day_of_month")


def count_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per year and month."""
    return times.count_by_year_month(_load_with_time_fields(spark, data_dir))


COUNT_BY_YEAR_MONTH_SQL = _counts_by_time_sql("year, month")


def count_by_day_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daytime and nighttime accidents, treating missing values as daytime."""
    return times.count_by_day_night(clean_but_places(read_accidents(spark, data_dir)))


COUNT_BY_DAY_NIGHT_SQL = counts_sql("sunrise_sunset")


def mean_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean duration of traffic impact per severity."""
    return publish_report(read_accidents(spark, data_dir), "mean_duration")


MEAN_DURATION_SQL = f"""
    SELECT severity, round(avg(duration_hr), 2) AS mean_duration_hr
    FROM ({TIMED_SQL}) GROUP BY severity"""


def duration_quantiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration quantiles per city, since months-long closures skew the mean."""
    return times.duration_quantiles_by_city(_load_with_time_fields(spark, data_dir))


def weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and mean duration per weekday and hour, to show weekly traffic patterns."""
    return times.weekday_hour_grid(_load_with_time_fields(spark, data_dir))


WEEKDAY_HOUR_GRID_SQL = f"""
    WITH week AS (
        SELECT (range // 24 + 1)::INT AS day_of_week, (range % 24)::INT AS hour FROM range(168))
    SELECT day_of_week, hour, count(id) AS accident_count,
        count(*) FILTER (severity = 4) AS severe_count,
        avg(duration_hr) FILTER (duration_hr >= 0) AS mean_duration_hr
    FROM week LEFT JOIN ({TIMED_SQL}) USING (day_of_week, hour) GROUP BY ALL"""
