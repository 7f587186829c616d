"""Queries on weather conditions at the time of accidents."""

from pyspark.sql import DataFrame, SparkSession

from milepost.cleaning import clean_but_places
from milepost.plans.publishing import publish_report
from milepost.queries.cleaning import CLEAN_ACCIDENTS_SQL
from milepost.queries.sql_parts import LEVEL_COUNTS_SQL, counts_sql, top_k_sql
from milepost.reports import weather
from milepost.schema import WEATHER_MEASURES
from milepost.sources.tables import read_accidents


def _load_cleaned_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_but_places(read_accidents(spark, data_dir))


def median_wind_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the approximate median wind speed per severity. A missing speed counts as 0."""
    return publish_report(read_accidents(spark, data_dir), "median_wind_speed")


def quartiles_wind_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the approximate wind speed quartiles per severity. A missing speed counts as 0."""
    return publish_report(read_accidents(spark, data_dir), "quartiles_wind_speed")


def weather_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each of the seven weather measures per severity, after cleaning."""
    return weather.weather_means(_load_cleaned_accidents(spark, data_dir))


WEATHER_BY_SEVERITY_SQL = f"""
    SELECT severity,
        {", ".join(f"round(avg({name}), 2) AS mean_{name}" for name in WEATHER_MEASURES)}
    FROM ({CLEAN_ACCIDENTS_SQL}) GROUP BY severity"""


def mean_wind_chill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean wind chill per severity. A missing wind chill counts as 0."""
    return publish_report(read_accidents(spark, data_dir), "mean_wind_chill")


MEAN_WIND_CHILL_SQL = (
    f"SELECT severity, mean_wind_chill_f FROM ({WEATHER_BY_SEVERITY_SQL})"
)


def weather_quartiles_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles per weather measure and severity, ignoring missing values."""
    return weather.weather_quartiles_by_severity(read_accidents(spark, data_dir))


def top_weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten weather conditions by accident count, after cleaning."""
    return weather.top_weather_conditions(_load_cleaned_accidents(spark, data_dir))


TOP_WEATHER_CONDITIONS_SQL = top_k_sql(
    counts_sql("weather_condition"), "weather_condition", 10
)


def weather_severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity distribution by weather condition and day/night, after cleaning."""
    return weather.weather_severity_mix(_load_cleaned_accidents(spark, data_dir))


WEATHER_SEVERITY_MIX_SQL = f"""
    SELECT weather_condition, sunrise_sunset, count(*) AS accident_count, {LEVEL_COUNTS_SQL},
        severity_4 / accident_count AS severe_share
    FROM ({CLEAN_ACCIDENTS_SQL}) GROUP BY weather_condition, sunrise_sunset"""


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much zero-filling missing readings biases the published means per severity."""
    return weather.zero_fill_bias(read_accidents(spark, data_dir))


ZERO_FILL_BIAS_SQL = f"""
    SELECT severity, column_name, count(*) AS row_count, count(*) - count(reading) AS missing_count,
        avg(reading) AS mean_present, avg(coalesce(reading, 0)) AS mean_zero_filled
    FROM (
        SELECT severity, column_name, if(isnan(raw), NULL, raw) AS reading
        FROM accidents UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
            humidity_pct, precipitation_in, wind_chill_f, wind_speed_mph, visibility_mi)))
    GROUP BY ALL"""
