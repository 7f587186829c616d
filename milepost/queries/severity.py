"""Queries about severity, message codes and road features."""

from pyspark.sql import DataFrame, SparkSession

from milepost.cleaning import clean_but_places
from milepost.plans.publishing import publish_report
from milepost.queries.sql_parts import TENTHS_OF_PERCENT_SQL, counts_sql
from milepost.reports import severity
from milepost.schema import ROAD_FLAGS
from milepost.sources.tables import read_accidents


def count_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per severity."""
    return severity.count_by_severity(read_accidents(spark, data_dir))


COUNT_BY_SEVERITY_SQL = counts_sql("severity")


def share_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each severity's percentage of accidents to one decimal place, in descending order."""
    return publish_report(read_accidents(spark, data_dir), "share_by_severity")


SHARE_BY_SEVERITY_SQL = f"""
    SELECT *, {TENTHS_OF_PERCENT_SQL} / 10 AS percentage
    FROM ({COUNT_BY_SEVERITY_SQL}) ORDER BY percentage DESC, severity"""


def count_by_tmc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per traffic message code, with missing codes imputed."""
    return severity.count_by_tmc(clean_but_places(read_accidents(spark, data_dir)))


COUNT_BY_TMC_SQL = counts_sql("tmc")


def road_factor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents near each type of road feature."""
    return severity.road_factor_counts(read_accidents(spark, data_dir))


ROAD_FACTOR_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{flag}' AS factor, count(*) AS accident_count FROM accidents WHERE {flag}"
    for flag in ROAD_FLAGS
)


def road_factor_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean accident severity with and without each road feature nearby."""
    return severity.road_factor_severity(read_accidents(spark, data_dir))


ROAD_FACTOR_SEVERITY_SQL = " UNION ALL ".join(f"""SELECT '{flag}' AS factor,
        count(severity) FILTER ({flag}) AS count_with,
        avg(severity) FILTER ({flag}) AS mean_severity_with,
        count(severity) FILTER (NOT {flag}) AS count_without,
        avg(severity) FILTER (NOT {flag}) AS mean_severity_without
    FROM accidents""" for flag in ROAD_FLAGS)
