"""Queries that export CSV for downstream consumers and report what was written."""

from pyspark.sql import DataFrame, SparkSession

from milepost.cleaning import clean_but_places
from milepost.plans.exports import read_accidents_csv, write_accidents_csv
from milepost.plans.publishing import write_chart_tables, write_report_suite
from milepost.queries import places, severity, times, weather
from milepost.sources.tables import read_accidents
from milepost.sources.workspace import unique_path


def _inventory_sql(
    count_reports: dict[str, str], per_severity_reports: list[str]
) -> str:
    """Build SQL for report row counts and accident totals (null for ``per_severity_reports``)."""
    selects = [
        f"SELECT '{name}', count(*), coalesce(sum(accident_count), 0)::BIGINT FROM ({report_sql})"
        for name, report_sql in count_reports.items()
    ]
    selects += [
        f"SELECT '{name}', count(*), NULL FROM ({severity.COUNT_BY_SEVERITY_SQL})"
        for name in per_severity_reports
    ]
    return (
        f"({' UNION ALL '.join(selects)}) inventory (name, row_count, accident_total)"
    )


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all 14 reports on the cleaned accidents as CSV directories and return a manifest."""
    cleaned_df = clean_but_places(read_accidents(spark, data_dir))
    return write_report_suite(cleaned_df, unique_path(spark, "reports"))


_SUITE_SQL = _inventory_sql(
    {
        "count_by_state": places.COUNT_BY_STATE_SQL,
        "count_by_state_severity": places.COUNT_BY_STATE_SEVERITY_SQL,
        "count_by_city": places.COUNT_BY_CITY_SQL,
        "count_by_city_severity": places.COUNT_BY_CITY_SEVERITY_SQL,
        "share_by_state": places.SHARE_BY_STATE_SQL,
        "share_by_severity": severity.SHARE_BY_SEVERITY_SQL,
        "count_by_hour": times.COUNT_BY_HOUR_SQL,
        "count_by_hour_severity": times.COUNT_BY_HOUR_SEVERITY_SQL,
        "count_by_month": times.COUNT_BY_MONTH_SQL,
        "count_by_weekday": times.COUNT_BY_WEEKDAY_SQL,
    },
    ["median_wind_speed", "quartiles_wind_speed", "mean_wind_chill", "mean_duration"],
)
REPORT_SUITE_SQL = f"SELECT name AS report, row_count, accident_total FROM {_SUITE_SQL}"


def chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 13 small CSV files used by the charts and return a manifest."""
    cleaned_df = clean_but_places(read_accidents(spark, data_dir))
    return write_chart_tables(cleaned_df, unique_path(spark, "charts"))


_CHARTS_SQL = _inventory_sql(
    {
        "count_by_hour": times.COUNT_BY_HOUR_SQL,
        "count_by_month": times.COUNT_BY_MONTH_SQL,
        "count_by_day_night": times.COUNT_BY_DAY_NIGHT_SQL,
        "road_factor_counts": severity.ROAD_FACTOR_COUNTS_SQL,
        "count_by_tmc": severity.COUNT_BY_TMC_SQL,
        "count_by_severity": severity.COUNT_BY_SEVERITY_SQL,
        "count_by_timezone": places.COUNT_BY_TIMEZONE_SQL,
        "top_cities": places.TOP_CITIES_SQL,
        "top_states": places.TOP_STATES_SQL,
        "top_state_shares": places.TOP_STATE_SHARES_SQL,
        "top_weather_conditions": weather.TOP_WEATHER_CONDITIONS_SQL,
    },
    ["weather_by_severity", "mean_wind_chill"],
)
CHART_TABLES_SQL = f"""
    SELECT name AS chart_table,
        name NOT IN ('count_by_hour', 'count_by_month', 'road_factor_counts') AS has_header,
        row_count, accident_total
    FROM {_CHARTS_SQL}"""


def export_accidents_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw table as CSV with the source's header names, and read it back unchanged."""
    path = unique_path(spark, "export")
    write_accidents_csv(read_accidents(spark, data_dir), path)
    return read_accidents_csv(spark, path)


EXPORT_ACCIDENTS_CSV_SQL = "SELECT * FROM accidents"
