"""Queries about where accidents happen. Missing cities and time zones use their imputed values."""

from pyspark.sql import DataFrame, SparkSession

from milepost.cleaning import tally_as_cleaned
from milepost.operators.counts import AggregatedCounts
from milepost.plans.publishing import publish_report
from milepost.queries.cleaning import CLEAN_ACCIDENTS_SQL
from milepost.queries.sql_parts import (
    LEVEL_COUNTS_SQL,
    TENTHS_OF_PERCENT_SQL,
    counts_sql,
    top_k_sql,
)
from milepost.reports import places, secondary
from milepost.sources.tables import read_accidents


def _city_tally(spark: SparkSession, data_dir: str, *also_by: str) -> AggregatedCounts:
    return tally_as_cleaned(read_accidents(spark, data_dir), "city", also_by)


def count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accident counts per state in descending order."""
    return publish_report(read_accidents(spark, data_dir), "count_by_state")


COUNT_BY_STATE_SQL = counts_sql("state", largest_first=True)


def count_by_state_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accident counts per state and severity in descending order."""
    return publish_report(read_accidents(spark, data_dir), "count_by_state_severity")


COUNT_BY_STATE_SEVERITY_SQL = counts_sql("state, severity", largest_first=True)


def count_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accident counts per city in descending order."""
    return publish_report(read_accidents(spark, data_dir), "count_by_city")


COUNT_BY_CITY_SQL = counts_sql("state, city", largest_first=True)


def count_by_city_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accident counts per city and severity in descending order."""
    return publish_report(read_accidents(spark, data_dir), "count_by_city_severity")


COUNT_BY_CITY_SEVERITY_SQL = counts_sql("state, city, severity", largest_first=True)


def count_by_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per time zone."""
    return places.count_by_timezone(
        tally_as_cleaned(read_accidents(spark, data_dir), "timezone")
    )


COUNT_BY_TIMEZONE_SQL = counts_sql("timezone")


def severe_count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents of the highest severity per state."""
    return places.severe_count_by_state(read_accidents(spark, data_dir))


SEVERE_COUNT_BY_STATE_SQL = """
    SELECT state, count(*) AS accident_count FROM accidents WHERE severity = 4 GROUP BY state"""


def share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each state's share of all accidents as a whole percentage, in descending order."""
    return publish_report(read_accidents(spark, data_dir), "share_by_state")


SHARE_BY_STATE_SQL = f"""
    SELECT *, (({TENTHS_OF_PERCENT_SQL} + 5) // 10)::DOUBLE AS percentage
    FROM ({counts_sql("state")}) ORDER BY percentage DESC, state"""


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten states with the most accidents."""
    return places.top_states(read_accidents(spark, data_dir))


TOP_STATES_SQL = top_k_sql(counts_sql("state"), "state", 10)


def top_state_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 states with the largest shares of all accidents."""
    return places.top_state_shares(read_accidents(spark, data_dir))


TOP_STATE_SHARES_SQL = top_k_sql(SHARE_BY_STATE_SQL, "state", 15)


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cities with the most accidents."""
    return places.top_cities(_city_tally(spark, data_dir))


TOP_CITIES_SQL = top_k_sql(counts_sql("state, city"), "state, city", 10)


def top_cities_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cities with the most accidents at each severity."""
    return places.top_cities_by_severity(_city_tally(spark, data_dir, "severity"))


TOP_CITIES_BY_SEVERITY_SQL = f"""
    SELECT severity,
        (row_number() OVER (level ORDER BY accident_count DESC, state, city))::INT AS rank_no,
        state, city, accident_count,
        accident_count / sum(accident_count) OVER level AS severity_share
    FROM ({counts_sql("severity, state, city")})
    WINDOW level AS (PARTITION BY severity)
    QUALIFY rank_no <= 3"""


def state_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states with cumulative shares, flagging the top ones covering half of all accidents."""
    return places.state_concentration(read_accidents(spark, data_dir))


STATE_CONCENTRATION_SQL = f"""
    SELECT state, accident_count, rank_no, running / total AS running_share,
        2 * (running - accident_count) < total AS in_top_half
    FROM (
        SELECT *, (row_number() OVER ranking)::INT AS rank_no,
            sum(accident_count) OVER ranking AS running, sum(accident_count) OVER () AS total
        FROM ({counts_sql("state")})
        WINDOW ranking AS (ORDER BY accident_count DESC, state))"""


def place_severity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accident counts by severity at the city, state and overall levels."""
    return places.place_severity_totals(_city_tally(spark, data_dir, "severity"))


PLACE_SEVERITY_TOTALS_SQL = f"""
    SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END
            AS place_level,
        state, city, count(*) AS accident_count, {LEVEL_COUNTS_SQL}
    FROM ({CLEAN_ACCIDENTS_SQL}) GROUP BY ROLLUP (state, city)"""


def accident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected areas where accidents recur, with their sizes and accident counts."""
    return places.find_hotspots(read_accidents(spark, data_dir))


def secondary_accidents(
    spark: SparkSession, data_dir: str, radius_miles: float = 1.0
) -> DataFrame:
    """Count nearby accidents still active when each accident began, and identify the latest."""
    return secondary.secondary_accidents(read_accidents(spark, data_dir), radius_miles)


SECONDARY_ACCIDENTS_SQL = """
    WITH used AS MATERIALIZED (
        SELECT id, severity, start_time, end_time,
            radians(start_lat) AS lat, radians(start_lng) AS lng
        FROM accidents
        WHERE start_time IS NOT NULL AND abs(start_lat) <= 90 AND abs(start_lng) <= 180),
    preceded AS (
        SELECT b.id, count(*) AS n, first(a.id ORDER BY a.start_time DESC, a.id) AS primary_id
        FROM used a JOIN used b ON b.start_time > a.start_time AND b.start_time < a.end_time
        WHERE sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ^ 2
            <= sin(1 / 3958.8 / 2) ^ 2
        GROUP BY b.id)
    SELECT id, severity, coalesce(n, 0) AS open_nearby, primary_id
    FROM used LEFT JOIN preceded USING (id)"""
