"""Queries that profile raw data quality and the values used for imputation."""

from pyspark.sql import DataFrame, SparkSession

from milepost.cleaning import FILLED_COLUMNS, STATE_MODE_FILL_COLUMNS, FillValues
from milepost.operators.sql_chain import run_sql_chain
from milepost.operators.summaries import approx_distinct_counts
from milepost.queries.cleaning import CLEAN_ACCIDENTS_SQL
from milepost.queries.sql_parts import cleaned_sql, nan_to_null_sql, group_mode_sql
from milepost.reports import quality
from milepost.schema import ACCIDENT_COLUMNS, CLEAN_COLUMNS, WEATHER_MEASURES
from milepost.sources.tables import read_accidents


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the raw table, before cleaning."""
    return quality.null_profile(read_accidents(spark, data_dir))


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
        count(*) AS row_count FROM accidents""" for name in ACCIDENT_COLUMNS
)


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, for sizing lookups and categories."""
    return approx_distinct_counts(read_accidents(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the imputed and remaining missing values per column after cleaning."""
    return quality.cleaning_audit(read_accidents(spark, data_dir))


def _missing_counts_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, count(*) - count({nan_to_null_sql(name)}) AS n FROM {table}"
        for name in CLEAN_COLUMNS
    )


CLEANING_AUDIT_SQL = f"""
    WITH cleaned AS MATERIALIZED ({CLEAN_ACCIDENTS_SQL})
    SELECT column_name, b.n AS missing_before, a.n AS missing_after, b.n - a.n AS filled_count
    FROM ({_missing_counts_sql("accidents")}) b
    JOIN ({_missing_counts_sql("cleaned")}) a USING (column_name)"""


def fill_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of each imputation rule against the observed values."""
    return quality.fill_hit_rates(read_accidents(spark, data_dir))


_BLANKED_SQL = f"""(
    SELECT * REPLACE ({", ".join(f"if(false, {name}, NULL) AS {name}" for name in FILLED_COLUMNS)})
    FROM accidents)"""


def _hits_sql(column: str) -> str:
    """Build SQL that counts correctly imputed values, using leave-one-out for per-state modes."""
    if column not in STATE_MODE_FILL_COLUMNS:
        return f"count(*) FILTER ({column} = known)"
    return f"""(
        WITH votes AS (
            SELECT state, {nan_to_null_sql(column)} AS vote, count(*) AS n FROM accidents
            WHERE state IS NOT NULL AND vote IS NOT NULL GROUP BY ALL)
        SELECT coalesce(sum(n), 0) FROM votes own WHERE n > 1 AND NOT EXISTS (
            FROM votes rival WHERE rival.state = own.state AND rival.vote <> own.vote
                AND rival.n + (rival.vote < own.vote)::INT > own.n - 1))"""


_HIT_RATES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(known) AS present_count,
        {_hits_sql(name)} / nullif(count(known), 0) AS hit_rate,
        {f"avg(abs({name} - known))" if name in WEATHER_MEASURES else "NULL"} AS mean_absolute_error
    FROM guessed JOIN (SELECT id, {nan_to_null_sql(name)} AS known FROM accidents) USING (id)"""
    for name in FILLED_COLUMNS
)

FILL_HIT_RATES_SQL = (
    f"WITH guessed AS MATERIALIZED ({cleaned_sql(_BLANKED_SQL)}) {_HIT_RATES_SQL}"
)


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall mean temperature and pressure, used to choose their fill values."""
    return quality.column_means(read_accidents(spark, data_dir))


COLUMN_MEANS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({nan_to_null_sql(name)}) AS present_count,
        avg({nan_to_null_sql(name)}) AS mean_value FROM accidents"""
    for name in ("temperature_f", "pressure_in")
)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each value in the five columns imputed with their mode."""
    return quality.value_frequencies(read_accidents(spark, data_dir))


VALUE_FREQUENCIES_SQL = """
    SELECT column_name, column_value, count(*) AS accident_count
    FROM accidents UNPIVOT (column_value FOR column_name IN (
        sunrise_sunset, civil_twilight, astronomical_twilight, wind_direction, weather_condition))
    GROUP BY ALL"""


def state_modes_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-state modes of the location columns, including ties that make a fill ambiguous."""
    return quality.state_modes_with_ties(read_accidents(spark, data_dir))


STATE_MODES_WITH_TIES_SQL = """
    WITH cells AS (
        SELECT column_name, state, text_value, NULL::DOUBLE AS number_value
        FROM accidents
        UNPIVOT (text_value FOR column_name IN (city, timezone, zipcode, airport_code))
        UNION ALL
        SELECT 'number', state, NULL, number FROM accidents WHERE NOT isnan(number)),
    counts AS (SELECT *, count(*) AS accident_count FROM cells GROUP BY ALL)
    SELECT * FROM counts WHERE state IS NOT NULL
    QUALIFY accident_count = max(accident_count) OVER (PARTITION BY column_name, state)"""


def state_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-state fill values used in cleaning, for review before a release."""
    return FillValues.standard(read_accidents(spark, data_dir)).by_state.rows


STATE_FILL_VALUES_SQL = f"""
    SELECT state,
        min(text_value) FILTER (column_name = 'city') AS city,
        min(text_value) FILTER (column_name = 'timezone') AS timezone,
        min(text_value) FILTER (column_name = 'zipcode') AS zipcode,
        min(text_value) FILTER (column_name = 'airport_code') AS airport_code,
        min(number_value) AS number
    FROM ({STATE_MODES_WITH_TIES_SQL}) GROUP BY state"""


def street_number_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's most frequent street numbers, omitting those on the exclusion list."""
    return quality.street_number_lookup(read_accidents(spark, data_dir))


STREET_NUMBER_LOOKUP_SQL = f"""
    SELECT state, number_value AS number, accident_count FROM ({STATE_MODES_WITH_TIES_SQL})
    WHERE number_value NOT IN (274, 700, 1325, 1938, 2301, 4791, 6102, 6402, 6600, 7000)"""


def attach_state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each accident to its state's most frequent city."""
    joined_df = quality.with_top_city(read_accidents(spark, data_dir))
    return joined_df.select("id", "state", "city", "top_city", "top_city_count")


ATTACH_STATE_LOOKUP_SQL = f"""
    SELECT id, state, city, usual AS top_city, n AS top_city_count
    FROM accidents JOIN ({group_mode_sql("city")}) USING (state)"""


def highest_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's maximum per-city accident count using two chained SQL statements."""
    statements = {
        "city_counts": """
            SELECT state, city, count(*) AS accident_count
            FROM accidents WHERE city IS NOT NULL GROUP BY state, city""",
        "highest": "SELECT state, max(accident_count) AS max_count FROM city_counts GROUP BY state",
    }
    tables = {"accidents": read_accidents(spark, data_dir)}
    return run_sql_chain(spark, tables, statements)["highest"]


HIGHEST_CITY_COUNTS_SQL = (
    f"SELECT state, n AS max_count FROM ({group_mode_sql('city')})"
)
