"""Queries that clean the accident table and impute missing values."""

from pyspark.sql import DataFrame, SparkSession

from milepost import cleaning
from milepost.cleaning import FillValues, clean
from milepost.queries.sql_parts import cleaned_sql, nan_to_null_sql, group_mode_sql
from milepost.sources.tables import read_accidents, write_table
from milepost.sources.workspace import unique_path


def clean_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw table with the default fill values and write it for downstream jobs."""
    return write_table(
        clean(read_accidents(spark, data_dir)), unique_path(spark, "cleaned")
    )


CLEAN_ACCIDENTS_SQL = cleaned_sql()


def clean_with_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a new data release using its own means and modes, and write the result."""
    accidents = read_accidents(spark, data_dir)
    return write_table(
        clean(accidents, FillValues.fitted(accidents)), unique_path(spark, "cleaned")
    )


def _table_mean_sql(column: str) -> str:
    return f"(SELECT round(avg({nan_to_null_sql(column)}), 2) FROM accidents)"


def _table_mode_sql(column: str) -> str:
    return f"""(
        SELECT {column} FROM accidents WHERE {column} IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, {column} LIMIT 1)"""


CLEAN_WITH_FITTED_VALUES_SQL = cleaned_sql(
    temperature_f=_table_mean_sql("temperature_f"),
    pressure_in=_table_mean_sql("pressure_in"),
    wind_direction=_table_mode_sql("wind_direction"),
    weather_condition=_table_mode_sql("weather_condition"),
    sunrise_sunset=_table_mode_sql("sunrise_sunset"),
    civil_twilight=_table_mode_sql("civil_twilight"),
    astronomical_twilight=_table_mode_sql("astronomical_twilight"),
)


def fill_places_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute zip code, airport and time zone with the city mode, falling back to the state mode."""
    filled_df = cleaning.fill_location_by_city(read_accidents(spark, data_dir))
    return filled_df.select(
        "id", "state", "city", "zipcode", "airport_code", "timezone"
    )


def _fill_by_location_sql(column: str) -> str:
    return f"""coalesce(
        a.{column},
        (SELECT usual FROM ({group_mode_sql(column, "state, city")}) c
         WHERE c.state = a.state AND c.city = a.city),
        (SELECT usual FROM ({group_mode_sql(column)}) s WHERE s.state = a.state)
    ) AS {column}"""


FILL_PLACES_BY_CITY_SQL = f"""
    SELECT id, state, city,
        {_fill_by_location_sql("zipcode")},
        {_fill_by_location_sql("airport_code")},
        {_fill_by_location_sql("timezone")}
    FROM accidents a"""


def fill_weather_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute temperature and pressure with the mean for each accident's state and month."""
    filled_df = cleaning.fill_weather_by_state_month(read_accidents(spark, data_dir))
    return filled_df.select("id", "state", "month", "temperature_f", "pressure_in")


FILL_WEATHER_BY_STATE_MONTH_SQL = f"""
    WITH readings AS (
        SELECT id, state, month(start_time)::INT AS month,
            state IS NOT NULL AND start_time IS NOT NULL AS has_season,
            {nan_to_null_sql("temperature_f")} AS t, {nan_to_null_sql("pressure_in")} AS p
        FROM accidents)
    SELECT id, state, month,
        coalesce(t, if(has_season, avg(t) OVER season, NULL), avg(t) OVER ()) AS temperature_f,
        coalesce(p, if(has_season, avg(p) OVER season, NULL), avg(p) OVER ()) AS pressure_in
    FROM readings
    WINDOW season AS (PARTITION BY state, month)"""
