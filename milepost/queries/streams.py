"""Queries that run a streaming job over all available feed data and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from milepost.cleaning import FillValues
from milepost.model.predictor import SeverityPredictor
from milepost.queries.sql_parts import cleaned_sql
from milepost.queries.upkeep import LATEST_DELIVERIES_SQL
from milepost.schema import ACCIDENT_COLUMNS
from milepost.sources.tables import read_accidents, table_path
from milepost.sources.workspace import unique_path
from milepost.streaming import records, reports
from milepost.streaming.common import read_feed_stream

_DISTINCT_DELIVERIES_SQL = "(SELECT DISTINCT ON (delivery_id) * FROM accident_feed)"


def _open_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_stream(spark, table_path(data_dir, "accident_feed"))


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each delivery as it arrives, using per-state fill values from the stored table."""
    fill_values = FillValues.standard(read_accidents(spark, data_dir))
    output_dir = unique_path(spark, "clean-feed")
    records.start_cleaning(
        _open_feed_stream(spark, data_dir), fill_values, output_dir
    ).awaitTermination()
    return records.read_cleaned_deliveries(spark, output_dir)


STREAM_CLEAN_FEED_SQL = cleaned_sql(_DISTINCT_DELIVERIES_SQL)


def stream_score_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then predict each delivery's severity as it arrives."""
    model_path = unique_path(spark, "model")
    output_dir = unique_path(spark, "scored-feed")
    SeverityPredictor.train(read_accidents(spark, data_dir)).save(spark, model_path)
    records.start_scoring(
        _open_feed_stream(spark, data_dir), model_path, output_dir
    ).awaitTermination()
    return records.read_scored_deliveries(spark, output_dir)


def stream_state_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts per state and severity as updates move accidents between groups."""
    output_dir = unique_path(spark, "state-severity-counts")
    reports.start_state_severity_counts(
        _open_feed_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return reports.state_severity_counts(spark, output_dir)


STREAM_STATE_SEVERITY_COUNTS_SQL = f"""
    SELECT state, severity, count(*) AS accident_count
    FROM ({LATEST_DELIVERIES_SQL}) GROUP BY ALL"""


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per state and hourly start-time window, including late-arriving records."""
    output_dir = unique_path(spark, "hourly-counts")
    reports.start_hourly_counts(
        _open_feed_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return reports.hourly_counts(spark, output_dir)


STREAM_HOURLY_COUNTS_SQL = """
    SELECT state, date_trunc('hour', start_time) AS hour_start, count(DISTINCT id) AS accident_count
    FROM accident_feed WHERE start_time IS NOT NULL GROUP BY ALL"""


def stream_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor feed quality by counting the nulls in every column per received date."""
    output_dir = unique_path(spark, "null-profile")
    reports.start_null_profile(
        _open_feed_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return reports.daily_null_profile(spark, output_dir)


STREAM_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT received_at::DATE AS received_date, '{name}' AS column_name,
        count(*) - count({name}) AS null_count, count(*) AS row_count
    FROM {_DISTINCT_DELIVERIES_SQL} GROUP BY received_date"""
    for name in ACCIDENT_COLUMNS
)
