"""Append-only streaming jobs that write one row per input record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from milepost.cleaning import FillValues, clean
from milepost.model.predictor import SeverityPredictor
from milepost.plans.ingest import RAW_FILES, LoadedFiles, validate_lines
from milepost.schema import END_POINT_COLUMNS, FEED_SCHEMA
from milepost.sources import files
from milepost.sources.lines import read_lines
from milepost.streaming.common import (
    append_to_table,
    deduplicate_stream,
    file_stream_reader,
    results_path,
)


def start_file_loading(
    spark: SparkSession, source: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Watch ``source`` and ingest each raw CSV file once, quarantining malformed lines."""
    validated_df = validate_lines(
        read_lines(file_stream_reader(spark), source), RAW_FILES
    )
    return append_to_table(validated_df, folder, every, partition_by=["status"])


def read_loaded_files(spark: SparkSession, folder: str) -> LoadedFiles:
    """Read the records and rejected lines written so far by ``start_file_loading``."""
    return LoadedFiles(spark, results_path(folder))


def start_cleaning(
    feed: DataFrame, fill_values: FillValues, folder: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and clean deliveries, keeping every revision of an accident."""
    return append_to_table(
        clean(deduplicate_stream(feed, ["delivery_id"]), fill_values), folder, every
    )


def read_cleaned_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deliveries written so far by ``start_cleaning``."""
    schema = StructType(
        [field for field in FEED_SCHEMA if field.name not in END_POINT_COLUMNS]
    )
    return spark.read.schema(schema).parquet(results_path(folder))


def start_scoring(
    feed: DataFrame, model_path: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Predict severity once per delivery with a saved model. Restarts must use the same model."""
    spark = feed.sparkSession
    predictor = SeverityPredictor.load(spark, model_path)
    files.pin_job_setting(spark, folder, "model", predictor.forest.uid)
    # Deduplicate after scoring: scoring duplicates is cheaper than shuffling full records.
    scored_df = predictor.score(feed, keep=["delivery_id", "id", "severity"])
    return append_to_table(
        deduplicate_stream(scored_df, ["delivery_id"]), folder, every
    )


def read_scored_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions written so far by ``start_scoring``."""
    schema = "delivery_id long, id string, severity int, scored boolean, predicted_severity int"
    return spark.read.schema(schema).parquet(results_path(folder))
