"""The two CSV export formats for accident records: the full table and the cleaned export."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from milepost.cleaning import clean
from milepost.functions.csv_fields import ISO_TIME_FORMAT
from milepost.plans.ingest import LoadedFiles, load_files
from milepost.schema import (
    ACCIDENT_COLUMNS,
    ACCIDENT_SCHEMA,
    EXPORT_COLUMNS,
    EXPORT_SCHEMA,
    SOURCE_HEADERS,
    require_columns,
)
from milepost.sources import files
from milepost.sources.csv_tables import read_csv, write_csv
from milepost.sources.tables import create_small_table, write_table


def write_accidents_csv(accidents: DataFrame, path: str) -> None:
    """Write the raw table to a new CSV directory, with the source header in every file."""
    selected_df = require_columns(accidents, ACCIDENT_SCHEMA).select(*ACCIDENT_COLUMNS)
    write_csv(selected_df.toDF(*SOURCE_HEADERS), path)


def read_accidents_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_accidents_csv``. The round trip is lossless."""
    source_schema = StructType(
        [StructField(header, dtype) for header, dtype in SOURCE_HEADERS.items()]
    )
    return read_csv(spark, path, source_schema).toDF(*ACCIDENT_COLUMNS)


@dataclass(frozen=True)
class CleanedFiles:
    """The output directory of ``clean_files``."""

    spark: SparkSession
    path: str

    def records(self) -> DataFrame:
        """Read the headerless export using the export schema."""
        return read_csv(
            self.spark,
            f"{self.path}/export",
            EXPORT_SCHEMA,
            header=False,
            time_format=ISO_TIME_FORMAT.pattern,
            line_breaks=False,
        )

    def loaded(self) -> LoadedFiles:
        """Return the ingestion output: the raw records and the rejected or skipped lines."""
        return LoadedFiles(self.spark, f"{self.path}/loaded")

    def nulls_left(self) -> DataFrame:
        """Read the export's per-column null counts."""
        return self.spark.read.parquet(f"{self.path}/nulls_left")


def clean_files(spark: SparkSession, source: str, output: str) -> CleanedFiles:
    """Run the file-to-file cleaning job.

    Loads the raw CSV files under ``source`` and writes ``export`` (the cleaned records as
    headerless CSV), ``loaded`` and ``nulls_left`` to the new directory ``output``.
    """
    files.require_absent(spark, output)
    raw_df = load_files(spark, source, f"{output}/loaded").records()
    observation = Observation()
    count_exprs = ", ".join(f"count({name})" for name in ("*", *EXPORT_COLUMNS))
    cleaned_df = clean(raw_df).select(*EXPORT_COLUMNS)
    observed_df = cleaned_df.observe(
        observation, expr(f"array({count_exprs}) AS counts")
    )
    write_csv(
        observed_df,
        f"{output}/export",
        header=False,
        time_format=ISO_TIME_FORMAT.pattern,
    )
    row_count, *non_null_counts = observation.get["counts"]
    null_counts = [
        (name, row_count - count, row_count)
        for name, count in zip(EXPORT_COLUMNS, non_null_counts)
    ]
    profile_df = create_small_table(
        spark, null_counts, "column_name string, null_count long, row_count long"
    )
    write_table(profile_df.coalesce(1), f"{output}/nulls_left")
    return CleanedFiles(spark, output)
