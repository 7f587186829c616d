"""Read and write the Parquet tables used to exchange data between jobs."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from milepost.schema import ACCIDENT_SCHEMA, FEED_SCHEMA, require_columns
from milepost.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw accident table and validate it against the declared schema."""
    return require_columns(
        spark.read.parquet(table_path(data_dir, "accidents")), ACCIDENT_SCHEMA
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of new and corrected records and validate it against the declared schema."""
    return require_columns(
        spark.read.parquet(table_path(data_dir, "accident_feed")), FEED_SCHEMA
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet to a new directory and read it back."""
    spark = df.sparkSession
    files.require_absent(spark, path)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)
