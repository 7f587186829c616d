"""Write CSV folders and read them back losslessly.

Quoting follows RFC 4180. Nulls are written as empty fields and empty strings as ``""``. External
files may be malformed and should be read through ``milepost.plans.ingest`` instead.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructType

from milepost.sources import files
from milepost.sources.workspace import scratch_folder

MICROSECONDS = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Cap the file size: multiline CSV files are not splittable, so each is read by a single task.
ROWS_PER_FILE = 1_000_000

DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    table: DataFrame, path: str, header: bool = True, time_format: str = MICROSECONDS
) -> None:
    """Write a new CSV folder. Sort order is preserved across part files in numeric order."""
    files.require_absent(table.sparkSession, path)
    table.write.options(
        **DIALECT,
        header=header,
        timestampNTZFormat=time_format,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def write_csv_file(
    table: DataFrame, path: str, order: Column, header: bool = True
) -> None:
    """Write a small report to a single new CSV file, for tools that cannot read part files."""
    spark = table.sparkSession
    files.require_absent(spark, path)
    with scratch_folder(spark) as folder:
        staging_path = f"{folder}/parts"
        table.repartition(1).sortWithinPartitions(order).write.options(
            **DIALECT,
            header=header,
            timestampNTZFormat=MICROSECONDS,
            maxRecordsPerFile=0,
        ).csv(staging_path)
        (part_file,) = (
            name
            for name in files.list_names(spark, staging_path)
            if name.endswith(".csv")
        )
        files.copy(spark, f"{staging_path}/{part_file}", path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool = True,
    time_format: str = MICROSECONDS,
    line_breaks: bool = True,
) -> DataFrame:
    """Read the output of ``write_csv``, failing if a header or value does not match ``schema``.

    If no value contains a line break, pass ``line_breaks=False`` to make the files splittable.
    """
    return (
        spark.read.schema(schema)
        .options(
            **DIALECT,
            header=header,
            timestampNTZFormat=time_format,
            multiLine=line_breaks,
            enforceSchema=False,
            mode="FAILFAST",
            # Empty fields parse as null regardless of nullValue. The default would also turn ""
            # into null, so use a sentinel that never occurs in the data.
            nullValue=uuid.uuid4().hex,
        )
        .csv(path)
    )


def restore_write_order(rows: DataFrame) -> DataFrame:
    """Sort the result of ``read_csv`` into its original write order."""
    if len(rows.inputFiles()) <= 1:
        return rows
    file_name = col("_metadata.file_name")
    sort_key = struct(
        regexp_extract(file_name, r"^part-(\d+)", 1).cast("int"),
        regexp_extract(file_name, r"c(\d+)\.csv", 1).cast("int"),
        monotonically_increasing_id(),
    )
    return rows.withColumn("_place", sort_key).orderBy("_place").drop("_place")
