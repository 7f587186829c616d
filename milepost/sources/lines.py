"""Read raw text files into a DataFrame with one row per line and its position in the file.

Directories are read recursively, and a file's name is its path relative to the root. A
``file_name=<name>`` partition directory holds the parts of one delivered file. Each part is a
standalone file, with its own header if the format has one.

Only LF and CRLF terminate a line. Any other carriage return is treated as content.

Spark splits large files into blocks, so a line's position consists of its ``file_path``, its
block's byte offset (``block_start``) and its 1-based line number in that block (``block_line``).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from milepost.sources import files

POSITION_COLUMNS = {
    "file_name": "string",
    "file_path": "string",
    "block_start": "long",
    "block_line": "long",
}


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read all lines under ``path`` with position columns, ``raw_text`` and an ``is_first`` flag.

    Runs in a single pass without a shuffle, for both batch and streaming readers. Only a hash
    identifying the block is sent to Python for row numbering; the text stays in the JVM.
    """
    row_number_udf = arrow_udf(_row_numbers_within_runs, "long").asNondeterministic()
    return (
        _open_text(reader, path)
        .withColumn("block_line", row_number_udf(xxhash64("file_path", "block_start")))
        .withColumn("is_first", (col("block_start") == 0) & (col("block_line") == 1))
    )


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of the first file by name, without reading the other files."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    first_file_name = files_df.agg(F.min(_file_name(spark, path))).first()[0]
    first_block_df = _open_text(spark.read, path).where(
        (col("file_name") == first_file_name) & (col("block_start") == 0)
    )
    first_row = first_block_df.first()
    return first_row.raw_text if first_row else None


def with_line_numbers(selected_lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Add the file-level ``line_no`` to the selected lines, using preceding blocks' line counts."""
    block_keys = ["file_path", "block_start"]
    block_sizes = all_lines.groupBy(*block_keys).agg(F.max("block_line").alias("size"))
    running_total = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    offsets = block_sizes.select(
        *block_keys, (running_total - col("size")).alias("offset")
    )
    return (
        selected_lines.join(offsets, block_keys)
        .withColumn("line_no", col("offset") + col("block_line"))
        .drop("block_start", "block_line", "offset")
    )


def _open_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    text_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    # Strip the trailing CR at the byte level so that invalid UTF-8 remains detectable.
    stripped_line = expr("string(substring(binary(value), 1, octet_length(value) - 1))")
    line = col("value")
    return text_df.select(
        _file_name(text_df.sparkSession, path).alias("file_name"),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("block_start"),
        when(line.endswith("\r"), stripped_line).otherwise(line).alias("raw_text"),
    )


def _file_name(spark: SparkSession, root_dir: str) -> Column:
    _, root_path = files.resolve_path(spark, files.qualify_path(spark, root_dir))
    root_pattern = f"^[^/]*(?://[^/]*)?(?:/[^/]+){{0,{root_path.depth()}}}/"
    relative_path = _percent_decode(
        regexp_replace("_metadata.file_path", root_pattern, "")
    )
    partition_value = _percent_decode(
        regexp_extract(relative_path, "^file_name=([^/]*)", 1)
    )
    return when(relative_path.startswith("file_name="), partition_value).otherwise(
        relative_path
    )


def _percent_decode(name: Column) -> Column:
    """Percent-decode a URI or directory name, preserving literal plus signs."""
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)


def _row_numbers_within_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Assign 1-based row numbers within a task, resetting whenever the value changes."""
    last_value, last_row_number = None, 0
    for batch in batches:
        values = batch.to_numpy()
        row_indices = np.arange(len(values))
        is_run_start = np.append(values[0] != last_value, values[1:] != values[:-1])
        run_start = np.maximum.accumulate(
            np.where(is_run_start, row_indices, -last_row_number)
        )
        row_numbers = row_indices - run_start + 1
        last_value = values[-1]
        last_row_number = row_numbers[-1]
        yield pa.array(row_numbers)
