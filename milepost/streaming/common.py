"""Shared streaming helpers for sources, deduplication and query startup."""

import posixpath
import threading
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from milepost.schema import FEED_SCHEMA
from milepost.sources import files

# Approximate input size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 * 1024**3

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_settings_lock = threading.Lock()


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up new files regardless of their modification time."""
    # By default Spark silently skips files more than a week older than the newest one.
    return spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge="36500d"
    )


def read_feed_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream feed deliveries from a Parquet directory or a single Parquet file."""
    if files.is_file(spark, path):
        # Spark only streams from a directory or a glob, so wrap the file name in a glob.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    return file_stream_reader(spark).schema(FEED_SCHEMA).parquet(path)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys`` over the stream's lifetime, with no watermark to drop late rows.

    Streaming ``dropDuplicates`` shuffles every duplicate to the task that owns its key. Map-side
    deduplication prevents a hot key from overloading that task.
    """
    is_first_in_batch = arrow_udf(
        _first_occurrence_mask, "boolean"
    ).asNondeterministic()
    return stream.where(is_first_in_batch(struct(*keys))).dropDuplicates(list(keys))


def append_to_table(
    stream: DataFrame, folder: str, every: str | None, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stream to the Parquet table at ``results_path(folder)``, exactly once per row."""
    writer = stream.writeStream.format("parquet").option("path", results_path(folder))
    return _start_query(
        stream.sparkSession, writer.partitionBy(*partition_by), folder, every
    )


def start_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``batch_fn``, which must be idempotent."""
    writer = stream.writeStream.outputMode("update").foreachBatch(batch_fn)
    return _start_query(stream.sparkSession, writer, folder, every)


def results_path(folder: str) -> str:
    """Return the output path within a streaming job's directory."""
    return f"{folder}/results"


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, or with ``availableNow`` if none is given.

    Corrections can arrive years late, so state must never expire. Unless the session configures a
    state store provider, RocksDB is used to keep state on disk rather than on the heap.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{folder}/progress").trigger(
        **trigger
    )
    with _settings_lock:
        if spark.conf.get(_STATE_STORE_SETTING, None):
            return writer.start()
        spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_STATE_STORE_SETTING)


def _first_occurrence_mask(keys: pa.Array) -> pa.Array:
    """Mark the first row of each distinct key in one Arrow batch."""
    indices = np.arange(len(keys))
    table = pa.Table.from_struct_array(keys)
    groups = table.append_column("_row", [indices]).group_by(
        table.column_names, use_threads=False
    )
    return pa.array(np.isin(indices, groups.aggregate([("_row", "min")])["_row_min"]))
