"""Persist intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from milepost.sources import files
from milepost.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"

_SCAN_TASKS_PER_CORE = 4


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Without that setting a local session gets a temporary folder, which goes when the program ends.
    On a cluster the other machines could not see such a folder, so there the setting is required.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_SETTING, None) or _get_local_folder(sc.master)
        )
    return sc.getCheckpointDir()


def _get_local_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="milepost-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a unique scratch directory and delete it when the context exits."""
    scratch_dir = unique_path(spark, "scratch")
    file_system, hadoop_path = files.resolve_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        file_system.delete(hadoop_path, True)


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregate so that later actions do not rescan the source."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


@contextmanager
def staged(table: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Stage a large DataFrame as temporary Parquet for repeated reads within the context."""
    with scratch_folder(table.sparkSession) as scratch_dir:
        yield write_table(table, f"{scratch_dir}/table", partition_by)


@contextmanager
def staged_evenly(table: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame like ``staged``, using small tasks to balance the write across cores.

    Scans inside the context keep their usual partitioning, as each task may have to load a model.
    """
    with scratch_folder(table.sparkSession) as scratch_dir:
        with _short_scan_tasks(table.sparkSession):
            staged_df = write_table(table, f"{scratch_dir}/table")
        yield staged_df


@contextmanager
def _short_scan_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily use several scan tasks per core, unless the session sets a partition count.

    Spark targets one task per core, but files rarely pack that evenly. The few leftover tasks run
    as stragglers that double the stage time, and their output files skew every later scan too.
    """
    if spark.conf.get(SCAN_TASKS_SETTING, None):
        yield
        return
    spark.conf.set(
        SCAN_TASKS_SETTING, _SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    try:
        yield
    finally:
        spark.conf.unset(SCAN_TASKS_SETTING)
