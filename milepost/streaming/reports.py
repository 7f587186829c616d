"""Streaming jobs that incrementally update report tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct, to_json, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from milepost.functions.times import hour_start
from milepost.operators.counts import COUNT_COLUMN, AggregatedCounts, count_by
from milepost.operators.revisions import RevisedTable
from milepost.reports.quality import null_profile
from milepost.schema import ACCIDENT_COLUMNS
from milepost.sources import files
from milepost.sources.workspace import materialize
from milepost.streaming.common import (
    deduplicate_stream,
    results_path,
    start_foreach_batch,
)
from milepost.streaming.moves import STATE_SHARDS, compute_group_deltas


@dataclass(frozen=True)
class _StreamingReport:
    """A persisted streaming aggregate, upserted by key with later batches taking precedence."""

    key: tuple[str, ...]
    columns: str

    def start(
        self, updates: DataFrame, folder: str, every: str | None
    ) -> StreamingQuery:
        """Start a query that upserts each micro-batch's new and updated rows."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table(batch_df.sparkSession, folder).merge(
                self._stamped(batch_df, batch_id)
            )

        return start_foreach_batch(updates, upsert_batch, folder, every)

    def start_adding(
        self, deltas: DataFrame, folder: str, every: str | None
    ) -> StreamingQuery:
        """Add each micro-batch's deltas to the stored counts, skipping rows it already updated."""

        def apply_deltas(batch_df: DataFrame, batch_id: int) -> None:
            table = self._table(batch_df.sparkSession, folder)
            net_deltas = self._stamped(
                count_by(AggregatedCounts(batch_df), self.key), batch_id
            )
            stored = table.read_matching(net_deltas).select(
                "key", struct("*").alias("stored")
            )
            pending = net_deltas.join(stored, "key", "left").where(
                "NOT stored.batch_no <=> batch_no"
            )
            table.merge(
                pending.withColumn(
                    COUNT_COLUMN,
                    col(COUNT_COLUMN) + zeroifnull(f"stored.{COUNT_COLUMN}"),
                )
            )

        return start_foreach_batch(deltas, apply_deltas, folder, every)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return self._table(spark, folder).read().drop("key", "batch_no")

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        merge_columns = {
            "key": to_json(struct(*self.key)),
            "batch_no": lit(batch_id).cast("long"),
        }
        return materialize(df.withColumns(merge_columns))

    def _table(self, spark: SparkSession, folder: str) -> RevisedTable:
        schema = StructType.fromDDL(f"{self.columns}, key string, batch_no long")
        return RevisedTable(spark, results_path(folder), schema, "key", ["batch_no"])


_STATE_SEVERITY_COUNTS = _StreamingReport(
    ("state", "severity"), "state string, severity int, accident_count long"
)
_HOURLY_COUNTS = _StreamingReport(
    ("state", "hour_start"),
    "state string, hour_start timestamp_ntz, accident_count long",
)
_DAILY_NULLS = _StreamingReport(
    ("received_date", "column_name"),
    "received_date date, column_name string, null_count long, row_count long",
)


def start_hourly_counts(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count distinct accidents by state and start hour, including arbitrarily late arrivals.

    If a revision changes an accident's state or hour, the accident is counted in both groups.
    """
    accident_hours = feed.where(isnotnull("start_time")).select(
        "state", hour_start("start_time").alias("hour_start"), "id"
    )
    counts = count_by(
        deduplicate_stream(accident_hours, accident_hours.columns), _HOURLY_COUNTS.key
    )
    return _HOURLY_COUNTS.start(counts, folder, every)


def hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current counts maintained by ``start_hourly_counts``."""
    return _HOURLY_COUNTS.read(spark, folder)


def start_null_profile(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count nulls per column and received date. Duplicate deliveries are counted once."""
    # Only nullness matters, so replace the values with flags to reduce shuffle size.
    presence_flags = feed.select(
        "delivery_id",
        col("received_at").cast("date").alias("received_date"),
        *(when(isnotnull(name), True).alias(name) for name in ACCIDENT_COLUMNS),
    )
    deliveries = deduplicate_stream(presence_flags, ["delivery_id"]).drop("delivery_id")
    return _DAILY_NULLS.start(
        null_profile(deliveries, by=["received_date"]), folder, every
    )


def daily_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current profile maintained by ``start_null_profile``."""
    return _DAILY_NULLS.read(spark, folder)


def start_state_severity_counts(
    feed: DataFrame, folder: str, every: str | None = None, shards: int = STATE_SHARDS
) -> StreamingQuery:
    """Count each accident once, by the state and severity of its latest delivery.

    The number of state store ``shards`` is saved on the first run and reused on restart.
    """
    spark = feed.sparkSession
    shards_path = f"{folder}/shards.txt"
    if not files.exists(spark, shards_path):
        files.write_text(spark, shards_path, str(shards))
    deltas = compute_group_deltas(
        feed, _STATE_SEVERITY_COUNTS.key, int(files.read_text(spark, shards_path))
    )
    return _STATE_SEVERITY_COUNTS.start_adding(deltas, folder, every)


def state_severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current counts maintained by ``start_state_severity_counts``."""
    return _STATE_SEVERITY_COUNTS.read(spark, folder).where(col(COUNT_COLUMN) > 0)
