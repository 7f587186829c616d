"""Check that streaming jobs match their batch results across micro-batches, restarts and replays."""

import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from milepost.cleaning import FillValues, clean
from milepost.queries import streams
from milepost.schema import FEED_SCHEMA
from milepost.sources.tables import read_accidents
from milepost.streaming import common, records, reports
from milepost.streaming.common import read_feed_stream
from tests.records import (
    HEADER,
    make_accidents_table,
    make_delivery,
    raw_line,
    write_files,
    write_parquet,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_rows, settings


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(common, "BYTES_PER_BATCH", 1)


def delete_last_commit(job_dir: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = job_dir / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdecimal()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_incrementally_with_replay(
    spark, data_dir: str, tmp_path: Path, start_query
) -> str:
    """Stream the feed as four files, restarting after the second to force a batch replay."""
    deliveries = pq.read_table(f"{data_dir}/accident_feed.parquet").to_pylist()
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    for file_indexes in ((0, 1), (2, 3)):
        for index in file_indexes:
            write_parquet(
                input_dir / f"{index}.parquet", deliveries[index::4], FEED_SCHEMA
            )
        query = start_query(read_feed_stream(spark, str(input_dir)), str(job_dir))
        query.awaitTermination()
        delete_last_commit(job_dir)
    assert [batch.batchId for batch in query.recentProgress] == [1, 2, 3]
    return str(job_dir)


@pytest.mark.parametrize(
    ("start", "read", "sql"),
    [
        (
            reports.start_hourly_counts,
            reports.hourly_counts,
            streams.STREAM_HOURLY_COUNTS_SQL,
        ),
        (
            reports.start_null_profile,
            reports.daily_null_profile,
            streams.STREAM_NULL_PROFILE_SQL,
        ),
        (
            reports.start_state_severity_counts,
            reports.state_severity_counts,
            streams.STREAM_STATE_SEVERITY_COUNTS_SQL,
        ),
    ],
    ids=["hourly counts", "null profile", "state and severity counts"],
)
def test_streaming_report_matches_reference_sql_after_replay(
    spark, awkward_dir, tmp_path, start, read, sql
):
    job_dir = run_incrementally_with_replay(spark, awkward_dir, tmp_path, start)
    assert_matches_sql(read(spark, job_dir), sql, awkward_dir)


def test_sharded_state_updates_each_id_independently(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = f"{tmp_path}/job"

    def run_batch(day, ids, severity, shards):
        deliveries = [
            make_delivery(1_000 * day + n, day, id=f"A-{n}", severity=severity)
            for n in ids
        ]
        write_parquet(input_dir / f"{day}.parquet", deliveries, FEED_SCHEMA)
        feed_df = read_feed_stream(spark, str(input_dir))
        query = reports.start_state_severity_counts(feed_df, job_dir, shards=shards)
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsTotal == 8
        return dict(
            row[1:]
            for row in collect_rows(reports.state_severity_counts(spark, job_dir))
        )

    assert run_batch(day=2, ids=range(500), severity=2, shards=8) == {2: 500}
    assert run_batch(day=3, ids=range(400, 600), severity=3, shards=5) == {
        2: 400,
        3: 200,
    }
    assert run_batch(day=1, ids=range(601), severity=4, shards=8) == {
        2: 400,
        3: 200,
        4: 1,
    }


def test_each_delivery_is_cleaned_exactly_once(spark, awkward_dir, tmp_path):
    fill_values = FillValues.standard(read_accidents(spark, awkward_dir))
    conf_before = spark.conf.getAll
    job_dir = run_incrementally_with_replay(
        spark,
        awkward_dir,
        tmp_path,
        lambda feed_df, path: records.start_cleaning(feed_df, fill_values, path),
    )
    cleaned_df = records.read_cleaned_deliveries(spark, job_dir)
    assert_matches_sql(cleaned_df, streams.STREAM_CLEAN_FEED_SQL, awkward_dir)
    assert spark.conf.getAll == conf_before


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_skewed_join_key_spreads_across_tasks_without_broadcast(spark, tmp_path):
    deliveries = [make_delivery(number, day=1, city=None) for number in range(2_000)]
    write_parquet(tmp_path / "inbox" / "0.parquet", deliveries, FEED_SCHEMA)
    fill_values = FillValues.standard(make_accidents_table(spark, {}))
    cleaned_df = clean(read_feed_stream(spark, f"{tmp_path}/inbox"), fill_values)
    with_task_df = cleaned_df.select("city", spark_partition_id().alias("task"))
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 16}
    ):
        common.append_to_table(with_task_df, f"{tmp_path}/job", None).awaitTermination()
    rows_per_task = Counter(
        collect_rows(spark.read.parquet(common.results_path(f"{tmp_path}/job")))
    )
    assert {city for city, _ in rows_per_task} == {"Alder"}
    assert rows_per_task.total() == 2_000 and max(rows_per_task.values()) < 400


def test_each_input_file_is_loaded_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "drop"
    job_dir = tmp_path / "job"
    files_per_run = [
        {
            "a.csv": [HEADER, raw_line(), raw_line(), HEADER],
            "b.csv": [HEADER, "cut short", ""],
        },
        {"c.csv": [HEADER, raw_line()], "only_header.csv": [HEADER]},
    ]
    for files in files_per_run:
        records.start_file_loading(
            spark, write_files(input_dir, files), str(job_dir)
        ).awaitTermination()
        delete_last_commit(job_dir)

    loaded_files = records.read_loaded_files(spark, str(job_dir))
    expected_counts = [("a.csv", 2, 1), ("b.csv", 0, 1), ("c.csv", 1, 0)]
    assert_same_rows(collect_rows(loaded_files.counts_by_file()), expected_counts)
    assert loaded_files.records().count() == 3
    assert_same_rows(
        collect_rows(loaded_files.rejected(), "file_name", "line_no", "raw_text"),
        [("a.csv", 4, HEADER), ("b.csv", 2, "cut short")],
    )


def test_loads_late_arriving_file_with_old_modification_time(spark, tmp_path):
    input_dir = tmp_path / "drop"
    job_dir = str(tmp_path / "job")
    for name, mtime in (("recent.csv", 1_600_000_000), ("restored.csv", 1_000_000_000)):
        write_files(input_dir, {name: [HEADER, raw_line()]})
        os.utime(input_dir / name, (mtime, mtime))
        records.start_file_loading(spark, str(input_dir), job_dir).awaitTermination()
    assert records.read_loaded_files(spark, job_dir).records().count() == 2
