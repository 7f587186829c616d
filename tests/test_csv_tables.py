"""Tests that CSV written by the library round-trips losslessly."""

import csv
import math
from datetime import datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import desc

from milepost.plans.exports import write_accidents_csv
from milepost.sources import csv_tables
from milepost.sources.csv_tables import restore_write_order, read_csv, write_csv
from tests.records import HEADER, make_accidents_table
from tests.support import assert_same_rows, collect_rows, settings

CSV_SCHEMA = "first string, reading double, time timestamp_ntz, last string"

nullable_strings = st.none() | st.text(
    st.sampled_from(',"\\\n\r \t#Na\0') | st.characters(codec="utf-8")
)
times = st.none() | st.datetimes().map(lambda timestamp: timestamp.replace(fold=0))
records = st.tuples(nullable_strings, st.none() | st.floats(), times, nullable_strings)


@given(st.lists(records, min_size=60, max_size=80))
@example(
    [
        (text, None, None, text)
        for text in (None, "", " ", "\\N", "null", '\0"', "a\r\nb")
    ]
)
@example(
    [
        ("", value, datetime(2019, 3, 10, 2, 30), "")
        for value in (math.nan, -math.inf, 5e-324)
    ]
)
def test_arbitrary_values_round_trip(spark, tmp_path_factory, rows):
    df = spark.createDataFrame(rows, CSV_SCHEMA)
    path = f"{tmp_path_factory.mktemp('csv')}/out"
    write_csv(df, path)
    actual = collect_rows(read_csv(spark, path, df.schema))
    assert sorted(map(repr, actual)) == sorted(map(repr, rows))


def test_reads_headerless_csv_with_explicit_schema(spark, tmp_path):
    df = spark.createDataFrame([(None, 3), (7, 1)], "hour int, accident_count long")
    write_csv(df, f"{tmp_path}/out", header=False)
    lines = [
        line
        for part_file in tmp_path.glob("out/*.csv")
        for line in part_file.read_text().splitlines()
    ]
    assert sorted(lines) == [",3", "7,1"]
    result_df = read_csv(spark, f"{tmp_path}/out", df.schema, header=False)
    assert_same_rows(collect_rows(result_df), collect_rows(df))


def test_preserves_row_order_across_tasks_and_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_tables, "ROWS_PER_FILE", 40)
    df = spark.range(500).orderBy(desc("id"))
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        write_csv(df, f"{tmp_path}/out")
    part_files = sorted(tmp_path.glob("out/*.csv"))
    written_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    expected = list(range(499, -1, -1))
    assert len(part_files) > 10
    assert [int(row["id"]) for row in written_rows] == expected
    result_df = restore_write_order(read_csv(spark, f"{tmp_path}/out", df.schema))
    assert collect_rows(result_df) == list(zip(expected))


def test_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))


def test_read_fails_when_header_does_not_match_schema(spark, tmp_path):
    write_csv(spark.range(1), f"{tmp_path}/out")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(
            spark, f"{tmp_path}/out", spark.range(1).toDF("other").schema
        ).collect()


def test_every_exported_file_has_source_header(spark, tmp_path):
    write_accidents_csv(
        make_accidents_table(spark, {}, {}, {}).repartition(3), f"{tmp_path}/out"
    )
    headers = [
        part_file.read_text().splitlines()[0]
        for part_file in tmp_path.glob("out/*.csv")
    ]
    assert len(headers) > 1
    assert set(headers) == {HEADER}
