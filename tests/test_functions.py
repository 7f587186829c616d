"""Edge-case tests for column expressions."""

import hashlib
import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from milepost.functions.arrays import index_in_values
from milepost.functions.missing import all_present, is_missing, nan_to_null
from milepost.functions.numbers import (
    hash_bucket,
    percent_to_one_decimal,
    whole_percent,
)
from milepost.functions.times import calendar_fields, duration_hours, hour_start
from tests.support import collect_rows, settings

TIME_RANGE_SCHEMA = "start timestamp_ntz, end timestamp_ntz"


def round_half_up(value: Decimal, step: str) -> Decimal:
    return value.quantize(Decimal(step), ROUND_HALF_UP)


def test_duration_rounds_half_away_from_zero(spark):
    start = datetime(2019, 6, 1)
    seconds = range(-400, 4_000)
    intervals = [(start, start + timedelta(seconds=n)) for n in seconds]
    df = spark.createDataFrame(intervals, TIME_RANGE_SCHEMA)
    expected = [(float(round_half_up(Decimal(n) / 3600, "0.01")),) for n in seconds]
    assert collect_rows(df.select(duration_hours("start", "end"))) == expected


def test_duration_truncates_timestamps_to_seconds_before_subtracting(spark):
    intervals = [
        (
            datetime(year, 6, 1, 0, 0, 0, 900_000),
            datetime(year, 6, 1, 0, 0, 18, 100_000),
        )
        for year in (1960, 2019)
    ]
    df = spark.createDataFrame(
        [*intervals, (None, datetime(2019, 1, 1))], TIME_RANGE_SCHEMA
    )
    assert collect_rows(df.select(duration_hours("start", "end"))) == [
        (0.01,),
        (0.01,),
        (None,),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_time_functions_ignore_session_time_zone(spark, zone):
    # The first timestamp falls in a New York DST gap; the second is on a day that Apia skipped.
    start_times = [datetime(2019, 3, 10, 2, 30), datetime(2011, 12, 30, 9, 5)]
    df = spark.createDataFrame(
        [(start, start + timedelta(hours=2)) for start in start_times],
        TIME_RANGE_SCHEMA,
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        fields = calendar_fields("start").values()
        actual = collect_rows(
            df.select(duration_hours("start", "end"), hour_start("start"), *fields)
        )
    assert actual == [
        (2.0, datetime(2019, 3, 10, 2), 2, 3, 2019, 1, "Sunday", 10),
        (2.0, datetime(2011, 12, 30, 9), 9, 12, 2011, 6, "Friday", 30),
    ]


def test_calendar_fields_are_null_for_null_timestamp(spark):
    df = spark.createDataFrame([(None, None)], TIME_RANGE_SCHEMA)
    assert collect_rows(df.select(*calendar_fields("start").values())) == [(None,) * 6]


def test_percentages_round_exactly_for_every_basis_point(spark):
    numerator, total = col("id"), lit(10_000)
    result_df = spark.range(10_001).select(
        percent_to_one_decimal(numerator, total), whole_percent(numerator, total)
    )
    percentages = [round_half_up(Decimal(n) / 100, "0.1") for n in range(10_001)]
    assert collect_rows(result_df) == [
        (float(pct), float(round_half_up(pct, "1"))) for pct in percentages
    ]


def test_hash_bucket_matches_md5(spark):
    ids = ["A-1", "", "é", *map(str, range(200))]
    result_df = spark.createDataFrame(zip(ids), "id string").select(
        hash_bucket("id", 2000, 100)
    )
    digests = [
        hashlib.md5(f"2000:{record_id}".encode()).hexdigest() for record_id in ids
    ]
    assert collect_rows(result_df) == [
        (int(digest[:8], 16) % 100,) for digest in digests
    ]


def test_nan_is_missing_and_empty_string_is_not(spark):
    df = spark.createDataFrame(
        [(1.0, ""), (math.nan, "NaN"), (None, "a"), (math.inf, None)],
        "reading float, label string",
    )
    result_df = df.select(
        nan_to_null(df, "reading"), is_missing(df, "label"), all_present(df, df.columns)
    )
    assert collect_rows(result_df) == [
        (1.0, False, True),
        (None, False, False),
        (None, False, False),
        (math.inf, True, False),
    ]


def test_unknown_values_map_to_index_after_known_values(spark):
    known_values = ["b", "", 'a"\\', "\U0001f697"]
    df = spark.createDataFrame(zip([*known_values, "B", None]), "label string")
    assert collect_rows(df.select(index_in_values("label", known_values))) == list(
        zip([0, 1, 2, 3, 4, 4])
    )
