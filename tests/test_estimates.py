"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col

from milepost.operators.summaries import quantiles
from milepost.queries import quality, times, weather
from milepost.queries.cleaning import CLEAN_ACCIDENTS_SQL
from milepost.schema import ACCIDENT_COLUMNS, WEATHER_MEASURES
from tests.support import connect_duckdb, collect_rows

QUARTILES = [0.25, 0.5, 0.75]


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, values, probabilities):
    """Assert that each estimate is an observed value with rank error at most ``n / 10000 + 1``."""
    if not values:
        assert set(estimates) == {None}
        return
    sorted_values = sorted(values)
    tolerance = len(values) / 10_000 + 1
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= probability * len(values) <= max_rank + tolerance


def assert_quantile_report(report_df, data_dir, values_sql, probabilities):
    """Check a report's trailing quantile columns against a reference SQL query.

    The last column of ``values_sql`` must hold the list of values for each group.
    """
    expected = {
        row[:-1]: row[-1] for row in connect_duckdb(data_dir).sql(values_sql).fetchall()
    }
    rows = collect_rows(report_df)
    assert len(rows) == len(expected)
    for row in rows:
        assert_quantiles(
            row[-len(probabilities) :],
            expected.pop(row[: -len(probabilities)]),
            probabilities,
        )


def test_wind_speed_median_and_quartiles(spark, data_dir):
    speeds_sql = f"SELECT severity, list(wind_speed_mph) FROM ({CLEAN_ACCIDENTS_SQL}) GROUP BY ALL"
    assert_quantile_report(
        weather.median_wind_speed(spark, data_dir), data_dir, speeds_sql, [0.5]
    )
    assert_quantile_report(
        weather.quartiles_wind_speed(spark, data_dir), data_dir, speeds_sql, QUARTILES
    )


def test_weather_quartiles_exclude_missing_readings(spark, data_dir):
    readings_sql = " UNION ALL ".join(
        f"""SELECT severity, '{name}', count(*) FILTER (NOT isnan({name})),
            list({name}) FILTER (NOT isnan({name})) FROM accidents GROUP BY severity"""
        for name in WEATHER_MEASURES
    )
    report_df = weather.weather_quartiles_by_severity(spark, data_dir)
    assert_quantile_report(report_df, data_dir, readings_sql, QUARTILES)


def test_duration_quantiles_by_city(spark, data_dir):
    durations_sql = f"""
        SELECT state, city, count(*), list(duration_hr) FROM ({times.TIMED_SQL})
        WHERE duration_hr >= 0 GROUP BY ALL"""
    report_df = times.duration_quantiles_by_city(spark, data_dir)
    assert_quantile_report(report_df, data_dir, durations_sql, [0.5, 0.9, 0.99])


def test_error_bound_holds_for_distinct_values_across_many_partitions(spark):
    row_count = 1_000_003
    permuted_df = spark.range(row_count, numPartitions=40).select(
        (col("id") * 7919 % row_count).alias("n")
    )
    (estimates,) = permuted_df.agg(quantiles("n", [25, 50, 99])).first()
    assert_quantiles(estimates, range(row_count), [0.25, 0.5, 0.99])


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    (exact_counts,) = (
        connect_duckdb(data_dir)
        .sql("SELECT count(DISTINCT COLUMNS(*)) FROM accidents")
        .fetchall()
    )
    estimates = dict(collect_rows(quality.distinct_profile(spark, data_dir)))
    assert estimates == pytest.approx(
        dict(zip(ACCIDENT_COLUMNS, exact_counts)), rel=0.05
    )
