"""Test reports on small datasets with hand-computed expected results."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from milepost.cleaning import clean
from milepost.operators.counts import AggregatedCounts
from milepost.reports import places, quality, severity, times, weather
from tests.records import make_accidents_table
from tests.support import assert_same_rows, collect_rows


def make_state_counts(spark, **counts):
    return AggregatedCounts(
        spark.createDataFrame(counts.items(), "state string, accident_count long")
    )


@pytest.mark.parametrize(
    "report",
    [
        places.count_by_state,
        places.place_severity_totals,
        severity.share_by_severity,
        weather.weather_severity_mix,
        quality.value_frequencies,
        quality.state_modes_with_ties,
        lambda raw_df: clean(raw_df).select("id", "city"),
    ],
)
def test_reports_ignore_existing_accident_count_column(spark, report):
    raw_df = make_accidents_table(
        spark, {}, {}, {"city": "Rare", "severity": 4}, {"city": None}
    )
    with_count_df = raw_df.withColumn("accident_count", col("severity") ** 5)
    assert_same_rows(collect_rows(report(with_count_df)), collect_rows(report(raw_df)))


def test_state_shares_are_ordered_by_rounded_percentage(spark):
    shares_df = places.share_by_state(
        make_state_counts(spark, C=5_451, B=2_300, A=2_249)
    )
    assert collect_rows(shares_df) == [
        ("C", 5_451, 55.0),
        ("A", 2_249, 23.0),
        ("B", 2_300, 23.0),
    ]


def test_top_half_ends_at_state_reaching_50_percent_cumulative_share(spark):
    ranking_df = places.state_concentration(
        make_state_counts(spark, A=25, B=25, C=25, D=25)
    )
    assert collect_rows(
        ranking_df.orderBy("rank_no"), "state", "running_share", "in_top_half"
    ) == [
        ("A", 0.25, True),
        ("B", 0.5, True),
        ("C", 0.75, False),
        ("D", 1.0, False),
    ]


def test_street_number_lookup_does_not_fall_back_when_mode_is_excluded(spark):
    numbers = [
        ("A", 700.0),
        ("A", 700.0),
        ("A", 5.0),
        ("B", 700.0),
        ("B", 5.0),
        (None, 5.0),
    ]
    raw_df = make_accidents_table(
        spark, *({"state": state, "number": n} for state, n in numbers)
    )
    assert collect_rows(quality.street_number_lookup(raw_df)) == [("B", 5.0, 1)]


def test_monthly_trend_compares_year_over_year_across_releases(spark):
    def make_release(*states_and_years):
        records = (
            {"state": state, "start_time": year and datetime(year, 3, 1)}
            for state, year in states_and_years
        )
        return times.with_time_fields(make_accidents_table(spark, *records))

    archive_df = make_release(("NJ", 2016), ("NJ", 2016), (None, 2016), ("NJ", None))
    current_df = make_release(("NJ", 2017), ("NJ", 2019), (None, 2017), ("NY", 2017))
    assert_same_rows(
        collect_rows(times.monthly_trend(archive_df, current_df)),
        [
            ("NJ", 2016, 3, 2, 0, None),
            ("NJ", 2017, 3, 1, 2, 0.5),
            ("NJ", 2019, 3, 1, 0, None),
            ("NY", 2017, 3, 1, 0, None),
            (None, 2016, 3, 1, 0, None),
            (None, 2017, 3, 1, 1, 1.0),
        ],
    )
