"""Test queries on small tables, with expected results computed by hand or by brute force."""

import math
import random
from collections import Counter
from datetime import datetime

import pytest

from milepost.cleaning import STATE_MODE_FILL_COLUMNS
from milepost.queries import cleaning, model, places, quality, weather
from tests.records import make_accident, make_delivery, write_data_folder
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query, *overrides, feed=()):
        records = [
            make_accident(id=f"A-{index}", **row) for index, row in enumerate(overrides)
        ]
        return query(spark, write_data_folder(tmp_path, records, feed))

    return run_query


def make_row_dicts(column_names, *rows):
    return [dict(zip(column_names.split(), row)) for row in rows]


def test_location_is_imputed_by_city_then_state_or_left_null(ask):
    complete_rows = [("NJ", "Alder", "9"), *[("NJ", "Birch", "5")] * 2]
    complete_rows += [("NY", "Alder", "3"), (None, "X", "1")]
    rows_to_fill = [
        ("NJ", "Alder"),
        ("NJ", "Cedar"),
        ("NJ", None),
        ("VT", "Alder"),
        (None, "X"),
    ]
    records = make_row_dicts(
        "state city zipcode", *complete_rows, *((*row, None) for row in rows_to_fill)
    )
    filled_df = ask(cleaning.fill_places_by_city, *records).orderBy("id")
    assert [row.zipcode for row in filled_df.collect()] == [
        *"95531",
        *"955",
        None,
        None,
    ]


def test_weather_is_imputed_by_state_and_month_with_global_fallback(ask):
    january = datetime(2018, 1, 5)
    next_january = datetime(2019, 1, 9)
    july = datetime(2018, 7, 1)
    observed_rows = [
        ("NJ", january, 10.0),
        ("NJ", next_january, 20.0),
        (None, january, 90.0),
    ]
    rows_to_fill = [("NJ", january, math.nan), ("NJ", july, None)]
    rows_to_fill += [(None, january, None), ("NJ", None, None)]
    records = make_row_dicts(
        "state start_time temperature_f", *observed_rows, *rows_to_fill
    )
    filled_df = ask(cleaning.fill_weather_by_state_month, *records).orderBy("id")
    assert [row.temperature_f for row in filled_df.collect()] == [
        10,
        20,
        90,
        15,
        40,
        40,
        40,
    ]


def test_audit_counts_nan_as_missing_and_empty_string_as_present(ask):
    records = [
        {"street": ""},
        {"city": None, "tmc": math.nan},
        {"city": None, "state": None},
    ]
    audit_df = ask(quality.cleaning_audit, *records)
    assert audit_df.count() == 47
    expected = [("city", 2, 1, 1), ("state", 1, 1, 0), ("tmc", 1, 0, 1)]
    assert_same_rows(collect_rows(audit_df.where("missing_before > 0")), expected)


def test_unseen_categories_uses_latest_cleaned_deliveries(ask):
    feed = [
        make_delivery(1, day=1, id="B-1", source="outdated"),
        make_delivery(2, day=2, id="B-1", source="drone"),
        make_delivery(
            3, day=1, id="B-2", source="drone", weather_condition=None, side=None
        ),
    ]
    incomplete_records = [{"source": "drone", "street": None}] * 20
    unseen_df = ask(model.unseen_categories, *[{}] * 20, *incomplete_records, feed=feed)
    assert_same_rows(
        collect_rows(unseen_df),
        [("source", "drone", 2), ("weather_condition", "Cloudy", 1)],
    )


def test_place_totals_distinguish_null_state_from_grand_total(ask):
    rows = [("NJ", "Alder", 2), ("NJ", None, 4), ("NJ", "Birch", None), (None, None, 2)]
    totals_df = ask(
        places.place_severity_totals, *make_row_dicts("state city severity", *rows)
    )
    assert_same_rows(
        collect_rows(totals_df),
        [
            ("city", "NJ", "Alder", 2, 0, 1, 0, 1),
            ("city", "NJ", "Birch", 1, 0, 0, 0, 0),
            ("city", None, None, 1, 0, 1, 0, 0),
            ("state", "NJ", None, 3, 0, 1, 0, 1),
            ("state", None, None, 1, 0, 1, 0, 0),
            ("all", None, None, 4, 0, 2, 0, 1),
        ],
    )


def test_zero_fill_bias_compares_observed_and_zero_filled_means(ask):
    rows = [(2, 10.0), (2, 20.0), (2, None), (2, math.nan), (None, None)]
    bias_df = ask(
        weather.zero_fill_bias, *make_row_dicts("severity wind_speed_mph", *rows)
    )
    actual = collect_rows(
        bias_df.where("column_name = 'wind_speed_mph'").drop("column_name")
    )
    assert_same_rows(actual, [(2, 4, 2, 15.0, 7.5), (None, 1, 1, None, 0.0)])


def test_hit_rates_match_brute_force_leave_one_out_imputation(ask):
    rng = random.Random(1)
    records = [
        {column: rng.choice([None, *"aabc"]) for column in STATE_MODE_FILL_COLUMNS}
        | {"number": rng.choice([None, 2.0, 10.0])}
        | {"state": rng.choice([None, *"ABCDEFGHIJK"])}
        | {"tmc": rng.choice([None, 201.0, 241.0])}
        for _ in range(50)
    ]

    def impute_value(held_out, column):
        if column == "tmc":
            return 201.0
        other_rows = (
            row
            for row in records
            if row is not held_out and row["state"] == held_out["state"]
        )
        value_counts = Counter(
            row[column] for row in other_rows if row[column] and row["state"]
        )
        return min(
            value_counts, key=lambda value: (-value_counts[value], value), default=None
        )

    actual = dict(
        collect_rows(ask(quality.fill_hit_rates, *records), "column_name", "hit_rate")
    )
    for column in (*STATE_MODE_FILL_COLUMNS, "tmc"):
        hits = [
            impute_value(record, column) == record[column]
            for record in records
            if record[column]
        ]
        assert actual[column] == pytest.approx(sum(hits) / len(hits))


def test_hit_rate_is_zero_for_single_record_states(ask):
    rates_df = ask(quality.fill_hit_rates, {"state": "NJ"}, {"state": "VT"})
    assert rates_df.where("column_name = 'city'").first().hit_rate == 0


def test_street_number_and_zipcode_hit_rates_are_low(spark, medium_dir):
    rates = dict(
        collect_rows(
            quality.fill_hit_rates(spark, medium_dir), "column_name", "hit_rate"
        )
    )
    assert (rates["number"], rates["zipcode"]) == pytest.approx(
        (0.0355, 0.0421), abs=5e-5
    )
