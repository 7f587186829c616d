"""Tests that random forest training and prediction avoid redundant or excessive work."""

import re
from datetime import datetime, timedelta
from milepost.model.experiments import (
    compute_holdout_outcomes,
    evaluate_single_state,
    evaluate_per_state,
)
from milepost.model.features import build_split_features
from milepost.sources.tables import write_table
from tests.records import make_accidents_table
from tests.support import collect_rows, settings

# The JVM never JIT-compiles a method whose bytecode exceeds this many bytes, however often it runs.
JIT_HUGE_METHOD_LIMIT = 8_000


def test_excludes_records_with_null_duration_or_below_minus_17_whole_seconds(spark):
    start = datetime(2019, 11, 3, 1, 30, 0, 500_000)
    durations = [3_600, 0, -0.25, -17, -17.5, -17.75, -18]
    end_times = [start + timedelta(seconds=duration) for duration in durations] + [None]
    cleaned_df = make_accidents_table(
        spark, *({"start_time": start, "end_time": end} for end in end_times)
    )
    assert collect_rows(build_split_features(cleaned_df), "id") == [
        (f"A-{i}",) for i in range(5)
    ]
