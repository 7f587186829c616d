"""Durations and calendar fields for timezone-naive timestamps.

``timestamp_diff``, ``date_trunc`` and ``date_format`` are avoided because they interpret timestamps
in the session time zone, which shifts values that fall in a daylight saving transition.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    dayofmonth,
    dayofweek,
    expr,
    get,
    hour,
    lit,
    make_dt_interval,
    month,
    signum,
    year,
)

# Ordered to match Spark's 1-based `dayofweek`.
DAY_NAMES = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]

_SECONDS_PER_HUNDREDTH = 36


def duration_seconds(start_col: str, end_col: str) -> Column:
    """Return the duration in seconds, truncating both timestamps to whole seconds first."""
    return _to_whole_seconds(end_col) - _to_whole_seconds(start_col)


def duration_hours(start_col: str, end_col: str) -> Column:
    """Return ``duration_seconds`` in hours, rounded half away from zero to 2 decimal places."""
    seconds = duration_seconds(start_col, end_col)
    rounding_offset = signum(seconds).cast("long") * (_SECONDS_PER_HUNDREDTH // 2)
    return (
        call_function("div", seconds + rounding_offset, lit(_SECONDS_PER_HUNDREDTH))
        / 100
    )


def calendar_fields(timestamp_col: str) -> dict[str, Column]:
    """Return a timestamp's calendar fields, keyed by name. ``day_of_week`` is 1 for Sunday."""
    return {
        "hour": hour(timestamp_col),
        "month": month(timestamp_col),
        "year": year(timestamp_col),
        "day_of_week": dayofweek(timestamp_col),
        "day_name": get(lit(DAY_NAMES), dayofweek(timestamp_col) - 1),
        "day_of_month": dayofmonth(timestamp_col),
    }


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp_col))


def _to_whole_seconds(timestamp_col: str) -> Column:
    return (col(timestamp_col) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "long"
    )
