"""Detect secondary accidents: those that start near an earlier one still affecting traffic.

The self-join is keyed on a 3D grid cell and a time bucket. The grid indexes points on the unit
sphere, so the poles and the antimeridian need no special handling. Each start event is exploded
into the cells within its radius, and each accident interval into the time buckets it overlaps.
Long closures use larger buckets only where that reduces the row count. Records with the same
location and times are collapsed before the join. Skewed keys are split into tiles, and matching
pairs are aggregated without being materialized.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    hour,
    isnotnull,
    lit,
    radians,
    sequence,
    sin,
    struct,
    unix_date,
    when,
    xxhash64,
)

from milepost.operators.joins import TILE, Lookup, split_into_tiles
from milepost.sources.workspace import materialize

EARTH_RADIUS_MILES = 3958.8
BLOCK_ROWS = 2048

_AXES = ("x", "y", "z")
_LOCATION_COLUMNS = ("start_lat", "start_lng")
_START_KEYS = (*_LOCATION_COLUMNS, "start_time")
_RADII_PER_CELL = 8
_CELLS_PER_START = (1 + 2 / _RADII_PER_CELL) ** len(_AXES)
_MIN_BUCKET_HOURS = 4
_BUCKET_GROWTH_FACTOR = 16
_NUM_BUCKET_SIZES = 9
_MAX_BUCKETS_PER_ACCIDENT = 65_536
_ROUNDING_MARGIN_DEGREES = 1e-4


def secondary_accidents(
    accidents: DataFrame, radius_miles: float = 1.0, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``id``, ``severity``, ``open_nearby`` and ``primary_id`` for each accident.

    Accidents without valid coordinates or a start time are dropped. ``open_nearby`` counts earlier
    accidents within the radius that were still open when this one started, excluding those with no
    end time. ``primary_id`` is the most recently started of them, with ties broken by lowest id.
    Distances are great-circle distances.
    """
    if radius_miles <= 0:
        raise ValueError("The radius must be positive")
    chord = 2 * math.sin(min(radius_miles / EARTH_RADIUS_MILES, math.pi) / 2)
    points = materialize(_select_valid_points(accidents))
    lookup = Lookup.measure(
        materialize(_count_open_nearby(points, chord, block_rows)), _START_KEYS
    )
    joined = lookup.attach(points).select("id", "severity", "open_nearby", "primary_id")
    return joined.fillna(0, "open_nearby")


def _count_open_nearby(points: DataFrame, chord: float, block_rows: int) -> DataFrame:
    """Compute ``open_nearby`` and ``primary_id`` for each start location and time with a match."""
    starts = materialize(points.select(*_START_KEYS).distinct())
    intervals = materialize(
        points.where(col("end_time") > col("start_time"))
        .groupBy(*_START_KEYS, "end_time")
        .agg(F.min("id").alias("id"), count("*").alias("reports"))
    )
    spans = _with_time_span(intervals)
    bucket_sizes = _choose_bucket_sizes(spans, starts.count())
    later, earlier = split_into_tiles(
        _bucket_starts(starts, chord, bucket_sizes).withColumn(
            "spread", xxhash64(*_START_KEYS)
        ),
        _bucket_spans(spans, chord, bucket_sizes).withColumn("spread", col("id")),
        ["key"],
        "spread",
        block_rows,
    )
    earlier = earlier.select("key", *TILE, struct(*intervals.columns).alias("earlier"))
    start = col("start_time")
    latest_first = struct(start - col("earlier.start_time"), "earlier.id")
    return (
        later.join(earlier.hint("merge"), ["key", *TILE])
        .where((start > col("earlier.start_time")) & (start < col("earlier.end_time")))
        .where(_is_within_radius(chord))
        .groupBy(*_START_KEYS)
        .agg(
            F.sum("earlier.reports").alias("open_nearby"),
            F.min(latest_first)["id"].alias("primary_id"),
        )
    )


def _select_valid_points(accidents: DataFrame) -> DataFrame:
    """Select accidents with a start time and valid coordinates."""
    has_valid_coords = col("start_lat").between(-90, 90) & col("start_lng").between(
        -180, 180
    )
    valid_points = accidents.where(has_valid_coords & isnotnull("start_time"))
    return valid_points.select("id", "severity", *_START_KEYS, "end_time")


def _with_time_span(intervals: DataFrame) -> DataFrame:
    """Add the first and last epoch hour, their span and the smallest bucket size that covers it."""
    hours = col("last_hour") - col("first_hour")
    bucket_sizes = (
        _MIN_BUCKET_HOURS * _BUCKET_GROWTH_FACTOR**level
        for level in range(_NUM_BUCKET_SIZES)
    )
    best_fit_size = coalesce(*(when(hours <= size, size) for size in bucket_sizes))
    spans = intervals.withColumns(
        {"first_hour": _epoch_hour("start_time"), "last_hour": _epoch_hour("end_time")}
    )
    return spans.withColumns({"hours": hours, "fitting_hours": best_fit_size})


def _choose_bucket_sizes(spans: DataFrame, num_starts: int) -> list[int]:
    """Return the time bucket sizes to use, in hours and in ascending order.

    Each additional size replicates every start event. A larger size is therefore added only if
    splitting its intervals into smaller buckets would produce more rows than that replication, or
    could exceed ``_MAX_BUCKETS_PER_ACCIDENT``.
    """
    bucket_sizes = []
    for size, total_hours in sorted(
        spans.groupBy("fitting_hours").sum("hours").collect()
    ):
        if (
            not bucket_sizes
            or total_hours / bucket_sizes[-1] > num_starts * _CELLS_PER_START
            or size / bucket_sizes[-1] > _MAX_BUCKETS_PER_ACCIDENT
        ):
            bucket_sizes.append(size)
    return bucket_sizes or [_MIN_BUCKET_HOURS]


def _bucket_starts(
    starts: DataFrame, chord: float, bucket_sizes: list[int]
) -> DataFrame:
    """Explode each start event into one join key per bucket size and grid cell in range."""
    bucketed = starts.withColumn("hour", _epoch_hour("start_time"))
    for axis, coordinate in zip(_AXES, _to_unit_sphere(*_LOCATION_COLUMNS)):
        cells = sequence(
            _cell_index(coordinate - chord, chord),
            _cell_index(coordinate + chord, chord),
        )
        bucketed = bucketed.withColumn(axis, explode(cells))
    bucketed = bucketed.withColumn(
        "slot_hours", explode(lit(bucket_sizes).cast("array<long>"))
    )
    return bucketed.withColumn(
        "key", xxhash64(*_AXES, _time_bucket("hour"), "slot_hours")
    )


def _bucket_spans(spans: DataFrame, chord: float, bucket_sizes: list[int]) -> DataFrame:
    """Explode each interval into one join key per overlapping time bucket, in its own grid cell."""
    candidate_sizes = (
        when(col("fitting_hours") >= size, size) for size in reversed(bucket_sizes)
    )
    cell = {
        axis: _cell_index(coordinate, chord)
        for axis, coordinate in zip(_AXES, _to_unit_sphere(*_LOCATION_COLUMNS))
    }
    bucketed = spans.withColumns(
        {**cell, "slot_hours": coalesce(*candidate_sizes).cast("long")}
    )
    bucketed = bucketed.withColumn(
        "slot", explode(sequence(_time_bucket("first_hour"), _time_bucket("last_hour")))
    )
    return bucketed.withColumn("key", xxhash64(*_AXES, "slot", "slot_hours"))


def _is_within_radius(chord: float) -> Column:
    """Check whether a pair is within the radius. A cheap latitude prefilter rejects most pairs."""
    max_lat_delta = math.degrees(2 * math.asin(chord / 2)) + _ROUNDING_MARGIN_DEGREES
    in_lat_band = F.abs(col("start_lat") - col("earlier.start_lat")) <= max_lat_delta
    coord_pairs = zip(
        _to_unit_sphere(*_LOCATION_COLUMNS),
        _to_unit_sphere("earlier.start_lat", "earlier.start_lng"),
    )
    return in_lat_band & (sum((a - b) ** 2 for a, b in coord_pairs) <= chord**2)


def _to_unit_sphere(lat_column: str, lng_column: str) -> list[Column]:
    """Convert latitude and longitude to Cartesian coordinates on the unit sphere.

    Rows store only the two angles, which reduces shuffle size.
    """
    lat_rad = radians(lat_column)
    lng_rad = radians(lng_column)
    return [cos(lat_rad) * cos(lng_rad), cos(lat_rad) * sin(lng_rad), sin(lat_rad)]


def _cell_index(coordinate: Column, chord: float) -> Column:
    return floor(coordinate / (_RADII_PER_CELL * chord))


def _time_bucket(hour_column: str) -> Column:
    return floor(col(hour_column) / col("slot_hours"))


def _epoch_hour(time_column: str) -> Column:
    return unix_date(col(time_column).cast("date")).cast("long") * 24 + hour(
        time_column
    )
