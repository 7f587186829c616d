"""Factories for synthetic accident records as dictionaries, DataFrames and CSV lines."""

import csv
import io
import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from milepost.schema import (
    ACCIDENT_COLUMNS,
    ACCIDENT_SCHEMA,
    EXPORT_COLUMNS,
    FEED_SCHEMA,
    ROAD_FLAGS,
    SOURCE_HEADERS,
)

HEADER = ",".join(SOURCE_HEADERS)
START = datetime(2019, 12, 2, 8, 30)
LINES_SCHEMA = (
    StructType()
    .add("line_id", LongType())
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("raw_text", StringType())
)

_DEFAULT_ACCIDENT = {
    "id": "A-0",
    "source": "radio",
    "tmc": 241.0,
    "severity": 2,
    "start_time": START,
    "end_time": START + timedelta(minutes=45),
    "start_lat": 40.5,
    "start_lng": -74.25,
    "end_lat": 40.51,
    "end_lng": -74.26,
    "distance_mi": 0.25,
    "description": "Lane blocked",
    "number": 12.0,
    "street": "Mill Rd",
    "side": "R",
    "city": "Alder",
    "county": "Birch",
    "state": "NJ",
    "zipcode": "01234",
    "country": "US",
    "timezone": "US/Eastern",
    "airport_code": "QAAA",
    "weather_timestamp": START - timedelta(minutes=10),
    "temperature_f": 41.5,
    "wind_chill_f": 38.0,
    "humidity_pct": 70.0,
    "pressure_in": 30.1,
    "visibility_mi": 10.0,
    "wind_direction": "NW",
    "wind_speed_mph": 6.9,
    "precipitation_in": 0.02,
    "weather_condition": "Rain",
    **dict.fromkeys(ROAD_FLAGS, False),
    "sunrise_sunset": "Night",
    "civil_twilight": "Night",
    "nautical_twilight": "Night",
    "astronomical_twilight": "Night",
}


def make_accident(**changes) -> dict:
    """Return the default accident record with the given fields overridden."""
    assert set(changes) <= set(_DEFAULT_ACCIDENT)
    return _DEFAULT_ACCIDENT | changes


def make_delivery(delivery_id: int, day: int, **changes) -> dict:
    """Return a complete feed record received on the given day of January 2020."""
    return {
        "delivery_id": delivery_id,
        "received_at": datetime(2020, 1, day),
    } | make_accident(**changes)


def make_accidents_table(spark: SparkSession, *changes: dict) -> DataFrame:
    """Create a raw DataFrame with one row per dict of overrides and IDs ``A-0``, ``A-1``, etc."""
    records = [make_accident(**{"id": f"A-{i}"} | row) for i, row in enumerate(changes)]
    return spark.createDataFrame(
        _to_arrow_table(records, ACCIDENT_SCHEMA), ACCIDENT_SCHEMA
    )


def make_feed_table(spark: SparkSession, *deliveries: dict) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(deliveries, FEED_SCHEMA), FEED_SCHEMA)


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_data_folder(
    folder: Path, accidents=(), feed=(), raw_files=None, archive_files=None
) -> str:
    """Write accidents, feed records and files (name -> lines) as Parquet tables in ``folder``."""
    write_parquet(folder / "accidents.parquet", accidents, ACCIDENT_SCHEMA)
    write_parquet(folder / "accident_feed.parquet", feed, FEED_SCHEMA)
    for table_name, files in (
        ("accident_lines", raw_files),
        ("archive_lines", archive_files),
    ):
        lines = [
            {"file_name": name, "line_no": line_no, "raw_text": text}
            for name, texts in (files or {}).items()
            for line_no, text in enumerate(texts, 1)
        ]
        lines_with_ids = [
            line | {"line_id": line_id} for line_id, line in enumerate(lines, 1)
        ]
        write_parquet(folder / f"{table_name}.parquet", lines_with_ids, LINES_SCHEMA)
    return str(folder)


def write_files(
    folder: Path, files: dict[str, Sequence[str]], line_ending: str = "\n"
) -> str:
    """Write text files from a mapping of file name to lines."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(folder)


def raw_line(**changes) -> str:
    """Return a raw CSV line. Overrides can be any string, even if invalid for the column type."""
    record = make_accident(**changes)
    return _to_csv_line(record[name] for name in ACCIDENT_COLUMNS)


def archive_line(**changes) -> str:
    """Return a CSV line in the headerless export format."""
    values = (make_accident(**changes)[name] for name in EXPORT_COLUMNS)
    return _to_csv_line(
        (
            value.isoformat(timespec="milliseconds")
            if isinstance(value, datetime)
            else value
        )
        for value in values
    )


def make_learnable_accidents(count: int, seed: int = 1) -> list[dict]:
    """Generate complete records over three years and three states with a noisy severity rule."""
    rng = random.Random(seed)
    records = []
    for i in range(count):
        distance = round(rng.random() * 4, 2)
        weather = rng.choice(["Rain", "Clear", "Snow"])
        severity = 4 if distance > 3.5 else 3 if weather == "Snow" else 2
        start = datetime(2017, 1, 1) + timedelta(hours=rng.randrange(3 * 365 * 24))
        records.append(
            make_accident(
                id=f"A-{seed}-{i}",
                severity=severity if rng.random() < 0.97 else 1,
                distance_mi=distance,
                weather_condition=weather,
                state=rng.choices(["CA", "TX", "VT"], [12, 7, 1])[0],
                start_time=start,
                end_time=start + timedelta(hours=1),
            )
        )
    return records


def make_edge_case_data() -> tuple[list[dict], list[dict], dict, dict]:
    """Generate accidents, feed records, raw files and archive files with frequent edge cases."""
    rng = random.Random(7)
    accidents = [_generate_edge_case_accident(rng, f"A-{i}") for i in range(600)]
    feed = [
        {
            "delivery_id": delivery_id,
            "received_at": datetime(2020, 3, rng.randint(6, 9), 2, 30),
        }
        | _generate_edge_case_accident(
            rng, rng.choice(["A-hot", f"A-{rng.randrange(550, 650)}"])
        )
        for delivery_id in range(200)
    ]
    feed += rng.choices(feed[:5], k=100)
    rng.shuffle(feed)
    raw_files = {
        name: [HEADER, *_generate_fuzzed_lines(rng, raw_line, line_count), HEADER]
        for name, line_count in (("a b+c%20.csv", 150), ("b.csv", 40), ("c.csv", 0))
    }
    raw_files |= {
        "no_header.csv": [raw_line(), raw_line()],
        "only_header.csv": [HEADER, ""],
    }
    archive_files = {
        name: _generate_fuzzed_lines(rng, archive_line, 60) for name in ("001", "002")
    }
    return accidents, feed, raw_files, archive_files


# Strings that a naive parser or comparison could alter or misinterpret.
_EDGE_CASE_STRINGS = [
    *("", " ", "x", "X", " x ", "\\N", 'a,"b"'),
    *("\u00e9", "e\u0301", "\uff5e", "\U0001f697"),
]

# Timestamps at DST transitions, at daytime boundaries, before the epoch or with fractional seconds.
_EDGE_CASE_TIMESTAMPS = [
    datetime(2019, 3, 10, 2, 30),
    datetime(2018, 3, 11, 1, 59, 50),
    datetime(2019, 11, 3, 1, 30),
    datetime(2018, 11, 30, 6, 59, 59, 999_999),
    datetime(2017, 12, 31, 7),
    datetime(2019, 12, 1, 17, 59, 59),
    datetime(2016, 2, 29, 18),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
]


def _generate_edge_case_accident(rng: random.Random, accident_id: str) -> dict:
    values_by_dtype = {
        "string": _EDGE_CASE_STRINGS,
        "double": [0.0, 1.37, -2.113, 700.0, 40.501, 40.512, 0.00001],
        "int": [1, 2, 2, 2, 3, 4, 7, -1],
        "boolean": [True, False, False],
        "timestamp_ntz": _EDGE_CASE_TIMESTAMPS,
    }
    missing_rate = rng.choice([0, 0, 0.05, 0.5])
    record = {}
    for field in ACCIDENT_SCHEMA:
        dtype = field.dataType.simpleString()
        missing_value = rng.choice([None, math.nan]) if dtype == "double" else None
        record[field.name] = (
            missing_value
            if rng.random() < missing_rate
            else rng.choice(values_by_dtype[dtype])
        )
    if record["start_time"] and record["end_time"]:
        seconds = rng.choice([-18, -17, -17.7, 0, 17.6, 18, 54, 3600, 7200, 9_000_001])
        record["end_time"] = record["start_time"] + timedelta(seconds=seconds)
    record["state"] = rng.choice(["CA", record["state"], record["state"]])
    if record["state"] == "X":
        record |= {
            "city": None,
            "airport_code": None,
            "number": rng.choice([None, math.nan]),
        }
    if record["city"] == "x":
        record["city"] = "two\r\nlines"
    return record | {"id": accident_id}


def _generate_fuzzed_lines(rng: random.Random, format_line, count: int) -> list[str]:
    """Generate CSV lines, about half of which are corrupted with synthetic errors."""
    lines = []
    for i in range(count):
        record = _generate_edge_case_accident(rng, f"L-{i % 50}")
        record["city"] = record["city"] and record["city"].split("\r")[0]
        for name, value in record.items():
            if isinstance(value, datetime):
                record[name] = value.replace(microsecond=0)
            elif isinstance(value, float) and math.isnan(value):
                record[name] = None
        line = format_line(**record)
        invalid_field = rng.choice(
            [
                {"number": "12B"},
                {"severity": "2147483648"},
                {"stop": "yes"},
                {"tmc": " 1"},
            ]
        )
        malformed_lines = [" ", line[: len(line) // 2], f"{line},", f'{line}"']
        corrupt_lines = ["", *malformed_lines, format_line(**record | invalid_field)]
        lines.append(line if rng.random() < 0.5 else rng.choice(corrupt_lines))
    return lines


def _to_csv_line(values: Iterable) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
