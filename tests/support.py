"""Test helpers for Spark session setup and result comparison."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

# Queries with a guaranteed row order.
ORDERED_QUERIES = [
    "count_by_city",
    "count_by_city_severity",
    "count_by_month",
    "count_by_month_severity",
    "count_by_state",
    "count_by_state_severity",
    "share_by_severity",
    "share_by_state",
    "top_cities",
    "top_state_shares",
    "top_states",
    "top_weather_conditions",
]

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start a local session in a time zone with DST. Results must not depend on the time zone."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_cached_rdd_ids(spark) -> list[int]:
    return list(spark._jsc.getPersistentRDDs())


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks to simulate losing the only executor."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in get_cached_rdd_ids(spark):
        spark_env.blockManager().master().removeRdd(rdd_id, False)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, selecting only ``columns`` if given."""
    return [tuple(row) for row in df.select(*columns or ["*"]).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], ordered=False
) -> None:
    """Assert that rows match. NaNs compare equal; floats have a tolerance for summation order."""
    normalise = list if ordered else lambda rows: sorted(rows, key=_sort_key)
    actual = normalise(actual)
    expected = normalise(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, ordered=False
) -> None:
    """Assert that column names, types and rows match DuckDB's result over the same data."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(collect_rows(actual_df), expected.fetchall(), ordered)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]
