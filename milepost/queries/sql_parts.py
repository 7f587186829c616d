"""Pieces of DuckDB SQL that the statements beside the queries have in common."""

from milepost.schema import ACCIDENT_SCHEMA

_FILL_EXPRESSIONS = {
    "tmc": "201",
    "description": "'Accident'",
    "weather_timestamp": "r.start_time",
    "temperature_f": "62.35",
    "wind_chill_f": "0",
    "humidity_pct": "0",
    "pressure_in": "29.83",
    "visibility_mi": "0",
    "wind_direction": "'Calm'",
    "wind_speed_mph": "0",
    "precipitation_in": "0",
    "weather_condition": "'Cloudy'",
    "sunrise_sunset": "'Day'",
    "civil_twilight": "'Day'",
    "nautical_twilight": "if(hour(r.start_time) BETWEEN 7 AND 17, 'Day', 'Night')",
    "astronomical_twilight": "'Day'",
}
_STATE_FILLED_COLUMNS = ("number", "city", "zipcode", "timezone", "airport_code")

# A row's share of all counts, rounded half up to a whole number of tenths of a percent.
TENTHS_OF_PERCENT_SQL = (
    "((2000 * accident_count // sum(accident_count) OVER () + 1) // 2)"
)

LEVEL_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (severity = {level}) AS severity_{level}"
    for level in (1, 2, 3, 4)
)


def nan_to_null_sql(column: str) -> str:
    """An accident column with NaN as null."""
    is_number = ACCIDENT_SCHEMA[column].dataType.simpleString() == "double"
    return f"if(isnan({column}), NULL, {column})" if is_number else column


def group_mode_sql(column: str, keys: str = "state", table: str = "accidents") -> str:
    """Each group's most frequent present value of a column as ``usual``, with its count ``n``."""
    return f"""
        SELECT {keys}, usual, n
        FROM (
            SELECT {keys}, {nan_to_null_sql(column)} AS usual, count(*) AS n FROM {table} GROUP BY ALL)
        WHERE usual IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, usual) = 1"""


def cleaned_sql(
    records: str = "accidents", donors: str = "accidents", **other_fills: str
) -> str:
    """The ``records``, cleaned with the per-state values of ``donors``."""
    fills = (
        _FILL_EXPRESSIONS
        | {name: f"by_{name}.usual" for name in _STATE_FILLED_COLUMNS}
        | other_fills
    )
    replaced = ", ".join(
        f"coalesce({nan_to_null_sql(name)}, {fill}, {name}) AS {name}"
        for name, fill in fills.items()
    )
    lookups = " ".join(
        f"LEFT JOIN ({group_mode_sql(name, table=donors)}) by_{name} ON r.state = by_{name}.state"
        for name in _STATE_FILLED_COLUMNS
    )
    return f"SELECT r.* EXCLUDE (end_lat, end_lng) REPLACE ({replaced}) FROM {records} r {lookups}"


def counts_sql(
    keys: str, largest_first: bool = False, records: str = cleaned_sql()
) -> str:
    """The number of ``records`` per group; by default, of cleaned accidents."""
    order = f"ORDER BY accident_count DESC, {keys}" if largest_first else ""
    return f"SELECT {keys}, count(*) AS accident_count FROM ({records}) GROUP BY ALL {order}"


def top_k_sql(counts: str, keys: str, k: int) -> str:
    """The ``k`` largest of some counts, with their rank."""
    return f"""
        SELECT (row_number() OVER (ORDER BY accident_count DESC, {keys}))::INT AS rank_no, *
        FROM ({counts}) ORDER BY rank_no LIMIT {k}"""
