"""Schemas and column groups for accident records."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_TIMESTAMP_NTZ = TimestampNTZType()

# Original source header names and their data types, in file order.
SOURCE_HEADERS = {
    "ID": _STRING,
    "Source": _STRING,
    "TMC": _DOUBLE,
    "Severity": IntegerType(),
    "Start_Time": _TIMESTAMP_NTZ,
    "End_Time": _TIMESTAMP_NTZ,
    "Start_Lat": _DOUBLE,
    "Start_Lng": _DOUBLE,
    "End_Lat": _DOUBLE,
    "End_Lng": _DOUBLE,
    "Distance(mi)": _DOUBLE,
    "Description": _STRING,
    "Number": _DOUBLE,
    "Street": _STRING,
    "Side": _STRING,
    "City": _STRING,
    "County": _STRING,
    "State": _STRING,
    "Zipcode": _STRING,
    "Country": _STRING,
    "Timezone": _STRING,
    "Airport_Code": _STRING,
    "Weather_Timestamp": _TIMESTAMP_NTZ,
    "Temperature(F)": _DOUBLE,
    "Wind_Chill(F)": _DOUBLE,
    "Humidity(%)": _DOUBLE,
    "Pressure(in)": _DOUBLE,
    "Visibility(mi)": _DOUBLE,
    "Wind_Direction": _STRING,
    "Wind_Speed(mph)": _DOUBLE,
    "Precipitation(in)": _DOUBLE,
    "Weather_Condition": _STRING,
    "Amenity": _BOOLEAN,
    "Bump": _BOOLEAN,
    "Crossing": _BOOLEAN,
    "Give_Way": _BOOLEAN,
    "Junction": _BOOLEAN,
    "No_Exit": _BOOLEAN,
    "Railway": _BOOLEAN,
    "Roundabout": _BOOLEAN,
    "Station": _BOOLEAN,
    "Stop": _BOOLEAN,
    "Traffic_Calming": _BOOLEAN,
    "Traffic_Signal": _BOOLEAN,
    "Turning_Loop": _BOOLEAN,
    "Sunrise_Sunset": _STRING,
    "Civil_Twilight": _STRING,
    "Nautical_Twilight": _STRING,
    "Astronomical_Twilight": _STRING,
}


def column_name(header: str) -> str:
    """Normalize a source header to a column name: ``Humidity(%)`` becomes ``humidity_pct``."""
    return re.sub(r"\((\w+)\)", r"_\1", header.lower().replace("%", "pct"))


ACCIDENT_SCHEMA = StructType(
    [
        StructField(column_name(header), data_type)
        for header, data_type in SOURCE_HEADERS.items()
    ]
)
ACCIDENT_COLUMNS = tuple(ACCIDENT_SCHEMA.names)


def _columns_between(first: str, last: str) -> tuple[str, ...]:
    return ACCIDENT_COLUMNS[
        ACCIDENT_COLUMNS.index(first) : ACCIDENT_COLUMNS.index(last) + 1
    ]


END_POINT_COLUMNS = ("end_lat", "end_lng")
CLEAN_COLUMNS = tuple(
    name for name in ACCIDENT_COLUMNS if name not in END_POINT_COLUMNS
)
ROAD_FLAGS = _columns_between("amenity", "turning_loop")
WEATHER_MEASURES = (
    "temperature_f",
    "wind_chill_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
    "precipitation_in",
)

SEVERITY_LEVELS = (1, 2, 3, 4)
HIGHEST_SEVERITY = SEVERITY_LEVELS[-1]

# Field order of the headerless export of cleaned records.
EXPORT_COLUMNS = (
    *_columns_between("id", "start_lng"),
    "distance_mi",
    "description",
    "airport_code",
    "state",
    "street",
    "side",
    "county",
    "timezone",
    "country",
    "city",
    "number",
    "zipcode",
    *_columns_between("weather_timestamp", "civil_twilight"),
    "astronomical_twilight",
    "nautical_twilight",
)
EXPORT_SCHEMA = StructType([ACCIDENT_SCHEMA[name] for name in EXPORT_COLUMNS])

# A delivery is a full accident record plus ingestion metadata. Deliveries of the same accident
# are ordered by `received_at`; on a tie, the higher `delivery_id` is the newer.
FEED_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("received_at", _TIMESTAMP_NTZ),
        *ACCIDENT_SCHEMA,
    ]
)
DELIVERY_ORDER = ("received_at", "delivery_id")


def require_columns(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing each missing column and type mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} ({field.dataType.simpleString()}) is {actual_types.get(field.name, 'absent')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"The table does not have the declared columns: {'; '.join(mismatches)}"
        )
    return df
