"""Model input: filtering cleaned accidents, extracting 31 features and the train/test split."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, when

from milepost.functions.missing import all_present, is_missing
from milepost.functions.numbers import hash_bucket
from milepost.functions.times import calendar_fields, duration_seconds
from milepost.operators.modes import count_text_values
from milepost.schema import CLEAN_COLUMNS, ROAD_FLAGS

FLOAT_FEATURES = (
    "distance_mi",
    "temperature_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
)
CALENDAR_FEATURES = ("hour", "month", "year", "day_of_week", "day_of_month")
MEASUREMENT_FEATURES = ("tmc", *FLOAT_FEATURES)
NUMERIC_FEATURES = (*MEASUREMENT_FEATURES, *ROAD_FLAGS, *CALENDAR_FEATURES)
ONE_STATE_TEXT_FEATURES = (
    "source",
    "side",
    "wind_direction",
    "weather_condition",
    "sunrise_sunset",
)
TEXT_FEATURES = (*ONE_STATE_TEXT_FEATURES, "state", "timezone")

# Features read directly from the cleaned table, in schema order.
_STORED_FEATURE_COLUMNS = [
    name for name in CLEAN_COLUMNS if name in NUMERIC_FEATURES + TEXT_FEATURES
]

# The smallest duration that is non-negative after rounding to hundredths of an hour.
MIN_DURATION_SECONDS = -17

SPLIT_SEED = 2000
TRAINING_PERCENT = 70


def is_training_row(seed: int = SPLIT_SEED, percent: int = TRAINING_PERCENT) -> Column:
    """Return whether a row is in the training split.

    The split hashes only the id, so it is stable under filtering and reordering.
    """
    return hash_bucket("id", seed, 100) < percent


def extract_features(
    cleaned_df: DataFrame, passthrough_columns: Sequence[str] = ("id", "severity")
) -> DataFrame:
    """Select ``passthrough_columns`` and the features of all records, including incomplete ones."""
    calendar_columns = calendar_fields("start_time")
    return cleaned_df.select(
        *passthrough_columns,
        *(
            col(name).cast("float") if name in FLOAT_FEATURES else name
            for name in _STORED_FEATURE_COLUMNS
        ),
        *(calendar_columns[name].alias(name) for name in CALENDAR_FEATURES),
    )


def build_model_features(
    cleaned_df: DataFrame, also_required: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Return the id, severity and features of records usable for training and evaluation.

    A usable record has values for all of those and for the ``also_required`` columns (all columns
    by default), and a non-negative duration after rounding. Duration is not a feature because it
    is unknown when an accident is reported.
    """
    required_columns = dict.fromkeys(
        ["id", "severity", *_STORED_FEATURE_COLUMNS, *also_required]
    )
    # Timestamp subtraction is slow, so only do it for records that end before they start.
    is_chronological = col("start_time") <= col("end_time")
    has_valid_duration = is_chronological | (
        duration_seconds("start_time", "end_time") >= MIN_DURATION_SECONDS
    )
    return extract_features(
        cleaned_df.where(all_present(cleaned_df, required_columns) & has_valid_duration)
    )


def build_split_features(cleaned_df: DataFrame) -> DataFrame:
    """Return the output of ``build_model_features`` with an ``is_training`` split flag."""
    return build_model_features(cleaned_df).withColumn("is_training", is_training_row())


def find_excluded_accidents(cleaned_df: DataFrame) -> DataFrame:
    """Return records excluded by ``build_model_features``, with the reason and missing columns."""
    duration = duration_seconds("start_time", "end_time")
    reason = (
        when(duration.isNull(), "no_duration")
        .when(duration < MIN_DURATION_SECONDS, "negative_duration")
        .when(~all_present(cleaned_df, CLEAN_COLUMNS), "incomplete")
    )
    missing_names = [
        when(is_missing(cleaned_df, name), name) for name in sorted(CLEAN_COLUMNS)
    ]
    return cleaned_df.select(
        "id",
        reason.alias("reason"),
        concat_ws(",", *missing_names).alias("missing_columns"),
    ).where(isnotnull("reason"))


def find_unseen_categories(cleaned_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Count the text feature values in ``cleaned_df`` that do not appear in ``train_df``."""
    known_categories_df = count_text_values(train_df, TEXT_FEATURES)
    return count_text_values(cleaned_df, TEXT_FEATURES).join(
        known_categories_df, ["column_name", "column_value"], "left_anti"
    )
