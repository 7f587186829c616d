"""Missing-value imputation for accident records.

No fill depends on a column that another fill modifies. Cleaning therefore needs only one aggregate
over a few columns to compute per-state modes, and one pass over the records with no shuffle.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    hour,
    isnotnull,
    lit,
    month,
    try_divide,
    try_element_at,
    when,
)

from milepost.functions.missing import nan_to_null
from milepost.operators.counts import AggregatedCounts, count_by
from milepost.operators.impute import (
    fill,
    fill_from_lookup,
    fill_counts_with_mode,
    build_mode_lookup,
)
from milepost.operators.joins import Lookup
from milepost.operators.modes import compute_group_modes, value_counts
from milepost.schema import (
    ACCIDENT_SCHEMA,
    CLEAN_COLUMNS,
    END_POINT_COLUMNS,
    require_columns,
)
from milepost.sources import files
from milepost.sources.tables import write_table
from milepost.sources.workspace import materialize

ZERO_FILL_COLUMNS = (
    "humidity_pct",
    "precipitation_in",
    "wind_chill_f",
    "wind_speed_mph",
    "visibility_mi",
)
STATE_MODE_FILL_COLUMNS = ("city", "timezone", "zipcode", "airport_code", "number")

# Default means and modes, used unless fill values are fitted to the input data.
DEFAULT_MEANS = {"temperature_f": 62.35, "pressure_in": 29.83}
DEFAULT_MODES = {
    "wind_direction": "Calm",
    "weather_condition": "Cloudy",
    "sunrise_sunset": "Day",
    "civil_twilight": "Day",
    "astronomical_twilight": "Day",
}
DEFAULT_FILL_VALUES = {
    "tmc": 201.0,
    "description": "Accident",
    **dict.fromkeys(ZERO_FILL_COLUMNS, 0.0),
    **DEFAULT_MEANS,
    **DEFAULT_MODES,
}

FILLED_COLUMNS = (
    *DEFAULT_FILL_VALUES,
    "nautical_twilight",
    "weather_timestamp",
    *STATE_MODE_FILL_COLUMNS,
)

# Inclusive range of start hours treated as daytime when nautical_twilight is missing.
DAYLIGHT_HOURS = (7, 17)

Value = float | str
Overrides = Mapping[str, Value | Mapping[str, Value]]


@dataclass(frozen=True)
class FillValues:
    """Imputation values that can be computed once and reused on later records.

    ``overrides`` take precedence over all other values. Each maps a column to either a constant or
    per-state values, for example ``{"temperature_f": 55.0, "city": {"CA": "Fresno"}}``.
    """

    constants: Mapping[str, Value | None]
    by_state: Lookup
    overrides: Overrides = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := set(self.overrides) - set(CLEAN_COLUMNS):
            raise ValueError(
                f"Cannot override unknown columns: {', '.join(sorted(unknown))}"
            )

    @classmethod
    def standard(cls, accidents: DataFrame, overrides: Overrides | None = None) -> Self:
        """Combine the default constants with per-state modes computed from ``accidents``."""
        require_columns(accidents, ACCIDENT_SCHEMA)
        return cls(
            DEFAULT_FILL_VALUES,
            _build_state_mode_lookup(accidents, STATE_MODE_FILL_COLUMNS),
            overrides or {},
        )

    @classmethod
    def fitted(cls, accidents: DataFrame, overrides: Overrides | None = None) -> Self:
        """Like ``standard``, but also compute the global means and modes from ``accidents``."""
        defaults = cls.standard(accidents, overrides)
        means_df = accidents.agg(
            *(
                F.round(avg(nan_to_null(accidents, name)), 2).alias(name)
                for name in DEFAULT_MEANS
            )
        )
        modes_df = compute_group_modes(accidents, list(DEFAULT_MODES))
        fitted_values = means_df.first().asDict() | modes_df.first().asDict()
        return replace(defaults, constants=DEFAULT_FILL_VALUES | fitted_values)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load fill values written by ``save``."""
        by_state = Lookup.measure(spark.read.parquet(f"{path}/by_state"), ["state"])
        return cls(
            by_state=by_state,
            **json.loads(files.read_text(spark, f"{path}/values.json")),
        )

    def save(self, path: str) -> None:
        """Save the fill values to a new directory."""
        lookup_df = self.by_state.rows
        write_table(lookup_df, f"{path}/by_state")
        payload = json.dumps(
            {"constants": self.constants, "overrides": self.overrides}, indent=2
        )
        files.write_text(lookup_df.sparkSession, f"{path}/values.json", payload)


def clean(df: DataFrame, fill_values: FillValues | None = None) -> DataFrame:
    """Drop the mostly null end-point columns and impute missing values where possible.

    All rows and any columns outside the schema are preserved. ``fill_values`` defaults to the
    standard values computed from ``df``, and is required for a streaming DataFrame.
    """
    require_columns(df, ACCIDENT_SCHEMA)
    fill_values = fill_values or FillValues.standard(df)
    overrides = {
        name: _build_override_expr(value)
        for name, value in fill_values.overrides.items()
    }
    overridden_df = fill(df.drop(*END_POINT_COLUMNS), overrides)
    return fill_from_lookup(
        _apply_row_level_fills(overridden_df, fill_values.constants),
        fill_values.by_state,
    )


def clean_but_places(accidents: DataFrame) -> DataFrame:
    """Apply the default fills, skipping ``STATE_MODE_FILL_COLUMNS`` to avoid an extra scan."""
    return _apply_row_level_fills(
        require_columns(accidents, ACCIDENT_SCHEMA), DEFAULT_FILL_VALUES
    )


def tally_as_cleaned(
    accidents: DataFrame, column: str, also_by: Sequence[str] = ()
) -> AggregatedCounts:
    """Count raw accidents by state and ``column``, imputing its nulls as cleaning would.

    ``column`` must be a string column in ``STATE_MODE_FILL_COLUMNS``.
    """
    counts_df = materialize(count_by(accidents, ["state", column, *also_by]))
    return fill_counts_with_mode(AggregatedCounts(counts_df), column, ["state"])


def fill_location_by_city(accidents: DataFrame) -> DataFrame:
    """Impute zip code, airport and time zone with the city mode, falling back to the state mode."""
    columns = ["zipcode", "airport_code", "timezone"]
    counts = AggregatedCounts(
        materialize(value_counts(accidents, columns, ["state", "city"]))
    )
    city_filled_df = fill_from_lookup(
        accidents, build_mode_lookup(counts, columns, ["state", "city"])
    )
    return fill_from_lookup(
        city_filled_df, build_mode_lookup(counts, columns, ["state"])
    )


def fill_weather_by_state_month(accidents: DataFrame) -> DataFrame:
    """Impute temperature and pressure with the state's monthly mean, or else the global mean.

    Also adds a ``month`` column derived from ``start_time``.
    """
    keys = ["state", "month"]
    columns = list(DEFAULT_MEANS)
    df = accidents.withColumns(
        {
            "month": month("start_time"),
            **{name: nan_to_null(accidents, name) for name in columns},
        }
    )
    totals_df = materialize(
        df.groupBy(keys).agg(
            *(F.sum(name).alias(f"{name}_sum") for name in columns),
            *(count(name).alias(f"{name}_count") for name in columns),
        )
    )
    mean_exprs = [
        try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
        for name in columns
    ]
    filled_df = fill_from_lookup(
        df, Lookup.measure(totals_df.groupBy(keys).agg(*mean_exprs), keys)
    )
    return fill(filled_df, totals_df.agg(*mean_exprs).first().asDict())


def _build_state_mode_lookup(accidents: DataFrame, columns: Sequence[str]) -> Lookup:
    return build_mode_lookup(accidents.where(isnotnull("state")), columns, ["state"])


def _apply_row_level_fills(
    df: DataFrame, constants: Mapping[str, Value | None]
) -> DataFrame:
    """Apply the fills that need no aggregation, which excludes ``STATE_MODE_FILL_COLUMNS``."""
    is_daytime = hour("start_time").between(*DAYLIGHT_HOURS)
    start_time_fills = {
        "nautical_twilight": when(is_daytime, "Day").otherwise("Night"),
        "weather_timestamp": col("start_time"),
    }
    return fill(df, {**constants, **start_time_fills})


def _build_override_expr(value: Value | Mapping[str, Value]) -> Column:
    if not isinstance(value, Mapping):
        return lit(value)
    state_map = create_map(*map(lit, chain.from_iterable(value.items())))
    return try_element_at(state_map, "state") if value else lit(None)
