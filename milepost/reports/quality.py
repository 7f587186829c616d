"""Data quality reports on missing values, imputation values and cleaning results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    try_divide,
)

from milepost.cleaning import (
    FILLED_COLUMNS,
    DEFAULT_MEANS,
    DEFAULT_MODES,
    STATE_MODE_FILL_COLUMNS,
    clean,
    clean_but_places,
)
from milepost.functions.missing import is_missing, nan_to_null
from milepost.operators.counts import COUNT_COLUMN, count_by
from milepost.operators.joins import Lookup
from milepost.operators.modes import (
    mode_from_counts,
    count_mode_matches,
    count_text_values,
    tied_modes,
)
from milepost.operators.summaries import summarize_columns
from milepost.schema import CLEAN_COLUMNS, WEATHER_MEASURES
from milepost.sources.workspace import materialize

# House numbers that `street_number_lookup` filters out. Cleaning itself does not exclude them.
EXCLUDED_HOUSE_NUMBERS = (274, 700, 1325, 1938, 2301, 4791, 6102, 6402, 6600, 7000)


def null_profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return null and row counts per column, overall or per group. NaN does not count as null."""
    return summarize_columns(
        df,
        [name for name in df.columns if name not in by],
        by,
        null_count=lambda name: count_if(isnull(name)),
        row_count=lambda _: count("*"),
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Count each column's missing values before and after cleaning, and the number filled."""
    missing_flags = {f"_gap_{name}": is_missing(raw, name) for name in CLEAN_COLUMNS}
    cleaned = clean(raw.withColumns(missing_flags))
    counts = summarize_columns(
        cleaned,
        CLEAN_COLUMNS,
        missing_before=lambda name: count_if(f"_gap_{name}"),
        missing_after=lambda name: count_if(is_missing(cleaned, name)),
    )
    return counts.withColumn(
        "filled_count", col("missing_before") - col("missing_after")
    )


def fill_hit_rates(raw: DataFrame) -> DataFrame:
    """Measure how often imputation would recover an observed value, per imputed column.

    Evaluation is leave-one-out: a value does not contribute to the fill it is compared with. A low
    ``hit_rate`` means reports on that column are unreliable where values were missing. Weather
    measures rarely match exactly, so their ``mean_absolute_error`` is also reported.
    """
    observed_columns = {
        f"_known_{name}": nan_to_null(raw, name) for name in FILLED_COLUMNS
    }
    null_columns = {
        name: lit(None).cast(raw.schema[name].dataType) for name in FILLED_COLUMNS
    }
    imputed = clean_but_places(raw.withColumns(observed_columns | null_columns))

    def mean_absolute_error(name: str) -> Column:
        if name not in WEATHER_MEASURES:
            return lit(None)
        return expr(f"avg(abs({name} - _known_{name}))")

    counts = summarize_columns(
        imputed,
        FILLED_COLUMNS,
        present_count=lambda name: count(f"_known_{name}"),
        hits=lambda name: expr(f"count_if({name} = _known_{name})"),
        mean_absolute_error=mean_absolute_error,
    )
    state_mode_matches = count_mode_matches(raw, STATE_MODE_FILL_COLUMNS, ["state"])
    hit_rate = try_divide(coalesce(COUNT_COLUMN, "hits"), "present_count").alias(
        "hit_rate"
    )
    return counts.join(state_mode_matches, "column_name", "left").select(
        "column_name", "present_count", hit_rate, "mean_absolute_error"
    )


def column_means(raw: DataFrame) -> DataFrame:
    """Return the count and mean of non-missing values for each mean-imputed column."""
    return summarize_columns(
        raw,
        list(DEFAULT_MEANS),
        present_count=lambda name: count(nan_to_null(raw, name)),
        mean_value=lambda name: avg(nan_to_null(raw, name)),
    )


def value_frequencies(raw: DataFrame) -> DataFrame:
    """Return value counts for each mode-imputed column."""
    return count_text_values(raw, list(DEFAULT_MODES))


def state_modes_with_ties(raw: DataFrame) -> DataFrame:
    """Return the per-state modes, including ties, of each column imputed by state."""
    text_columns = [name for name in STATE_MODE_FILL_COLUMNS if name != "number"]
    return tied_modes(raw, STATE_MODE_FILL_COLUMNS, ["state"]).select(
        "column_name",
        "state",
        coalesce(*text_columns).alias("text_value"),
        col("number").alias("number_value"),
        COUNT_COLUMN,
    )


def street_number_lookup(
    raw: DataFrame, excluded: Sequence[float] = EXCLUDED_HOUSE_NUMBERS
) -> DataFrame:
    """Return each state's most frequent house numbers, omitting those in ``excluded``.

    An excluded mode is not replaced by the next most frequent number.
    """
    modes = tied_modes(raw, ["number"], ["state"])
    return modes.where(~col("number").isin(*excluded)).select(
        "state", "number", COUNT_COLUMN
    )


def with_top_city(raw: DataFrame) -> DataFrame:
    """Add the state's ``top_city`` and its count to each accident, dropping states with no city."""
    cities = count_by(raw.dropna(subset=["state", "city"]), ["state", "city"])
    top_cities = cities.groupBy("state").agg(
        mode_from_counts("city").alias("top_city"),
        F.max(COUNT_COLUMN).alias("top_city_count"),
    )
    return Lookup.measure(materialize(top_cities), ["state"]).attach(raw, "inner")
