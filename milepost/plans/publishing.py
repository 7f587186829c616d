"""CSV publishing for individual reports, the report suite and the chart tables.

The suite and chart jobs each scan the records twice, once for grouped counts and once for
per-severity measures, and derive the many small reports from those aggregates. Cities and time
zones that are still missing are imputed on the aggregated counts, which avoids a third scan.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, count_if, lit

from milepost.cleaning import clean_but_places, tally_as_cleaned
from milepost.operators.counts import (
    COUNT_COLUMN,
    AggregatedCounts,
    count_by_grouping_sets,
)
from milepost.operators.impute import fill_counts_with_mode
from milepost.operators.summaries import rounded_means, summarize_columns
from milepost.plans.ingest import ARCHIVE_FILES, load_files
from milepost.reports import places, severity, times, weather
from milepost.schema import END_POINT_COLUMNS, ROAD_FLAGS, WEATHER_MEASURES
from milepost.session import map_concurrently
from milepost.sources import files
from milepost.sources.csv_tables import (
    restore_write_order,
    read_csv,
    write_csv,
    write_csv_file,
)
from milepost.sources.tables import write_table
from milepost.sources.workspace import unique_path, materialize, scratch_folder

# Maps each of the 14 report names to the transformations that build it from raw records.
REPORTS: dict[str, list[Callable]] = {
    "count_by_state": [places.count_by_state],
    "count_by_state_severity": [places.count_by_state_severity],
    "count_by_city": [partial(tally_as_cleaned, column="city"), places.count_by_city],
    "count_by_city_severity": [
        partial(tally_as_cleaned, column="city", also_by=["severity"]),
        places.count_by_city_severity,
    ],
    "share_by_state": [places.share_by_state],
    "share_by_severity": [severity.share_by_severity],
    "count_by_hour": [times.with_time_fields, times.count_by_hour],
    "count_by_hour_severity": [times.with_time_fields, times.count_by_hour_severity],
    "count_by_month": [times.with_time_fields, times.count_by_month],
    "count_by_weekday": [times.with_time_fields, times.count_by_weekday],
    "median_wind_speed": [
        clean_but_places,
        partial(weather.wind_speed_quantiles, percents=[50]),
    ],
    "quartiles_wind_speed": [clean_but_places, weather.wind_speed_quantiles],
    "mean_wind_chill": [
        clean_but_places,
        partial(weather.weather_means, measures=["wind_chill_f"]),
    ],
    "mean_duration": [times.with_time_fields, times.mean_duration],
}

# The only columns that the report suite reads.
SUITE_COLUMNS = (
    "state",
    "city",
    "severity",
    "start_time",
    "end_time",
    "wind_speed_mph",
    "wind_chill_f",
)

HEADERLESS_CHARTS = ("count_by_hour", "count_by_month", "road_factor_counts")


def publish(report_df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a report with a header to a new CSV directory, and read it back in write order.

    ``path`` defaults to a unique path in the shared directory.
    """
    spark = report_df.sparkSession
    path = path or unique_path(spark, "report")
    write_csv(report_df, path)
    return restore_write_order(read_csv(spark, path, report_df.schema))


def publish_report(
    accidents: DataFrame, name: str, path: str | None = None
) -> DataFrame:
    """Build and publish one of the ``REPORTS`` from raw accidents, cleaning only what it reads."""
    return publish(
        reduce(lambda df, step: step(df), _get_report_steps(name), accidents), path
    )


def publish_from_export(
    spark: SparkSession,
    export_path: str,
    name: str,
    output: str,
    quarantine: str | None = None,
) -> DataFrame:
    """Run ``publish_report`` on the valid lines of a headerless export.

    Malformed lines go to the new Parquet directory ``quarantine`` (default ``<output>-rejected``).
    """
    _get_report_steps(name)
    quarantine = quarantine or f"{output.rstrip('/')}-rejected"
    for path in (output, quarantine):
        files.require_absent(spark, path)
    with scratch_folder(spark) as temp_dir:
        loaded = load_files(spark, export_path, f"{temp_dir}/loaded", ARCHIVE_FILES)
        write_table(loaded.rejected(), quarantine)
        null_end_point = dict.fromkeys(END_POINT_COLUMNS, lit(None).cast("double"))
        return publish_report(
            loaded.records().withColumns(null_end_point), name, output
        )


def write_report_suite(cleaned: DataFrame, output: str) -> DataFrame:
    """Run the analysis job, writing the 14 reports as CSV under the new directory ``output``.

    Returns each ``report`` with the ``row_count`` and ``accident_total`` read from its directory.
    """
    spark = cleaned.sparkSession
    files.require_absent(spark, output)
    reports = _build_report_suite(cleaned)

    def write_report(name: str) -> DataFrame:
        write_csv(reports[name], f"{output}/{name}")
        return read_csv(spark, f"{output}/{name}", reports[name].schema)

    return _build_inventory(
        dict(zip(reports, map_concurrently(spark, write_report, reports))), "report"
    )


def write_chart_tables(cleaned: DataFrame, output: str) -> DataFrame:
    """Write the 13 chart tables to a new directory, each as a single file ``<name>.csv``.

    Returns each ``chart_table`` with ``has_header``, and the ``row_count`` and ``accident_total``
    read from its file.
    """
    spark = cleaned.sparkSession
    files.require_absent(spark, output)
    charts = _build_chart_tables(cleaned)

    def write_chart(name: str) -> DataFrame:
        chart_df = charts[name]
        path = f"{output}/{name}.csv"
        header = name not in HEADERLESS_CHARTS
        write_csv_file(
            chart_df, path, order=asc_nulls_last(chart_df.columns[0]), header=header
        )
        return read_csv(spark, path, chart_df.schema, header=header)

    inventory_df = _build_inventory(
        dict(zip(charts, map_concurrently(spark, write_chart, charts))), "chart_table"
    )
    has_header = (~col("chart_table").isin(*HEADERLESS_CHARTS)).alias("has_header")
    return inventory_df.select("chart_table", has_header, "row_count", "accident_total")


def _get_report_steps(name: str) -> list[Callable]:
    if name not in REPORTS:
        raise ValueError(
            f"There is no report {name!r}; choose one of {', '.join(REPORTS)}"
        )
    return REPORTS[name]


def _build_report_suite(cleaned: DataFrame) -> dict[str, DataFrame]:
    enriched_df = times.with_time_fields(cleaned)
    by_location, by_time = count_by_grouping_sets(
        enriched_df,
        ["state", "city", "severity"],
        ["month", "day_of_week", "day_name", "hour", "severity"],
    )
    by_city = fill_counts_with_mode(by_location, "city", ["state"])
    mean_exprs = rounded_means(enriched_df, "wind_chill_f", "duration_hr")
    measures_df = materialize(
        weather.wind_speed_quantiles(enriched_df, beside=mean_exprs)
    )
    return {
        "count_by_state": places.count_by_state(by_location),
        "count_by_state_severity": places.count_by_state_severity(by_location),
        "count_by_city": places.count_by_city(by_city),
        "count_by_city_severity": places.count_by_city_severity(by_city),
        "share_by_state": places.share_by_state(by_location),
        "share_by_severity": severity.share_by_severity(by_location),
        "count_by_hour": times.count_by_hour(by_time),
        "count_by_hour_severity": times.count_by_hour_severity(by_time),
        "count_by_month": times.count_by_month(by_time),
        "count_by_weekday": times.count_by_weekday(by_time),
        "median_wind_speed": measures_df.select("severity", "p50"),
        "quartiles_wind_speed": measures_df.select("severity", "p25", "p50", "p75"),
        "mean_wind_chill": measures_df.select("severity", "mean_wind_chill_f"),
        "mean_duration": measures_df.select("severity", "mean_duration_hr"),
    }


def _build_chart_tables(cleaned: DataFrame) -> dict[str, DataFrame]:
    by_location, by_time, by_category = count_by_grouping_sets(
        times.with_time_fields(cleaned),
        ["state", "city", "timezone"],
        ["month", "hour", "sunrise_sunset"],
        ["severity", "tmc", "weather_condition"],
    )
    flag_counts = (count_if(flag).alias(flag) for flag in ROAD_FLAGS)
    measures_df = materialize(
        cleaned.groupBy("severity").agg(
            *rounded_means(cleaned, *WEATHER_MEASURES), *flag_counts
        )
    )
    means_df = measures_df.drop(*ROAD_FLAGS)

    def sum_flag_counts(flag: str) -> Column:
        return coalesce(F.sum(flag), lit(0))

    def impute_location(column: str) -> AggregatedCounts:
        return fill_counts_with_mode(by_location, column, ["state"])

    factors_df = summarize_columns(
        measures_df, ROAD_FLAGS, label="factor", accident_count=sum_flag_counts
    )
    return {
        "road_factor_counts": factors_df,
        "count_by_timezone": places.count_by_timezone(impute_location("timezone")),
        "top_cities": places.top_cities(impute_location("city")),
        "top_states": places.top_states(by_location),
        "top_state_shares": places.top_state_shares(by_location),
        "count_by_hour": times.count_by_hour(by_time),
        "count_by_month": times.count_by_month(by_time),
        "count_by_day_night": times.count_by_day_night(by_time),
        "count_by_tmc": severity.count_by_tmc(by_category),
        "count_by_severity": severity.count_by_severity(by_category),
        "top_weather_conditions": weather.top_weather_conditions(by_category),
        "weather_by_severity": means_df,
        "mean_wind_chill": means_df.select("severity", "mean_wind_chill_f"),
    }


def _build_inventory(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Return each table's row count and, if it has an accident count column, that column's sum."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        total = (
            coalesce(F.sum(COUNT_COLUMN), lit(0))
            if COUNT_COLUMN in df.columns
            else lit(None)
        )
        return df.agg(
            lit(name).alias(label),
            count("*").alias("row_count"),
            total.cast("long").alias("accident_total"),
        )

    return reduce(
        DataFrame.union, (summarize_table(name, df) for name, df in tables.items())
    )
