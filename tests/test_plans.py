"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest
from pyspark.sql.functions import udf

from milepost.cleaning import clean, clean_but_places
from milepost.model.experiments import predict_holdout
from milepost.plans import exports
from milepost.plans.ingest import RAW_FILES, validate_lines, get_rejected_lines
from milepost.plans.publishing import write_chart_tables, write_report_suite
from milepost.queries import model, places, severity
from milepost.sources.lines import read_lines
from milepost.sources.tables import read_accidents
from tests.records import HEADER, make_accidents_table, raw_line, write_files
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    """Disable automatic broadcast joins, which the small test tables would otherwise trigger."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def get_scanned_columns(spark, query, data_dir) -> set[str]:
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        schemas = re.findall(
            r"ReadSchema: struct<(.*)>", get_physical_plan(query(spark, data_dir))
        )
    return set(re.findall(r"(\w+):", ",".join(schemas)))


def with_read_counter(df):
    """Return an instrumented copy of ``df`` and an accumulator that counts row evaluations."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)
    count_row = udf(lambda: read_counter.add(1) is None, "boolean").asNondeterministic()
    return df.where(count_row()), read_counter


def test_clean_uses_no_shuffle_or_python_udf(spark, small_dir):
    plan = get_physical_plan(clean(read_accidents(spark, small_dir)))
    assert re.findall(r"\w*Exchange|FileScan|Python", plan) == [
        "FileScan",
        "BroadcastExchange",
    ]


def test_ingest_uses_single_scan_without_shuffle(spark, tmp_path):
    lines_df = read_lines(spark.read, write_files(tmp_path, {"a.csv": [HEADER]}))
    plan = get_physical_plan(validate_lines(lines_df, RAW_FILES))
    assert re.findall(r"Exchange|FileScan|from_csv", plan) == ["from_csv", "FileScan"]


def test_get_rejected_lines_parses_each_line_once(spark, small_dir):
    lines_df = spark.read.parquet(f"{small_dir}/accident_lines.parquet")
    assert (
        get_physical_plan(get_rejected_lines(lines_df, RAW_FILES)).count("from_csv")
        == 1
    )


@pytest.mark.parametrize("job", [write_report_suite, write_chart_tables])
def test_publishing_jobs_scan_records_twice(spark, small_dir, tmp_path, job):
    accidents_df, read_counter = with_read_counter(read_accidents(spark, small_dir))
    job(clean_but_places(accidents_df), f"{tmp_path}/out")
    assert read_counter.value == 2 * read_accidents(spark, small_dir).count()


def test_clean_files_cleans_each_record_once(spark, tmp_path, monkeypatch):
    counters = []

    def clean_with_counter(df):
        cleaned_df, read_counter = with_read_counter(clean(df))
        counters.append(read_counter)
        return cleaned_df

    monkeypatch.setattr(exports, "clean", clean_with_counter)
    source = write_files(tmp_path / "in", {"a.csv": [HEADER, raw_line(), raw_line()]})
    exports.clean_files(spark, source, f"{tmp_path}/out")
    assert [read_counter.value for read_counter in counters] == [2]


def test_predict_holdout_cleans_each_record_once(spark):
    cleaned_df, read_counter = with_read_counter(
        clean(make_accidents_table(spark, *[{}] * 40))
    )
    assert predict_holdout(cleaned_df).collect()
    assert read_counter.value == 40


def test_report_prunes_unused_columns(spark, small_dir):
    assert get_scanned_columns(spark, severity.count_by_tmc, small_dir) == {"tmc"}


def test_model_features_prunes_description_column(spark, small_dir):
    columns = get_scanned_columns(spark, model.model_features, small_dir)
    assert "street" in columns and "description" not in columns


def test_filter_is_pushed_down_to_scan(spark, small_dir):
    assert "EqualTo(severity,4)" in get_physical_plan(
        places.severe_count_by_state(spark, small_dir)
    )


def test_top_k_limit_is_applied_before_shuffle(spark, small_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        places.top_states(spark, small_dir)
    )
    per_severity_plan = get_physical_plan(
        places.top_cities_by_severity(spark, small_dir)
    )
    assert re.search(r"WindowGroupLimit .*Partial", per_severity_plan)
