"""Resumable pipeline from raw CSV files to reports and severity model evaluation metrics."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from milepost.model.experiments import evaluate_holdout
from milepost.plans.exports import CleanedFiles, clean_files
from milepost.plans.publishing import SUITE_COLUMNS, write_report_suite
from milepost.sources import files
from milepost.sources.attempts import Attempts
from milepost.sources.tables import write_table
from milepost.sources.workspace import staged

log = logging.getLogger(__name__)


def run_all(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Clean the files under ``source``, write the report suite, and train and evaluate the model.

    Each stage writes to a numbered attempt directory under ``output/cleaning``, ``output/reports``
    or ``output/model``. The reports and model stages read the cleaning stage's export. Rerunning
    with the same paths skips completed stages and runs the rest from scratch. Returns a
    single-row DataFrame of counts and evaluation metrics.
    """
    files.pin_job_setting(spark, output, "source", source)

    def run_stage(stage_name: str, write_output: Callable[[str], object]) -> str:
        attempts = Attempts(spark, f"{output}/{stage_name}")
        if completed_dir := attempts.latest():
            log.info("Keeping the finished %s stage in %s", stage_name, completed_dir)
            return completed_dir
        with attempts.new() as attempt_dir:
            log.info("Running the %s stage into %s", stage_name, attempt_dir)
            write_output(attempt_dir)
        return attempt_dir

    cleaned = CleanedFiles(
        spark, run_stage("cleaning", lambda path: clean_files(spark, source, path))
    )
    reports_dir = run_stage(
        "reports", lambda path: _write_reports(cleaned.records(), path)
    )
    scores_dir = run_stage("model", lambda path: _write_scores(cleaned.records(), path))
    return _build_summary(
        cleaned.loaded().counts_by_file(),
        spark.read.parquet(f"{reports_dir}/inventory"),
        spark.read.parquet(scores_dir),
    )


def _write_reports(export: DataFrame, output_dir: str) -> None:
    # The suite scans its input several times, so parse the CSV text once beforehand.
    with staged(export.select(*SUITE_COLUMNS)) as cleaned_df:
        write_table(
            write_report_suite(cleaned_df, f"{output_dir}/csv"),
            f"{output_dir}/inventory",
        )


def _write_scores(export: DataFrame, output_dir: str) -> None:
    write_table(evaluate_holdout(export), output_dir)


def _build_summary(
    file_counts_df: DataFrame, inventory_df: DataFrame, scores_df: DataFrame
) -> DataFrame:
    def sum_column(column_name: str) -> DataFrame:
        return file_counts_df.agg(coalesce(F.sum(column_name), lit(0)))

    state_report_df = inventory_df.where(col("report") == "count_by_state")
    metrics = {
        "rejected_rows": sum_column("rejected_rows"),
        "cleaned_rows": sum_column("accepted_rows"),
        "reports_written": inventory_df.agg(count("*").cast("int")),
        "reported_rows": state_report_df.select("accident_total"),
    }
    return scores_df.select(
        *(metric_df.scalar().alias(name) for name, metric_df in metrics.items()),
        "train_rows",
        "test_rows",
        "weighted_f1",
        "majority_f1",
    )
