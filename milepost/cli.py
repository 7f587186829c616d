"""Clean, summarise and model road-accident records."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.cleaning import FillValues, Overrides, clean
from milepost.model.experiments import evaluate_holdout, evaluate_single_state
from milepost.model.predictor import SeverityPredictor
from milepost.model.registry import ModelRegistry
from milepost.operators.revisions import superseded_files
from milepost.operators.sql_chain import run_sql_chain
from milepost.plans.cleaned_store import CleanedStore
from milepost.plans.end_to_end import run_all
from milepost.plans.exports import clean_files, write_accidents_csv
from milepost.plans.inference import describe_inferred, infer_field_types, load_inferred
from milepost.plans.ingest import ARCHIVE_FILES, RAW_FILES, load_files
from milepost.plans.publishing import (
    REPORTS,
    publish_from_export,
    publish_report,
    write_chart_tables,
    write_report_suite,
)
from milepost.plans.upkeep import AccidentStore
from milepost.queries.catalog import all_queries
from milepost.reports.secondary import secondary_accidents
from milepost.session import build_session
from milepost.sources.tables import write_table
from milepost.streaming import records, reports
from milepost.streaming.common import read_feed_stream

MAX_DISPLAY_ROWS = 50

_LAYOUTS = {"raw": RAW_FILES, "archive": ARCHIVE_FILES}

# Maps each streaming report to the functions that start its query and read its output.
_FEED_REPORTS = {
    "hourly-counts": (reports.start_hourly_counts, reports.hourly_counts),
    "null-profile": (reports.start_null_profile, reports.daily_null_profile),
    "state-severity-counts": (
        reports.start_state_severity_counts,
        reports.state_severity_counts,
    ),
}

_PATH_HELP = {
    "source": "folder of CSV files",
    "raw": "Parquet table of raw accidents",
    "cleaned": "Parquet table of cleaned accidents",
    "feed": "Parquet folder of deliveries",
    "model": "folder of a saved model, or a folder of models to take the current one from",
    "models": "folder of saved models, one of which is in use",
    "store": "folder of a stored table",
    "output": "folder to write to",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its result, if any."""
    args = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)
    try:
        result_df = args.pop("command")(build_session(), **args)
    except FileExistsError as exc:
        raise SystemExit(f"milepost: {exc}") from None
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="milepost", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        summary = handler.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_HELP[option]
            )
        return subparser

    add_command("run", _run, "source", "output")
    add_command("clean-files", _clean_files, "source", "output")
    infer_parser = add_command("infer", _infer, "source")
    load_parser = add_command("load", _load, "source", "output")
    load_parser.add_argument("--layout", choices=_LAYOUTS, default="raw")
    add_command("load-inferred", _load_inferred, "source", "output")

    clean_parser = add_command("clean", _clean, "raw", "output")
    clean_parser.add_argument(
        "--fitted", action="store_true", help="compute means and modes anew"
    )
    clean_parser.add_argument(
        "--overrides", type=json.loads, help="fill values, as a JSON object"
    )
    add_command("export", _export, "raw", "output")
    for name, handler in (("merge", _merge), ("refresh", _refresh)):
        store_parser = add_command(name, handler, "feed", "store")
        store_parser.add_argument(
            "--raw", help="start a new store from this table of raw accidents"
        )
    snapshot_parser = add_command("snapshot", _snapshot, "store", "output")
    snapshot_parser.add_argument(
        "--cleaned", action="store_true", help="the store is one of 'refresh'"
    )
    add_command("superseded", _superseded, "store")

    report_parser = add_command("report", _report, "output")
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    input_group = report_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--export", help="folder of headerless cleaned CSV files")
    input_group.add_argument("--raw", help=_PATH_HELP["raw"])
    secondary_parser = add_command("secondary", _secondary, "raw", "output")
    secondary_parser.add_argument("--radius", type=float, default=1.0, help="in miles")
    add_command("reports", _reports, "cleaned", "output")
    add_command("charts", _charts, "cleaned", "output")
    add_command("evaluate", _evaluate, "cleaned").add_argument(
        "--state", help="use this state only"
    )
    add_command("train", _train, "raw", "output")
    add_command("retrain", _retrain, "raw", "models")
    add_command("score", _score, "model", "raw", "output")

    watch_report_parser = add_command("watch-report", _watch_report, "feed", "output")
    watch_report_parser.add_argument("report", choices=_FEED_REPORTS)
    for watch_parser in (
        watch_report_parser,
        add_command("watch-files", _watch_files, "source", "output"),
        add_command("watch-clean", _watch_clean, "feed", "raw", "output"),
        add_command("watch-score", _watch_score, "feed", "model", "output"),
    ):
        watch_parser.add_argument(
            "--every", help="such as '5 minutes'; by default, stop once caught up"
        )

    queries = all_queries()
    query_parser = add_command("query", _query)
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    query_parser.add_argument("--data", required=True, help="folder of Parquet tables")
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument(
        "statements", nargs="+", type=_parse_key_value, metavar="NAME=SQL"
    )
    sql_parser.add_argument(
        "--table",
        dest="tables",
        action="append",
        required=True,
        type=_parse_key_value,
        metavar="NAME=PATH",
    )
    for subparser in (infer_parser, query_parser, sql_parser):
        subparser.add_argument(
            "--output", help="store the whole result in this Parquet folder"
        )
    return parser


def _parse_key_value(argument: str) -> tuple[str, str]:
    key, value = argument.split("=", 1)
    return key, value


def _run(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Clean raw CSV files, write the reports and evaluate the model. Resumes interrupted runs."""
    return run_all(spark, source, output)


def _infer(spark: SparkSession, source: str, output: str | None) -> DataFrame:
    """Infer the column types of CSV files from a full scan."""
    fields_df = infer_field_types(spark, source)
    return (write_table(fields_df, output) if output else fields_df).orderBy("field_no")


def _load_inferred(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load CSV files with any header using an inferred schema, and profile each column."""
    return describe_inferred(*load_inferred(spark, source, output))


def _clean_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Clean raw CSV files, export them as headerless CSV and show the remaining null counts."""
    return clean_files(spark, source, output).nulls_left()


def _load(spark: SparkSession, source: str, output: str, layout: str) -> DataFrame:
    """Load CSV files into a typed table, quarantining malformed lines."""
    return load_files(spark, source, output, _LAYOUTS[layout]).counts_by_file()


def _clean(
    spark: SparkSession,
    raw: str,
    output: str,
    fitted: bool,
    overrides: Overrides | None,
) -> None:
    """Impute missing values in a raw table."""
    accidents = spark.read.parquet(raw)
    build_fill_values = FillValues.fitted if fitted else FillValues.standard
    write_table(clean(accidents, build_fill_values(accidents, overrides)), output)


def _export(spark: SparkSession, raw: str, output: str) -> None:
    """Export a raw table as CSV with the original source headers."""
    write_accidents_csv(spark.read.parquet(raw), output)


def _merge(spark: SparkSession, feed: str, store: str, raw: str | None) -> None:
    """Upsert new and corrected records into the stored table."""
    accident_store = AccidentStore(spark, store)
    if raw:
        accident_store.create(spark.read.parquet(raw))
    accident_store.merge(spark.read.parquet(feed))


def _refresh(spark: SparkSession, feed: str, store: str, raw: str | None) -> DataFrame:
    """Refresh the stored cleaned table and count the changed records."""
    cleaned_store = CleanedStore(spark, store)
    if raw:
        cleaned_store.create(spark.read.parquet(raw))
    return (
        cleaned_store.refresh(spark.read.parquet(feed)).groupBy("change_kind").count()
    )


def _snapshot(spark: SparkSession, store: str, output: str, cleaned: bool) -> None:
    """Write the current snapshot of a stored table as plain Parquet."""
    write_table(
        (CleanedStore if cleaned else AccidentStore)(spark, store).read(), output
    )


def _superseded(spark: SparkSession, store: str) -> None:
    """List a stored table's unreferenced paths that can be deleted, one per line."""
    for path in superseded_files(spark, store):
        print(path)


def _report(
    spark: SparkSession, name: str, export: str | None, raw: str | None, output: str
) -> DataFrame:
    """Write one of the 14 reports as a CSV folder."""
    if export:
        return publish_from_export(spark, export, name, output)
    return publish_report(spark.read.parquet(raw), name, output)


def _secondary(spark: SparkSession, raw: str, output: str, radius: float) -> DataFrame:
    """Link each accident to a nearby earlier one that was still affecting traffic."""
    return write_table(secondary_accidents(spark.read.parquet(raw), radius), output)


def _reports(spark: SparkSession, cleaned: str, output: str) -> DataFrame:
    """Write the 14 reports as CSV folders."""
    return write_report_suite(spark.read.parquet(cleaned), output)


def _charts(spark: SparkSession, cleaned: str, output: str) -> DataFrame:
    """Write the 13 chart datasets as CSV files."""
    return write_chart_tables(spark.read.parquet(cleaned), output)


def _evaluate(spark: SparkSession, cleaned: str, state: str | None) -> DataFrame:
    """Train the severity model and evaluate it on a holdout set."""
    accidents = spark.read.parquet(cleaned)
    return (
        evaluate_holdout(accidents)
        if state is None
        else evaluate_single_state(accidents, state)
    )


def _train(spark: SparkSession, raw: str, output: str) -> None:
    """Train the severity model and save it."""
    SeverityPredictor.train(spark.read.parquet(raw)).save(spark, output)


def _retrain(spark: SparkSession, raw: str, models: str) -> DataFrame:
    """Train a new model and promote it if it outperforms the current one on a holdout set."""
    return ModelRegistry(spark, models).retrain(spark.read.parquet(raw))


def _score(spark: SparkSession, model: str, raw: str, output: str) -> DataFrame:
    """Predict the severity of raw accidents with a saved model."""
    predictor = SeverityPredictor.load(
        spark, ModelRegistry(spark, model).current() or model
    )
    return write_table(predictor.score(spark.read.parquet(raw)), output)


def _watch_files(
    spark: SparkSession, source: str, output: str, every: str | None
) -> None:
    """Load raw CSV files as they arrive."""
    records.start_file_loading(spark, source, output, every).awaitTermination()


def _watch_clean(
    spark: SparkSession, feed: str, raw: str, output: str, every: str | None
) -> None:
    """Clean the streaming feed using fill values computed from a raw table."""
    fill_values = FillValues.standard(spark.read.parquet(raw))
    records.start_cleaning(
        read_feed_stream(spark, feed), fill_values, output, every
    ).awaitTermination()


def _watch_score(
    spark: SparkSession, feed: str, model: str, output: str, every: str | None
) -> None:
    """Predict the severity of accidents in the streaming feed."""
    model = ModelRegistry(spark, model).current() or model
    records.start_scoring(
        read_feed_stream(spark, feed), model, output, every
    ).awaitTermination()


def _watch_report(
    spark: SparkSession, report: str, feed: str, output: str, every: str | None
) -> DataFrame:
    """Incrementally update a stored report from the streaming feed."""
    start_query, read_report = _FEED_REPORTS[report]
    start_query(read_feed_stream(spark, feed), output, every).awaitTermination()
    return read_report(spark, output)


def _query(spark: SparkSession, name: str, data: str, output: str | None) -> DataFrame:
    """Run a predefined query over a data folder."""
    result_df = all_queries()[name](spark, data)
    return write_table(result_df, output) if output else result_df


def _sql(
    spark: SparkSession,
    statements: Sequence[tuple[str, str]],
    tables: Sequence[tuple[str, str]],
    output: str | None,
) -> DataFrame:
    """Run a chain of SQL statements over Parquet tables and return the last result."""
    input_dfs = {name: spark.read.parquet(path) for name, path in tables}
    result_name, _ = statements[-1]
    result_df = run_sql_chain(spark, input_dfs, dict(statements))[result_name]
    return write_table(result_df, output) if output else result_df
