"""Tests for the CLI commands, run in sequence as a user would."""

import shlex

import pytest

from milepost.cli import main
from milepost.streaming import records, reports
from tests.records import HEADER, archive_line, raw_line, write_files


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        main(shlex.split(command))
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_file_commands(spark, run, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw", {"a.csv": [HEADER, raw_line(), raw_line(), "cut short"]}
    )
    archive_dir = write_files(tmp_path / "old", {"b.csv": [archive_line()]})
    assert "|a.csv|2|1|" in run(f"load --source {raw_dir} --output {tmp_path}/loaded")
    assert "|b.csv|1|0|" in run(
        f"load --layout archive --source {archive_dir} --output {tmp_path}/past"
    )
    assert "|Severity|int|" in run(
        f"infer --source {raw_dir} --output {tmp_path}/types"
    )
    assert spark.read.parquet(f"{tmp_path}/types").count() == 49
    assert "|Severity|int|2|0|" in run(
        f"load-inferred --source {raw_dir} --output {tmp_path}/any"
    )
    assert "|city|0|2|" in run(
        f"clean-files --source {raw_dir} --output {tmp_path}/cleaned"
    )
    assert "|1|2|14|2|" in run(f"run --source {raw_dir} --output {tmp_path}/run")
    run(f"watch-files --source {raw_dir} --output {tmp_path}/watched")
    assert (
        records.read_loaded_files(spark, f"{tmp_path}/watched").records().count() == 2
    )


def test_report_command_writes_to_output_dir_without_overwriting(spark, run, tmp_path):
    lines = [
        archive_line(),
        archive_line(city=None),
        archive_line(state="VT"),
        "cut short",
    ]
    options = f"--export {write_files(tmp_path / 'old', {'a.csv': lines})} --output {tmp_path}/out"
    run(f"report count_by_city {options}")
    (report_file,) = tmp_path.glob("out/*.csv")
    assert (
        report_file.read_text() == "state,city,accident_count\nNJ,Alder,2\nVT,Alder,1\n"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out-rejected").first().raw_text == "cut short"
    )
    with pytest.raises(SystemExit, match="Refusing to overwrite"):
        run(f"report count_by_city {options}")
    with pytest.raises(SystemExit, match="2"):
        run(f"report count_by_colour {options}")


def test_table_commands(spark, run, small_dir, tmp_path):
    raw_arg = f"--raw {small_dir}/accidents.parquet"
    cleaned_arg = f"--cleaned {tmp_path}/cleaned"
    run(
        f"""clean {raw_arg} --output {tmp_path}/cleaned --fitted --overrides '{{"tmc": -1}}'"""
    )
    assert spark.read.parquet(f"{tmp_path}/cleaned").where("tmc = -1").count() > 0
    assert "|1200|" in run(f"reports {cleaned_arg} --output {tmp_path}/reports")
    assert "|top_states|true|10|" in run(
        f"charts {cleaned_arg} --output {tmp_path}/charts"
    )
    assert "|TX|" in run(f"evaluate {cleaned_arg} --state TX")
    assert "|CA|" in run(f"report count_by_state {raw_arg} --output {tmp_path}/states")
    assert "|open_nearby|" in run(
        f"secondary {raw_arg} --radius 5 --output {tmp_path}/secondary"
    )
    run(f"export {raw_arg} --output {tmp_path}/export")
    assert any(tmp_path.glob("export/*.csv"))
    assert "|1|CA|" in run(
        f"query top_states --data {small_dir} --output {tmp_path}/top"
    )
    statements = (
        "'few=SELECT * FROM top WHERE rank_no < 4' 'n=SELECT count(*) FROM few'"
    )
    assert "|3|" in run(f"sql --table top={tmp_path}/top {statements}")


def test_feed_commands(spark, run, small_dir, tmp_path):
    raw_arg = f"--raw {small_dir}/accidents.parquet"
    feed_arg = f"--feed {small_dir}/accident_feed.parquet"
    run(f"merge {feed_arg} {raw_arg} --store {tmp_path}/store")
    run(f"snapshot --store {tmp_path}/store --output {tmp_path}/current")
    assert spark.read.parquet(f"{tmp_path}/current").count() > 1200
    assert "|added|" in run(f"refresh {feed_arg} {raw_arg} --store {tmp_path}/tidy")
    run(f"snapshot --cleaned --store {tmp_path}/tidy --output {tmp_path}/tidied")
    assert "end_lat" not in spark.read.parquet(f"{tmp_path}/tidied").columns
    assert f"{tmp_path}/tidy/000001/summary" in run(
        f"superseded --store {tmp_path}/tidy"
    )
    run(f"train {raw_arg} --output {tmp_path}/model")
    assert "|retrained|" in run(f"retrain {raw_arg} --models {tmp_path}/models")
    assert "|true|" in run(
        f"score {raw_arg} --model {tmp_path}/models --output {tmp_path}/scores"
    )
    run(f"watch-score {feed_arg} --model {tmp_path}/model --output {tmp_path}/scored")
    run(f"watch-clean {feed_arg} {raw_arg} --output {tmp_path}/cleaned")
    run(f"watch-report hourly-counts {feed_arg} --output {tmp_path}/hourly")
    delivery_count = records.read_cleaned_deliveries(
        spark, f"{tmp_path}/cleaned"
    ).count()
    assert (
        records.read_scored_deliveries(spark, f"{tmp_path}/scored").count()
        == delivery_count
        > 0
    )
    assert reports.hourly_counts(spark, f"{tmp_path}/hourly").count() > 0


def test_exits_with_message_when_output_exists(run, small_dir, tmp_path):
    with pytest.raises(SystemExit, match="Refusing to overwrite"):
        run(f"export --raw {small_dir}/accidents.parquet --output {tmp_path}")
