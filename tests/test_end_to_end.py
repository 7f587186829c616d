"""Tests for running and resuming the end-to-end pipeline from raw files."""

import pytest

from milepost.cleaning import clean
from milepost.model.experiments import evaluate_holdout
from milepost.plans import end_to_end
from milepost.plans.end_to_end import run_all
from tests.records import (
    HEADER,
    make_accidents_table,
    make_learnable_accidents,
    raw_line,
    write_files,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    lines = [raw_line(**record) for record in make_learnable_accidents(900)]
    files = {
        "a.csv": [HEADER, *lines, "cut short", ""],
        "b.csv": [HEADER, *lines[:20], HEADER],
    }
    return write_files(tmp_path_factory.mktemp("raw"), files)


@pytest.fixture(scope="module")
def unbroken(spark, source, tmp_path_factory):
    return run_all(spark, source, str(tmp_path_factory.mktemp("run"))).first()


def test_counts_reconcile_and_model_beats_majority_baseline(unbroken):
    assert unbroken[:4] == (2, 920, 14, 920)
    assert unbroken.train_rows + unbroken.test_rows == 920
    assert unbroken.weighted_f1 > unbroken.majority_f1 + 0.15


def test_model_metrics_match_for_file_and_dataframe_input(spark, unbroken):
    records = make_learnable_accidents(900)
    metrics = evaluate_holdout(
        clean(make_accidents_table(spark, *records, *records[:20]))
    ).first()
    assert unbroken[4:] == pytest.approx(
        [metrics[name] for name in unbroken.__fields__[4:]]
    )


def test_resume_skips_completed_stages_and_reruns_partial_stage(
    spark, source, unbroken, tmp_path, monkeypatch
):
    def write_one_report_and_interrupt(cleaned, output):
        cleaned.limit(1).write.csv(f"{output}/count_by_state")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(end_to_end, "write_report_suite", write_one_report_and_interrupt)
        run_all(spark, source, str(tmp_path))

    assert run_all(spark, source, str(tmp_path)).first() == unbroken
    markers = tmp_path.glob("*/*/_FINISHED")
    completed_stages = sorted(
        str(marker.parent.relative_to(tmp_path)) for marker in markers
    )
    assert completed_stages == ["cleaning/000001", "model/000001", "reports/000002"]
    with pytest.raises(ValueError, match="Cannot resume"):
        run_all(spark, f"{source}/a.csv", str(tmp_path))


def test_input_without_valid_lines_returns_zero_row_counts(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.csv": [HEADER, "cut short"]})
    assert run_all(spark, source, f"{tmp_path}/out").first() == (
        1,
        0,
        14,
        0,
        0,
        0,
        None,
        None,
    )
