"""Test the storage location and cleanup of intermediate results."""

from unittest.mock import Mock

import pytest

from milepost.sources import files
from milepost.sources.workspace import (
    SCAN_TASKS_SETTING,
    materialize,
    get_shared_folder,
    staged,
    staged_evenly,
)


def mock_session_without_checkpoint_dir(
    master: str, configured_dir: str | None
) -> Mock:
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = configured_dir
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = mock_session_without_checkpoint_dir("yarn", "hdfs:///shared")
    get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_checkpoint_dir("yarn", None))


def test_staging_cleanup_deletes_files_and_preserves_materialized_result(spark):
    with staged(spark.range(10)) as staged_df:
        part_files = staged_df.inputFiles()
        total_df = materialize(staged_df.groupBy().sum("id"))
    assert part_files and not any(files.exists(spark, path) for path in part_files)
    assert total_df.first()[0] == 45


@pytest.mark.parametrize("own", [None, "3"])
def test_staged_evenly_preserves_session_scan_tasks_setting(spark, request, own):
    request.addfinalizer(lambda: spark.conf.unset(SCAN_TASKS_SETTING))
    if own:
        spark.conf.set(SCAN_TASKS_SETTING, own)
    with staged_evenly(spark.range(10)) as staged_df:
        assert staged_df.count() == 10
        assert spark.conf.get(SCAN_TASKS_SETTING, None) == own


def test_list_names_returns_file_names_verbatim(spark, tmp_path):
    assert (
        files.list_names(spark, str(tmp_path))
        == files.list_names(spark, f"{tmp_path}/no")
        == []
    )
    names = ["_FINISHED", "a, b%20.csv", "state=CA"]
    for name in names:
        (tmp_path / name).touch()
    assert files.list_names(spark, str(tmp_path)) == names
