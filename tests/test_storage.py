"""Tests for shared storage and concurrent job execution."""

from __future__ import annotations

import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from reelhouse.parallel import run_concurrently
from reelhouse.storage import (
    checkpoint,
    releases_staging,
    replace_table,
    shared_folder,
    stage,
    temporary_staging,
)
from tests.helpers import rows


def mock_cluster_session(folder: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.side_effect = {"spark.checkpoint.dir": folder}.get
    return session


def test_shared_folder_uses_configured_checkpoint_dir_on_cluster():
    assert shared_folder(mock_cluster_session("hdfs:///shared/")) == "hdfs:///shared"


def test_shared_folder_does_not_fall_back_to_local_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session(None))


def test_checkpoint_uses_reliable_storage(spark):
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()


def test_temporary_staging_removes_only_files_staged_in_context(spark):
    def stage_file() -> Path:
        return Path(
            stage(spark.range(3), "numbers").inputFiles()[0].removeprefix("file:")
        )

    existing_file = stage_file()
    with temporary_staging(spark):
        temp_files = run_concurrently(spark, [stage_file, stage_file])
        assert all(path.exists() for path in temp_files)
    assert not any(path.exists() for path in temp_files)
    assert existing_file.exists()


def test_replace_table_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "other.txt").write_text("kept")
    replace_table(spark.range(3), str(tmp_path), "numbers")
    assert rows(replace_table(spark.range(1), str(tmp_path), "numbers")) == [(0,)]
    assert (tmp_path / "other.txt").exists()


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed = []

    def slow_job() -> None:
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, slow_job])
    assert completed


def test_job_result_is_readable_after_staging_cleanup(spark):
    staged_files = []

    @releases_staging
    def job(session):
        staged_df = stage(session.range(3), "numbers")
        staged_files.extend(
            Path(path.removeprefix("file:")) for path in staged_df.inputFiles()
        )
        return staged_df

    assert rows(job(spark)) == [(0,), (1,), (2,)]
    assert staged_files and not any(path.exists() for path in staged_files)
