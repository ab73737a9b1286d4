"""Tests for the command-line interface."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from reelhouse.cli import main
from reelhouse.jobs import JOBS
from reelhouse.sources.lake import open_raw
from tests.helpers import DAY_1, write_delivery, rows


def test_end_to_end_from_csv_to_query_results(spark, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    lake_dir = str(tmp_path / "lake")
    output_dir = str(tmp_path / "saved")
    input_dir.mkdir()
    (input_dir / "dataset.csv").write_text(
        "id,title,revenue,original_language\n1,One,5,en\n2,Two,7,en\n2,Copy,9,fr\n"
    )

    assert main(["ingest", "--input", str(input_dir), "--lake", lake_dir]) == 0
    assert "1 rule results failed" in capsys.readouterr().out
    for command in ("refine", "load", "compact"):
        assert main([command, "--lake", lake_dir]) == 0

    assert (
        main(["job", "revenue_by_language", "--data", lake_dir, "--save", output_dir])
        == 0
    )
    assert rows(spark.read.parquet(output_dir)) == [(1, "en", 12)]
    assert (
        main(["sql", "SELECT upper(max(title)) FROM dim_movies", "--data", lake_dir])
        == 0
    )
    assert "TWO" in capsys.readouterr().out


def test_stream_command_processes_available_input_and_exits(spark, tmp_path):
    input_dir = write_delivery(tmp_path / "inbox", DAY_1, 1, "id\n7\n")
    lake_dir = str(tmp_path / "lake")
    assert (
        main(
            [
                "stream",
                "raw",
                "--input",
                input_dir,
                "--output",
                lake_dir,
                "--progress",
                str(tmp_path / "progress"),
            ]
        )
        == 0
    )
    assert rows(open_raw(spark, lake_dir), "file_id", "id") == [(1, "7")]


def test_missing_input_prints_one_line_error(spark, tmp_path, capsys):
    assert (
        main(["run", "--input", str(tmp_path), "--lake", str(tmp_path / "lake")]) == 1
    )
    assert f"reelhouse: No CSV file in {tmp_path}\n" in capsys.readouterr().err


def test_jobs_command_lists_all_jobs_with_full_sentence_descriptions(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert list(listed_jobs) == list(JOBS)
    assert all(description.endswith(".") for description in listed_jobs.values())


def test_docs_list_all_jobs():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(JOBS)


@pytest.mark.parametrize(
    "arguments",
    [
        "job nothing --data lake",
        "job top_profit --data lake --output elsewhere",
        "stream revenue --input a --output b --progress c",
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())
