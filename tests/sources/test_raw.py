"""Tests for the raw layer."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from reelhouse.sources.raw import RawLayer
from tests.helpers import DAY_1, DAY_2, at, rows

SCHEMA = "run_ts timestamp_ntz, row_id bigint, title string, notes string"


def test_round_trip_preserves_text(spark, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_ts = dt.datetime(2024, 3, 10, 2, 30, 0, 120)
    titles = [
        " a ",
        '"',
        '""',
        "a\\",
        '\\"',
        "a\r\nb\r",
        "\n",
        "None",
        "#c",
        "\0",
        "\ufeffx",
        "🎬",
        "x" * 50_000,
    ]
    layer = RawLayer(spark, str(tmp_path))
    layer.add_rows(
        spark.createDataFrame(
            [(dst_gap_ts, *row, "n") for row in enumerate([*titles, ""])], SCHEMA
        )
    )
    expected = [
        (*row, dst_gap_ts, {"notes": "n"}) for row in enumerate([*titles, None])
    ]
    assert rows(layer.read(), "row_id", "title", "run_ts", "extra_fields") == expected


def test_add_rows_is_idempotent_and_preserves_other_runs(spark, tmp_path):
    layer = RawLayer(spark, str(tmp_path))
    layer.add_rows(
        spark.createDataFrame(
            [(at(DAY_1, 1), 1, "a", None), (at(DAY_2), 2, "b", None)], SCHEMA
        )
    )
    old_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")}
    old_fingerprints = layer.snapshots().fingerprints

    for _ in range(2):
        layer.add_rows(spark.createDataFrame([(at(DAY_1, 2), 3, "c", None)], SCHEMA))

    assert old_mtimes == {path: path.stat().st_mtime_ns for path in old_mtimes}
    assert rows(layer.read([DAY_1]), "title") == [("a",), ("c",)]
    assert [
        fingerprint == old_fingerprints[day]
        for day, fingerprint in layer.snapshots().fingerprints.items()
    ] == [False, True]


def test_corrupt_snapshot_raises_instead_of_dropping_rows(spark, tmp_path):
    RawLayer(spark, str(tmp_path)).add_rows(
        spark.createDataFrame([(at(DAY_1), 0, "z", None)], SCHEMA).drop("notes")
    )
    (snapshot_dir,) = tmp_path.rglob("holds=rows")
    # Simulate corruption: the second record is missing its row ID.
    (snapshot_dir / "part-9.csv").write_text("title,_row_id\na,1\nb\n")
    with pytest.raises(Exception, match="20240301T000000.000000 is damaged"):
        RawLayer(spark, str(tmp_path)).read().collect()


def test_read_raises_when_partitions_or_files_are_missing(spark, tmp_path):
    layer = RawLayer(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No raw day"):
        layer.read()
    (tmp_path / f"ingest_date={DAY_1}").mkdir()
    with pytest.raises(FileNotFoundError, match="No CSV file"):
        layer.read()
