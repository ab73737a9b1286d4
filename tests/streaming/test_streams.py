"""Tests for streaming queries across micro-batches, restarts, late-arriving rows and replays."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

import pytest
from reelhouse.sources.lake import Lake
from reelhouse.sources.table_set import TableSet
from reelhouse.sources.warehouse import open_warehouse
from reelhouse.streaming.gold import start_gold_load, read_streamed_movies
from reelhouse.streaming.monitor import read_monitor_results, start_validation_monitor
from reelhouse.streaming.revenue import RevenueTotals, start_revenue_by_language
from reelhouse.streaming.silver import start_silver_refine
from tests.helpers import DAY_1, DAY_2, DAY_3, at, write_extracts, rows, write_extract


class StreamPaths:
    """Input, output and checkpoint directories for a streaming query under test."""

    def __init__(self, spark, base_dir):
        self.spark, self.home = spark, base_dir
        self.inbox = base_dir / "inbox"
        self.output = str(base_dir / "output")
        self.inbox.mkdir()

    def land(self, table: str, *records: dict) -> None:
        write_extract(
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet", table, records
        )

    def run(self, start_query, checkpoint: str = "progress") -> None:
        """Process all available input, one file per micro-batch. A new ``checkpoint`` name replays all files."""
        start_query(
            self.spark,
            str(self.inbox),
            self.output,
            str(self.home / checkpoint),
            files_per_batch=1,
        ).awaitTermination()


@pytest.fixture
def stream(spark, tmp_path):
    return StreamPaths(spark, tmp_path)


def make_silver_row(movie_id, snapshot_date, **fields) -> dict:
    return {"id": movie_id, "snapshot_date": snapshot_date, **fields}


def test_late_row_from_earlier_run_replaces_silver_row(spark, stream):
    fields = ("row_id", "run_ts", "id", "title")
    batches = [
        [
            (1, at(DAY_1, 9), "7", "displaced"),
            (2, at(DAY_1, 9), None, "no id"),
            (3, at(DAY_2), "7", "next day"),
        ],
        [
            (4, at(DAY_1, 1), "7.0", "late but earlier"),
            (5, at(DAY_1, 9), "x", "second without id"),
        ],
    ]
    for batch in batches:
        stream.land("raw_movies", *(dict(zip(fields, values)) for values in batch))
        stream.run(start_silver_refine)
    stream.run(start_silver_refine, "replay")
    assert rows(
        Lake(spark, stream.output).silver.read(), "snapshot_date", "id", "title"
    ) == [
        (DAY_1, None, "no id"),
        (DAY_1, 7, "late but earlier"),
        (DAY_2, 7, "next day"),
    ]


def test_monitor_starts_when_session_is_reused_with_different_startup_config(
    spark, stream
):
    assert (
        spark.builder.config("spark.ui.showConsoleProgress", "true").getOrCreate()
        is spark
    )
    stream.land("raw_movies", {"run_ts": at(DAY_1), "id": "1"})
    stream.run(start_validation_monitor)
    assert {
        row.ingest_date for row in read_monitor_results(spark, stream.output).collect()
    } == {DAY_1}


def test_monitor_does_not_double_count_after_crash(spark, stream, monkeypatch):
    stream.land(
        "raw_movies", {"run_ts": at(DAY_1), "id": "1"}, {"run_ts": at(DAY_3), "id": "2"}
    )
    stream.run(start_validation_monitor)
    stream.land("raw_movies", {"run_ts": at(DAY_1, 23), "id": "NA"})
    original_publish = TableSet.publish

    def publish_and_crash(tables, state):
        original_publish(tables, state)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(TableSet, "publish", publish_and_crash)
        stream.run(start_validation_monitor)
    stream.run(start_validation_monitor)
    results_df = read_monitor_results(spark, stream.output).filter("rule_id = 2")
    assert rows(results_df) == [(DAY_1, 2, 2, 1, False), (DAY_3, 2, 1, 0, True)]


def test_late_silver_row_adds_bridge_rows_without_overwriting_newer_data(spark, stream):
    stream.land(
        "silver_movies",
        make_silver_row(1, DAY_2, title="Newer", genres="Drama"),
        make_silver_row(2, DAY_1, title="Old"),
    )
    stream.run(start_gold_load)
    stream.land(
        "silver_movies",
        make_silver_row(1, DAY_1, title="Older", genres="Action, Drama"),
        make_silver_row(2, DAY_3),
    )
    for checkpoint in ("progress", "replay"):
        stream.run(start_gold_load, checkpoint)
        assert rows(
            read_streamed_movies(spark, stream.output),
            "movie_id",
            "loaded_on",
            "title",
            "genres",
        ) == [
            (1, DAY_2, "Newer", 2),
            (2, DAY_3, "Unknown Title", 0),
        ]
        assert rows(open_warehouse(spark, stream.output).table("dim_genre")) == [
            (1, "Drama"),
            (2, "Action"),
        ]


def test_movie_update_retracts_previous_revenue(spark, stream):
    warehouse_dir = write_extracts(
        stream.home / "stored",
        dim_language=[(1, "en"), (2, "de")],
        fact_movies=[
            {
                "movie_id": movie_id,
                "dim_language_id": language_id,
                "revenue": Decimal(10),
            }
            for movie_id, language_id in ((1, 1), (2, 1), (3, 2), (4, 9))
        ],
    )
    start_query = partial(start_revenue_by_language, warehouse_folder=warehouse_dir)
    stream.land(
        "silver_movies",
        make_silver_row(1, DAY_2, original_language="fr", revenue=Decimal(7)),
        make_silver_row(3, DAY_1),
    )
    stream.run(start_query)
    assert rows(RevenueTotals(spark, stream.output).current()) == [
        ("en", 1, 10),
        ("fr", 1, 7),
    ]

    late_row, new_row = (
        make_silver_row(movie_id, DAY_1, original_language="en", revenue=Decimal(5))
        for movie_id in (1, 5)
    )
    stream.land("silver_movies", late_row, new_row)
    for checkpoint in ("progress", "replay"):
        stream.run(start_query, checkpoint)
        assert rows(RevenueTotals(spark, stream.output).current()) == [
            ("en", 2, 15),
            ("fr", 1, 7),
        ]


@pytest.mark.parametrize("every", [None, "1 second"])
def test_single_late_row_in_large_partition_is_visible_to_plain_parquet_reader(
    spark, stream, every
):
    initial_batch = [
        {"run_ts": at(DAY_1, 9), "id": str(i), "title": str(hash((i,)))}
        for i in range(5000)
    ]
    for batch in (
        initial_batch,
        [{"run_ts": at(DAY_1, 1), "id": "7", "title": "late"}],
    ):
        stream.land("raw_movies", *batch)
        query = start_silver_refine(
            spark,
            str(stream.inbox),
            stream.output,
            str(stream.home / "progress"),
            every,
        )
        query.processAllAvailable()
        query.stop()
    silver_df = spark.read.parquet(f"{stream.output}/silver")
    assert (silver_df.count(), rows(silver_df.filter("id = 7"), "title")) == (
        5000,
        [("late",)],
    )
