"""Tests for loading daily silver snapshots into the warehouse."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from reelhouse.model import WAREHOUSE_TABLES
from reelhouse.plans.load import load, reload_days
from reelhouse.plans.load_jobs import backfill, warehouse_create
from reelhouse.sources.lake import open_silver
from reelhouse.sources.warehouse import Warehouse, branch_warehouse, open_warehouse
from tests.helpers import DAY_1, DAY_2, DAY_3, at, write_extracts, rows

FIELDS = (
    "snapshot_date",
    "id",
    "title",
    "release_date",
    "original_language",
    "genres",
    "budget",
)
MOVIES = [
    dict(zip(FIELDS, values))
    for values in (
        (DAY_1, 1, "One", dt.date(2001, 1, 1), "fr", "Drama, Comedy", None),
        (DAY_1, 2, "Two", dt.date(2002, 2, 2), "en", "Drama", None),
        (DAY_2, 1, "One again", None, "de", "Action, Action", None),
        (DAY_2, 3, None, dt.date(2003, 3, 3), "en", None, Decimal(100)),
        (DAY_2, None, "No id", None, "xx", "Lost", None),
    )
]


def collect_tables(state) -> dict[str, list[tuple]]:
    return {name: rows(state.table(name, lineage=True)) for name in WAREHOUSE_TABLES}


@pytest.fixture(scope="module")
def silver(spark, tmp_path_factory):
    return open_silver(
        spark, write_extracts(tmp_path_factory.mktemp("silver"), silver_movies=MOVIES)
    )


@pytest.fixture(scope="module")
def day_by_day(spark, silver, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    for day in (DAY_1, DAY_2):
        load(warehouse, silver.read([day]))
    return warehouse


def test_incremental_load_populates_dimensions_bridges_and_facts(day_by_day):
    read_table = day_by_day.state().table
    assert rows(read_table("dim_language")) == [(1, "fr"), (2, "en"), (3, "de")]
    assert rows(read_table("dim_genre")) == [(1, "Comedy"), (2, "Drama"), (3, "Action")]
    assert rows(read_table("bridge_movie_genre")) == [(1, 1), (1, 2), (1, 3), (2, 2)]
    assert rows(read_table("bridge_movie_language")) == [(1, 1), (1, 3), (2, 2), (3, 2)]
    assert rows(
        read_table("dim_movies"),
        "movie_id",
        "title",
        "release_date",
        "budget",
        "profit",
    ) == [
        (1, "One again", None, 0, 0),
        (2, "Two", dt.date(2002, 2, 2), 0, 0),
        (3, "Unknown Title", dt.date(2003, 3, 3), 100, 0),
    ]
    assert rows(
        read_table("fact_movies"),
        "movie_id",
        "title",
        "profit",
        "dim_language_id",
        "updated_at",
    ) == [
        (1, "One again", None, 3, at(DAY_2)),
        (2, "Two", None, 2, at(DAY_1)),
        (3, None, None, 2, at(DAY_2)),
    ]


def test_load_is_idempotent(day_by_day, silver):
    before = collect_tables(day_by_day.state())
    assert collect_tables(load(day_by_day, silver.latest())) == before


def test_full_load_matches_incremental_loads(
    spark, day_by_day, silver, tmp_path, like_a_cluster
):
    assert collect_tables(
        load(Warehouse(spark, str(tmp_path)), silver.read())
    ) == collect_tables(day_by_day.state())


def test_out_of_order_trickle_loads_match_ordered_loads_without_rewrite(
    spark, day_by_day, silver, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    states = [
        load(warehouse, silver.read([day]), ["fact_movies"], trickle=True)
        for day in (DAY_1, DAY_2, DAY_1)
    ]
    assert states[-1].folders["fact_movies"] == states[0].folders["fact_movies"]
    assert rows(states[-1].table("fact_movies")) == rows(
        day_by_day.state().table("fact_movies")
    )


def test_new_dimension_member_does_not_reuse_orphaned_foreign_key(spark, tmp_path):
    folder = write_extracts(
        tmp_path,
        silver_movies=MOVIES[:1],
        dim_genre=[(1, "Drama"), (2, "Drama")],
        bridge_movie_genre=[(9, 7), (9, 7)],
    )
    state = load(
        branch_warehouse(spark, folder),
        open_silver(spark, folder).read(),
        ["bridge_movie_genre"],
    )
    assert rows(state.table("dim_genre")) == [(1, "Drama"), (2, "Drama"), (8, "Comedy")]
    assert rows(state.table("bridge_movie_genre")) == [
        (1, 1),
        (1, 2),
        (1, 8),
        (9, 7),
        (9, 7),
    ]


def test_restarted_backfill_loads_each_day_exactly_once(
    spark, day_by_day, silver, tmp_path
):
    first_day_silver = open_silver(
        spark, write_extracts(tmp_path, silver_movies=MOVIES[:2])
    )

    def run_backfill(layer) -> list[tuple]:
        report_df = backfill(Warehouse(spark, str(tmp_path / "warehouse")), layer)
        return rows(
            report_df.filter("table_name = 'fact_movies'"),
            "snapshot_date",
            "rows_added",
            "row_count",
        )

    assert [run_backfill(layer) for layer in (first_day_silver, silver, silver)] == [
        [(DAY_1, 2, 2)],
        [(DAY_2, 1, 3)],
        [],
    ]
    assert collect_tables(
        Warehouse(spark, str(tmp_path / "warehouse")).state()
    ) == collect_tables(day_by_day.state())


def test_backfill_loads_late_snapshot_without_overwriting_newer_records(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    movies = [
        dict(zip(FIELDS, values))
        for values in (
            (DAY_1, 1, "a"),
            (DAY_3, 1, "c"),
            (DAY_2, 1, "b"),
            (DAY_2, 2, "late"),
        )
    ]
    for batch in (movies[:2], movies):
        backfill(
            warehouse,
            open_silver(
                spark, write_extracts(tmp_path / str(len(batch)), silver_movies=batch)
            ),
        )
    assert rows(warehouse.state().table("fact_movies"), "movie_id", "title") == [
        (1, "c"),
        (2, "late"),
    ]


def test_merged_and_created_tables_persist_after_extract_is_overwritten(
    spark, tmp_path
):
    source_tables = {
        "dim_genre": [(1, "Drama"), (2, "Comedy")],
        "bridge_movie_genre": [(9, 1), (9, 1)],
        "dim_status": [(4, "Released")],
    }
    folder = write_extracts(
        tmp_path / "data", silver_movies=MOVIES[:1], **source_tables
    )
    load(
        branch_warehouse(spark, folder, str(tmp_path / "merged")),
        open_silver(spark, folder).read(),
        ["bridge_movie_genre"],
    )
    warehouse_create(spark, folder, str(tmp_path / "created"))

    write_extracts(tmp_path / "data", **dict.fromkeys(source_tables, []))
    merged, created = (
        open_warehouse(spark, str(tmp_path / name)) for name in ("merged", "created")
    )
    assert rows(merged.table("dim_genre")) == source_tables["dim_genre"]
    assert rows(merged.table("bridge_movie_genre")) == [(1, 1), (1, 2), (9, 1), (9, 1)]
    assert {name: rows(created.table(name)) for name in source_tables} == source_tables


def test_reload_restores_preexisting_row_for_movie_removed_from_snapshot(
    spark, tmp_path
):
    initial_folder = write_extracts(
        tmp_path / "first", silver_movies=MOVIES[:2], fact_movies=[(1, "Adopted")]
    )
    warehouse = branch_warehouse(spark, initial_folder)
    load(warehouse, open_silver(spark, initial_folder).read())
    state = reload_days(
        warehouse,
        open_silver(
            spark, write_extracts(tmp_path / "second", silver_movies=MOVIES[1:2])
        ),
        [],
        [DAY_1],
    )
    assert rows(state.table("fact_movies"), "movie_id", "title") == [
        (1, "Adopted"),
        (2, "Two"),
    ]
    assert rows(state.table("dim_language")) == [(2, "en")]
