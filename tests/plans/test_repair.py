"""Tests for warehouse repair, using synthetic defects."""

from __future__ import annotations

from reelhouse.plans.repair import repair
from reelhouse.sources.warehouse import branch_warehouse
from tests.helpers import get_broadcast_row_counts, write_extracts, rows


def test_repair_deduplicates_dimensions_remaps_keys_and_quarantines_orphans(
    spark, tmp_path
):
    warehouse = branch_warehouse(
        spark,
        write_extracts(
            tmp_path,
            fact_movies=[
                {"movie_id": movie_id, "dim_language_id": key}
                for movie_id, key in ((1, 2), (2, 9), (3, None))
            ],
            dim_language=[(1, "en"), (2, "en")],
            dim_genre=[(5, "Drama"), (3, "Drama"), (4, "drama")],
            bridge_movie_genre=[
                (1, 3),
                (1, 3),
                (1, 5),
                (2, 5),
                (2, 4),
                (7, 5),
                (3, 8),
                (3, 8),
            ],
        ),
    )
    bridge = "bridge_movie_genre"
    assert rows(repair(warehouse)) == [
        (bridge, 1, 3, "repeated", 2, 1),
        (bridge, 1, 5, "merged", 1, 0),
        (bridge, 2, 3, "moved_here", 0, 1),
        (bridge, 2, 5, "merged", 1, 0),
        (bridge, 3, 8, "orphan", 2, 0),
        (bridge, 7, 5, "orphan", 1, 0),
        ("dim_genre", None, 5, "merged", 1, 0),
        ("dim_language", None, 2, "merged", 1, 0),
    ]
    assert rows(repair(warehouse)) == []
    assert rows(
        warehouse.state().table("fact_movies"), "movie_id", "dim_language_id"
    ) == [(1, 1), (2, None), (3, None)]
    assert rows(
        spark.read.parquet(f"{warehouse.folder}/quarantine"),
        "table_name",
        "movie_id",
        "member_id",
    ) == [
        (bridge, 3, 8),
        (bridge, 3, 8),
        (bridge, 7, 5),
        ("fact_movies", 2, 9),
    ]


def test_tables_with_many_rows_in_small_files_are_not_broadcast(spark, tmp_path):
    num_rows = 120_000
    warehouse = branch_warehouse(
        spark,
        write_extracts(
            tmp_path,
            fact_movies=[
                {"movie_id": movie_id, "dim_language_id": 1}
                for movie_id in range(num_rows)
            ],
            dim_language=[(1, "en"), (2, "fr")],
            dim_production_company=[
                (key, f"Studio {key % num_rows}") for key in range(num_rows + 1)
            ],
            bridge_movie_production_company=[
                *((key, key) for key in range(num_rows)),
                (1, num_rows),
                (num_rows, 1),
            ],
        ),
    )
    bridge = "bridge_movie_production_company"
    changes = []
    assert (
        max(
            get_broadcast_row_counts(
                spark, lambda: changes.extend(rows(repair(warehouse)))
            )
        )
        == 2
    )
    assert changes == [
        (bridge, 1, 0, "moved_here", 0, 1),
        (bridge, 1, num_rows, "merged", 1, 0),
        (bridge, num_rows, 1, "orphan", 1, 0),
        ("dim_production_company", None, num_rows, "merged", 1, 0),
    ]
