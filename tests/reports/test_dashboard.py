"""Tests for dashboard thresholds, read consistency and scan efficiency."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from reelhouse.plans.load import load
from reelhouse.reports import dashboard
from reelhouse.sources.lake import open_silver
from reelhouse.sources.warehouse import Warehouse
from tests.helpers import (
    DAY_1,
    DAY_2,
    write_extracts,
    get_physical_plan,
    rows,
    count_table_scans,
)


def test_unrated_movies_do_not_count_towards_minimum_sample_size(spark, tmp_path):
    ratings = [*[(1, 7.0)] * 50, *[(2, 9.0)] * 49, (2, 0.0)]
    folder = write_extracts(
        tmp_path,
        dim_language=[(1, "en"), (2, "fr")],
        fact_movies=[
            {
                "movie_id": movie_id,
                "dim_language_id": language_id,
                "vote_average": rating,
            }
            for movie_id, (language_id, rating) in enumerate(ratings)
        ],
    )
    assert rows(dashboard.rating_by_language(spark, folder)) == [(1, "en", 50, 7.0)]


def test_rating_band_uses_rounded_rating(spark, tmp_path):
    bands = {5.99: "red", 5.995: "yellow", 7.494: "yellow", 7.495: "green", None: None}
    movies = [
        {"movie_id": movie_id, "vote_average": rating}
        for movie_id, rating in enumerate(bands)
    ]
    actual_df = dashboard.rating_bands(
        spark, write_extracts(tmp_path, fact_movies=movies)
    )
    assert rows(actual_df, "movie_id", "band") == list(enumerate(bands.values()))


def test_refresh_and_views_are_isolated_from_concurrent_load(spark, tmp_path):
    movies = [
        {"id": day.day, "snapshot_date": day, "revenue": Decimal(5)}
        for day in (DAY_1, DAY_2)
    ]
    silver = open_silver(spark, write_extracts(tmp_path, silver_movies=movies))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    load(warehouse, silver.read([DAY_1]), ["fact_movies"])
    panels_df = dashboard.dashboard_refresh(spark, warehouse.folder)
    load(warehouse, silver.read([DAY_2]), ["fact_movies"])
    assert rows(panels_df, "panel", "figure") == [
        ("avg_rating", None),
        ("languages", 0),
        ("movies", 1),
        ("revenue", 5),
    ]
    assert rows(spark.sql("SELECT movie_id FROM fact_movies")) == [(1,)]


def test_revenue_by_language_prunes_columns_and_pushes_down_filter(
    spark, sample_tables, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_physical_plan(dashboard.revenue_by_language(spark, sample_tables))
    assert "ReadSchema: struct<revenue:decimal(20,2),dim_language_id:bigint>" in plan
    assert "GreaterThan(revenue,0.00)" in plan
    assert "TakeOrderedAndProject" in plan


def test_filters_on_double_columns_are_pushed_down(spark, sample_tables):
    assert "GreaterThan(vote_average,0.0)" in get_physical_plan(
        dashboard.rating_by_language(spark, sample_tables)
    )
    assert "IsNotNull(popularity)" in get_physical_plan(
        dashboard.top_popularity(spark, sample_tables)
    )


def test_refresh_scans_fact_table_three_times(spark, sample_tables):
    assert (
        count_table_scans(
            spark,
            "fact_movies",
            lambda: dashboard.dashboard_refresh(spark, sample_tables).collect(),
        )
        == 3
    )


def test_top_popularity_ranks_unrounded_values_and_breaks_ties_by_lowest_id(
    spark, tmp_path
):
    movies = [
        {"movie_id": movie_id, "popularity": 1.0} for movie_id in range(12, 2, -1)
    ] + [
        {"movie_id": 1, "popularity": 2.21},
        {
            "movie_id": 2,
            "popularity": 2.25,
            "vote_average": 7.125,
            "revenue": Decimal(-1_250_000),
            "release_date": dt.date(1999, 12, 31),
        },
        *(
            {"movie_id": -index, "popularity": invalid_value}
            for index, invalid_value in enumerate([None, float("nan"), float("inf")])
        ),
    ]
    assert rows(
        dashboard.top_popularity(spark, write_extracts(tmp_path, fact_movies=movies))
    ) == [
        (1, 2, None, 2.3, 7.13, None, 1999, Decimal("-1.3")),
        (2, 1, None, 2.2, None, None, None, None),
        *(
            (movie_id, movie_id, None, 1.0, None, None, None, None)
            for movie_id in range(3, 11)
        ),
    ]


def test_unfiltered_rankings_sort_nulls_first(spark, tmp_path):
    facts = [
        (1, 5, 4),
        (1, 5, -1),
        (2, None, 3),
        (3, 9, None),
        (9, None, 100),
        (None, 5, 100),
        *[(4, 0, 0)] * 5,
    ]
    folder = write_extracts(
        tmp_path,
        dim_language=[(1, "en"), (2, "de"), (3, "fr"), (4, "ja"), (5, "unused")],
        fact_movies=[
            dict(
                zip(
                    ("movie_id", "dim_language_id", "profit", "revenue"),
                    (movie_id, *fact),
                )
            )
            for movie_id, fact in enumerate(facts)
        ],
    )
    assert [row[1] for row in rows(dashboard.top_profit_unfiltered(spark, folder))] == [
        2,
        4,
        3,
        0,
        1,
        5,
        6,
        7,
        8,
        9,
    ]
    assert rows(dashboard.revenue_by_language_all(spark, folder)) == [
        (1, "fr", None),
        (2, "de", 3),
        (3, "en", 3),
        (4, "ja", 0),
    ]


def test_refresh_aggregates_language_code_across_surrogate_keys(spark, tmp_path):
    movies = [
        {
            "movie_id": movie_id,
            "dim_language_id": movie_id % 3,
            "revenue": 1,
            "vote_average": 7 + movie_id % 3 / 100,
        }
        for movie_id in range(75)
    ]
    folder = write_extracts(
        tmp_path, dim_language=[(0, "en"), (1, "en"), (5, "fr")], fact_movies=movies
    )
    assert rows(
        dashboard.dashboard_refresh(spark, folder), "panel", "label", "figure"
    ) == [
        ("avg_rating", None, Decimal("7.01")),
        ("languages", None, 3),
        ("movies", None, 75),
        ("rating_by_language", "en", Decimal("7.01")),
        ("revenue", None, 75),
        ("revenue_by_language", "en", 50),
    ]
