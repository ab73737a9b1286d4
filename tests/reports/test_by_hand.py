"""Tests for reports on a small catalogue, with manually calculated expected results.

The data is synthetic and deliberately includes duplicate bridge rows, orphans, duplicate names, zeros and nulls.
"""

from __future__ import annotations

import datetime as dt

import pytest

from reelhouse.jobs import JOBS
from tests.helpers import DAY_1, DAY_2, at, write_extracts, rows

Y2000, Y2001, Y2003 = (dt.date(year, 6, 1) for year in (2000, 2001, 2003))
FACT_FIELDS = (
    "movie_id",
    "title",
    "release_date",
    "revenue",
    "budget",
    "profit",
    "vote_average",
    "dim_language_id",
    "dim_status_id",
)
FACTS = [
    (1, "A", Y2000, 100, 50, 50, 8.0, 1, 1),
    (2, "B", Y2000, 60, 10, 50, 0.0, 2, 1),
    (3, "C", Y2001, 150, 0, 150, 6.0, 1, 9),
    (4, "D", None, -5, None, None, None, None, None),
    (5, None, Y2003, 30, None, None, 4.0, 1, 1),
]
SILVER = [
    {"snapshot_date": DAY_1, "id": 1, "genres": "Drama, Comedy"},
    {
        "snapshot_date": DAY_1,
        "id": 2,
        "genres": "Drama, Drama",
        "production_companies": "Acme",
        "production_countries": " , ",
    },
    {
        "snapshot_date": DAY_2,
        "id": 1,
        "title": "A",
        "release_date": Y2000,
        "revenue": 101,
        "vote_average": 8.0,
        "original_language": "en",
        "genres": "['Comedy']",
        "production_companies": "[]",
        "production_countries": "FR,US",
    },
    {
        "snapshot_date": DAY_2,
        "id": 4,
        "title": "D",
        "revenue": -5,
        "genres": "Drama",
        "production_companies": "Solo",
    },
    {"snapshot_date": DAY_2, "id": 6},
    {"snapshot_date": DAY_2, "id": None, "genres": "[a, [a"},
]
RAW_ROWS = [
    (at(DAY_1, 2), "1", "10"),
    (at(DAY_1, 1), "1.0", "-3"),
    (at(DAY_1, 1), "8", "lots"),
    (at(DAY_1, 1), "x", "2.5"),
    (at(DAY_2), "1", "lots"),
]
GENRES, COMPANIES, COUNTRIES = (
    f"bridge_movie_{name}"
    for name in ("genre", "production_company", "production_country")
)


@pytest.fixture(scope="module")
def catalogue(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("by-hand"),
        fact_movies=[dict(zip(FACT_FIELDS, fact)) for fact in FACTS],
        dim_language=[(1, "en"), (2, "fr"), (3, "de")],
        dim_status=[(1, "Released")],
        dim_genre=[(1, "Drama"), (10, "Comedy"), (3, "Of no stored movie")],
        dim_production_company=[(1, "Acme"), (2, "Acme"), (3, "Solo")],
        dim_production_country=[(1, "US"), (2, "US"), (3, "FR")],
        bridge_movie_genre=[
            (1, 1),
            (1, 1),
            (1, 10),
            (2, 1),
            (2, 10),
            (3, 10),
            (4, 1),
            (5, 77),
            (99, 3),
        ],
        bridge_movie_production_company=[
            (1, 1),
            (1, 1),
            (1, 2),
            (1, 77),
            (2, 1),
            (3, 2),
            (4, 3),
            (99, 1),
        ],
        bridge_movie_production_country=[
            (1, 1),
            (1, 2),
            (1, 3),
            (2, 1),
            (3, 3),
            (3, 3),
            (3, 77),
            (99, 1),
            (99, 3),
        ],
        silver_movies=SILVER,
        raw_movies=[dict(zip(("run_ts", "id", "revenue"), row)) for row in RAW_ROWS],
    )


def test_unexpected_values_are_counted_across_all_runs(spark, catalogue):
    ranked_df = JOBS["commonest_unexpected_values"](spark, catalogue).filter(
        "rule_id IN (3, 11)"
    )
    # Movie 1 appears once in each of three runs, which does not violate any rule.
    assert rows(
        ranked_df, "rule_id", "place", "raw_value", "row_count", "last_run"
    ) == [
        (3, 1, "x", 1, at(DAY_1, 1)),
        (11, 1, "lots", 2, at(DAY_2)),
        (11, 2, "2.5", 1, at(DAY_1, 1)),
    ]


def test_top_profit_per_company_breaks_ties_by_lowest_movie_id(spark, tmp_path):
    profits = {**dict.fromkeys(range(1, 12), -1), 12: 0, 13: None}
    folder = write_extracts(
        tmp_path,
        fact_movies=[
            {"movie_id": movie_id, "profit": profit}
            for movie_id, profit in profits.items()
        ],
        dim_production_company=[(1, "Acme"), (2, "Acme")],
        bridge_movie_production_company=[
            *((movie_id, 1) for movie_id in profits),
            (12, 1),
            (99, 1),
            (11, 2),
            (13, 2),
            (1, 77),
        ],
    )
    assert rows(
        JOBS["top_profit_per_company"](spark, folder), "company_id", "place", "movie_id"
    ) == [
        (1, 1, 12),
        *((1, movie_id + 1, movie_id) for movie_id in range(1, 10)),
        (2, 1, 11),
    ]
