"""Tests comparing approximate statistics with exact values."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from reelhouse.reports import estimates
from reelhouse.sources.lake import open_raw
from tests.helpers import DAY_1, DAY_2, at, write_extracts, rows


def test_approx_quartiles_are_within_rank_error(spark, tmp_path):
    ranks = random.Random(1).sample(range(40_000), 40_000)
    movies = [
        {"snapshot_date": DAY_1, "id": rank, "runtime": 90, "popularity": math.nan}
        for rank in ranks
    ]
    folder = write_extracts(
        tmp_path, silver_movies=[*movies, {"snapshot_date": DAY_2, "id": -1}]
    )
    stats = {
        row[:2]: row[2:]
        for row in rows(estimates.approx_numeric_quartiles(spark, folder))
    }
    assert stats[DAY_1, "id"] == (
        40_000,
        *(pytest.approx(rank, abs=41) for rank in (10_000, 20_000, 30_000)),
    )
    assert stats[DAY_1, "runtime"] == (40_000, 90, 90, 90)
    assert stats[DAY_1, "popularity"] == (0, None, None, None)
    assert stats[DAY_2, "id"] == (1, -1, -1, -1)


def test_cumulative_distinct_counts_update_incrementally(spark, tmp_path):
    ids_by_day = {
        DAY_1: [*range(30_000), *range(100)],
        DAY_2: [*range(20_000, 45_000), "NA", ""],
    }
    for day, ids in ids_by_day.items():
        movies = [
            {
                "run_ts": at(day),
                "id": str(movie_id),
                "title": "7" if movie_id == 5 else "7.0",
            }
            for movie_id in ids
        ]
        raw_df = open_raw(spark, write_extracts(tmp_path / str(day), raw_movies=movies))
        counts_df = estimates.track_distinct_values(raw_df, str(tmp_path / "lake"))
    stats = {row[:2]: row[2:] for row in rows(counts_df)}
    assert stats[DAY_1, "id"] == (
        30_100,
        pytest.approx(30_000, rel=0.03),
        pytest.approx(30_000, rel=0.03),
    )
    assert stats[DAY_2, "id"] == (
        25_000,
        pytest.approx(25_000, rel=0.03),
        pytest.approx(45_000, rel=0.03),
    )
    assert stats[DAY_2, "title"] == (25_002, 1, 2)
    assert stats[DAY_2, "status"] == (0, 0, 0)


def test_approx_frequent_values_finds_all_heavy_hitters(spark, tmp_path):
    value_counts = {
        "flood": 20_000,
        " ": 301,
        "just enough": 300,
        "too rare": 239,
        "None": 5_000,
    }
    ids = [*Counter(value_counts).elements(), *map(str, range(39_160))]
    random.Random(2).shuffle(ids)
    folder = write_extracts(
        tmp_path, raw_movies=[{"run_ts": at(DAY_1), "id": movie_id} for movie_id in ids]
    )
    assert rows(estimates.approx_frequent_values(spark, folder)) == [
        ("id", value, pytest.approx(value_counts[value], abs=30), 60_000)
        for value in (" ", "flood", "just enough")
    ]
