"""Tests for detecting duplicate movies stored under different IDs."""

from __future__ import annotations

import random
from itertools import combinations

from reelhouse.mining.duplicates import duplicate_movie_clusters
from tests import brute_force
from tests.helpers import DAY_1, DAY_2, DAY_3, write_extracts, rows


def is_same_film(left: dict, right: dict) -> bool:
    left_title, right_title = (
        "".join((movie["title"] or "").lower().split()) for movie in (left, right)
    )
    same_release_date = (
        left["release_date"] is not None
        and left["release_date"] == right["release_date"]
    )
    same_imdb_id = left["imdb_id"] is not None and left["imdb_id"] == right["imdb_id"]
    return same_imdb_id or (same_release_date and left_title == right_title != "")


def test_clusters_match_brute_force(spark, tmp_path):
    rng = random.Random(9)
    titles = [
        None,
        "",
        " \u3000",
        "Heat",
        "HEAT",
        "H\u00a0eat ",
        "Heat!",
        "Héat",
        *"abcdefgh",
    ]
    latest_movies = [
        {
            "id": movie_id,
            "snapshot_date": DAY_2,
            "title": rng.choice(titles),
            "release_date": rng.choice([None, DAY_1, DAY_2, DAY_3]),
            "imdb_id": rng.choice(
                [None, rng.choice(["", "tt1", "TT1", *map(str, range(25))])]
            ),
        }
        for movie_id in range(-5, 90)
    ]
    stale_movies = [
        {**movie, "snapshot_date": DAY_1, "imdb_id": "all"} for movie in latest_movies
    ]
    input_dir = write_extracts(
        tmp_path,
        silver_movies=[*latest_movies, *stale_movies, {**latest_movies[0], "id": None}],
    )

    pairs = [
        (left["id"], right["id"])
        for left, right in combinations(latest_movies, 2)
        if is_same_film(left, right)
    ]
    clusters = brute_force.connected_components(
        [movie["id"] for movie in latest_movies], pairs
    )
    assert max(map(len, clusters.values())) > 3
    assert rows(duplicate_movie_clusters(spark, input_dir)) == [
        (movie_id, min(cluster), len(cluster)) for movie_id, cluster in clusters.items()
    ]
