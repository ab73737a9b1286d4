"""Tests for model predictions, evaluated on held-out rows."""

from __future__ import annotations

import math
import random
import statistics
from decimal import Decimal

import pytest

from reelhouse.mining.genre_model import classify_texts, genre_suggestion
from reelhouse.mining.plausibility import implausible_movie_scores
from reelhouse.mining.revenue_model import revenue_estimate
from tests.helpers import DAY_1, DAY_2, write_extracts, rows

NOISE = 0.2
TOPICS = {
    "Western": ["horse", "sheriff", "désert"],
    "Horror": ["ghost", "幽霊", "crypt"],
    "Comedy": ["joke", "prank"],
}


def generate_valid_movies(count: int) -> list[dict]:
    """Generate synthetic movies whose metrics all derive from one latent size factor."""
    rng = random.Random(11)
    movies = []
    for movie_id in range(1, count + 1):
        latent_size = rng.gauss(0, 1)
        budget = math.exp(15 + latent_size + rng.uniform(-0.5, 0.5))
        movies.append(
            {
                "id": movie_id,
                "movie_id": movie_id,
                "snapshot_date": DAY_1,
                "budget": Decimal(round(budget)),
                "revenue": Decimal(
                    round(2 * budget * math.exp(rng.choice([-NOISE, NOISE])))
                ),
                "vote_count": round(math.exp(6 + latent_size + rng.uniform(-0.3, 0.3))),
                "popularity": math.exp(4 + latent_size + rng.uniform(-0.3, 0.3)),
            }
        )
    return movies


def test_revenue_rmse_is_near_noise_floor(spark, tmp_path):
    movies = generate_valid_movies(500)
    edge_case_movies = [
        {**movies[0], "movie_id": -5, "revenue": None},
        {
            **movies[0],
            "movie_id": -6,
            "revenue": Decimal(-1),
            "vote_count": 0,
            "popularity": 0.0,
        },
        *(
            {**movies[0], "movie_id": -10 - i, **invalid_fields}
            for i, invalid_fields in enumerate(
                [
                    {"budget": Decimal(0)},
                    {"vote_count": None},
                    {"vote_count": -1},
                    {"popularity": math.nan},
                ]
            )
        ),
    ]
    output_dir = str(tmp_path / "output")
    estimates = rows(
        revenue_estimate(
            spark,
            write_extracts(tmp_path, fact_movies=movies + edge_case_movies),
            output_dir,
        )
    )
    squared_errors = [
        (actual - predicted) ** 2
        for _, split, actual, predicted in estimates
        if split == "test"
    ]
    rmse = math.sqrt(sum(squared_errors) / len(squared_errors))

    assert [row[:3] for row in estimates if row[0] < 0] == [
        (-6, "unknown", None),
        (-5, "unknown", None),
    ]
    assert all(math.isfinite(row[3]) for row in estimates)
    assert rmse < 1.1 * NOISE
    assert rows(spark.read.parquet(f"{output_dir}/revenue_error")) == [
        (100, pytest.approx(rmse))
    ]


def test_held_out_revenue_does_not_leak_into_training(spark, tmp_path):
    movies = generate_valid_movies(5)
    assert (
        rows(
            revenue_estimate(
                spark, write_extracts(tmp_path / "none", fact_movies=movies[4:])
            )
        )[0][3]
        is None
    )
    estimates = rows(
        revenue_estimate(
            spark, write_extracts(tmp_path / "one", fact_movies=movies[3:])
        )
    )
    assert [row[3] for row in estimates] == [
        pytest.approx(math.log(movies[3]["revenue"]))
    ] * 2


def write_genre_tables(folder, movies):
    return write_extracts(
        folder, silver_movies=movies, dim_genre=enumerate([*TOPICS, "[]", "Unused"])
    )


def test_predicts_genres_from_full_overview_text(spark, tmp_path):
    rng = random.Random(12)
    filler = "a story about people "
    movies = [
        {
            "id": movie_id,
            "snapshot_date": DAY_1,
            "genres": genre,
            "overview": filler + rng.choice(TOPICS[genre]),
        }
        for movie_id, genre in enumerate(rng.choices(list(TOPICS), [3, 1, 1], k=300))
    ]
    unlabelled_overviews = {-1: filler * 2000 + "GHOST!", -2: "", -3: "?!", -4: None}
    edge_case_movies = [
        {
            "id": movie_id,
            "snapshot_date": DAY_2,
            "genres": "[], Other",
            "overview": text,
        }
        for movie_id, text in unlabelled_overviews.items()
    ]
    output_dir = str(tmp_path / "output")
    suggestions = rows(
        genre_suggestion(
            spark, write_genre_tables(tmp_path, movies + edge_case_movies), output_dir
        )
    )

    assert suggestions[:3] == [
        (-3, "unknown", "Western"),
        (-2, "unknown", "Western"),
        (-1, "unknown", "Horror"),
    ]
    assert [genre for _, split, genre in suggestions if split == "test"] == [
        movie["genres"] for movie in movies[::5]
    ]
    assert rows(spark.read.parquet(f"{output_dir}/genre_hit_rate")) == [(60, 1.0)]


def test_genre_suggestions_beat_majority_class_baseline_on_sample_tables(
    spark, sample_tables, tmp_path
):
    genre_suggestion(spark, sample_tables, str(tmp_path))
    movies = spark.read.parquet(str(tmp_path / "genre_suggestions")).collect()
    most_frequent_genre = statistics.mode(
        label
        for movie in movies
        if movie.split_name == "train"
        for label in movie.labels
    )
    test_movies = [movie for movie in movies if movie.split_name == "test"]
    assert (
        statistics.mean(
            (movie.label in movie.labels) - (most_frequent_genre in movie.labels)
            for movie in test_movies
        )
        > 0.25
    )


def test_suggests_no_genre_without_training_rows(spark, tmp_path):
    input_dir = write_genre_tables(
        tmp_path,
        [{"id": 5, "snapshot_date": DAY_1, "genres": "Horror", "overview": "ghost"}],
    )
    assert rows(genre_suggestion(spark, input_dir)) == [(5, "test", None)]


def test_flags_only_injected_anomalies(spark, tmp_path):
    movies = generate_valid_movies(400)
    movies[0] |= {column: movies[0][column] * 1000 for column in ("revenue", "budget")}
    movies[1] |= {"revenue": Decimal(12)}
    movies[2] |= {"status": "Planned"}
    movies.append(
        {
            "id": 999,
            "snapshot_date": DAY_1,
            "revenue": Decimal(0),
            "vote_count": -4,
            "popularity": math.inf,
        }
    )
    scores_df = implausible_movie_scores(
        spark, write_extracts(tmp_path, silver_movies=movies)
    )
    assert {
        movie.movie_id: set(movie.reasons.split(","))
        for movie in scores_df.filter("suspect").collect()
    } == {
        1: {"revenue_vs_audience", "budget_vs_audience"},
        2: {"revenue_vs_audience", "revenue_vs_budget"},
        3: {"revenue_while_unreleased"},
    }
    assert rows(scores_df.filter("movie_id = 999"), "score", "main_reason") == [
        (0.0, None)
    ]


def test_classifier_retains_rare_words_in_large_vocabulary(spark):
    common_text = " ".join(f"w{i}" for i in range(70_000))
    horror_text, comedy_text = (
        " ".join(f"{word}{i}" for i in range(9)) for word in ("ghost", "joke")
    )
    train_df = spark.createDataFrame(
        [
            (f"{common_text} {horror_text}", ["Horror"]),
            (f"{common_text} {comedy_text}", ["Comedy"]),
        ],
        ["text", "labels"],
    )
    texts_df = spark.createDataFrame([(horror_text,), (comedy_text,)], ["text"])
    assert rows(classify_texts(train_df, texts_df)) == [
        (horror_text, "Horror"),
        (comedy_text, "Comedy"),
    ]
