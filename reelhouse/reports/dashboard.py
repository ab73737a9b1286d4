"""Dashboard panels and common queries on the star schema.

Each takes a data folder. Ties are broken by ascending movie id or name, so rankings are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.measures import (
    TOTAL_TYPE,
    positive_or_null,
    partial_mean,
    merge_partial_means,
    rounded_mean,
    finalize_mean,
    total,
)
from reelhouse.model import FACT, LANGUAGE, STATUS, Dimension
from reelhouse.operators.joins import union_all
from reelhouse.operators.ranking import top_k
from reelhouse.sources.table_set import TableSetState
from reelhouse.sources.warehouse import open_warehouse, join_dimensions
from reelhouse.storage import checkpoint

TOP_MOVIES = 10
TOP_LANGUAGES = 15
MIN_RATED_MOVIES = 50

# Minimum rounded rating for each band; lower ratings are red.
YELLOW_MIN_RATING = 6
GREEN_MIN_RATING = 7.5


def _join_dimension(state: TableSetState, dimension: Dimension) -> DataFrame:
    return join_dimensions(state, [dimension], "inner")


def _revenue_per_language(movies: DataFrame) -> DataFrame:
    return movies.groupBy("language_code").agg(total("revenue").alias("revenue"))


def _add_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Rank rows over an unpartitioned window. Expects at most one row per member of a small dimension."""
    return df.select(F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*")


def _compute_headline_totals(state: TableSetState) -> DataFrame:
    movies = state.table(FACT).selectExpr("true AS is_movie", "revenue", "vote_average")
    languages = state.table(LANGUAGE.table).selectExpr("false AS is_movie")
    return union_all([movies, languages]).agg(
        F.count_if("is_movie").alias("movies"),
        total(positive_or_null("revenue")).alias("revenue"),
        rounded_mean(positive_or_null("vote_average"), 2).alias("avg_rating"),
        F.count_if(~F.col("is_movie")).alias("languages"),
    )


def _rank_by_profit(fact: DataFrame) -> DataFrame:
    ranked = top_k(fact, TOP_MOVIES, [F.desc_nulls_first("profit"), "movie_id"])
    return ranked.select("place", "movie_id", "title", "profit")


def _get_top_movies_by_profit(state: TableSetState) -> DataFrame:
    return _rank_by_profit(state.table(FACT).filter("profit IS NOT NULL"))


def _rank_languages_by_revenue(totals: DataFrame) -> DataFrame:
    ranked = top_k(totals, TOP_LANGUAGES, [F.desc("revenue"), "language_code"])
    return ranked.select("place", "language_code", "revenue")


def _rank_languages_by_rating(ratings: DataFrame) -> DataFrame:
    return _add_rank(
        ratings.filter(ratings.rated_movies >= MIN_RATED_MOVIES),
        F.desc("avg_rating"),
        "language_code",
    )


def _get_language_lookup(state: TableSetState) -> DataFrame:
    return state.table(LANGUAGE.table).withColumnRenamed(LANGUAGE.key, LANGUAGE.used_as)


def _get_top_movies_by_popularity(state: TableSetState) -> DataFrame:
    ranked = top_k(
        state.table(FACT, where="popularity IS NOT NULL"),
        TOP_MOVIES,
        [F.desc("popularity"), "movie_id"],
    )
    return ranked.selectExpr(
        "place",
        "movie_id",
        "title",
        "round(popularity, 1) AS popularity",
        "round(vote_average, 2) AS rating",
        "vote_count AS votes",
        "year(release_date) AS release_year",
        "CAST(revenue / 1000000 AS DECIMAL(20,1)) AS revenue_millions",
    )


def headline_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return movie count, total positive revenue, mean positive rating and language count, including unused languages."""
    return _compute_headline_totals(open_warehouse(spark, folder))


def top_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 movies by profit, excluding null profits."""
    return _get_top_movies_by_profit(open_warehouse(spark, folder))


def top_profit_unfiltered(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 movies by profit with nulls first, matching PostgreSQL's ``ORDER BY profit DESC``."""
    return _rank_by_profit(open_warehouse(spark, folder).table(FACT))


def revenue_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 original languages by total positive revenue."""
    movies = _join_dimension(open_warehouse(spark, folder), LANGUAGE)
    return _rank_languages_by_revenue(
        _revenue_per_language(movies.filter("revenue > 0"))
    )


def revenue_by_language_all(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every language in use by total revenue, including negative amounts. Null totals sort first."""
    totals = _revenue_per_language(
        _join_dimension(open_warehouse(spark, folder), LANGUAGE)
    )
    return _add_rank(totals, F.desc_nulls_first("revenue"), "language_code")


def rating_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Rank languages with at least 50 rated movies by mean rating."""
    state = open_warehouse(spark, folder)
    rated_movies = state.table(FACT, where="vote_average > 0").join(
        _get_language_lookup(state), LANGUAGE.used_as
    )
    return _rank_languages_by_rating(
        rated_movies.groupBy("language_code").agg(
            F.count("*").alias("rated_movies"),
            rounded_mean(F.col("vote_average"), 2).alias("avg_rating"),
        )
    )


def top_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 movies by popularity, ranked before values are rounded for display."""
    return _get_top_movies_by_popularity(open_warehouse(spark, folder))


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count movies per production status, most frequent first."""
    counts = (
        _join_dimension(open_warehouse(spark, folder), STATUS)
        .groupBy("status")
        .agg(F.count("*").alias("movies"))
    )
    return _add_rank(counts, F.desc("movies"), "status")


def movies_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count movies per release year. Null release dates are excluded; implausible years are kept."""
    dated_movies = (
        open_warehouse(spark, folder).table(FACT).filter("release_date IS NOT NULL")
    )
    return dated_movies.groupBy(F.year("release_date").alias("release_year")).agg(
        F.count("*").alias("movies")
    )


def rating_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Round each movie's rating to two decimal places and assign a colour band based on the rounded value."""
    rating = F.round("vote_average", 2)
    band = (
        F.when(rating >= GREEN_MIN_RATING, "green")
        .when(rating >= YELLOW_MIN_RATING, "yellow")
        .when(rating.isNotNull(), "red")
    )
    return (
        open_warehouse(spark, folder)
        .table(FACT)
        .select("movie_id", rating.alias("rating"), band.alias("band"))
    )


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of all eight panels from one published warehouse snapshot, isolated from concurrent loads.

    The snapshot's tables are also registered as views so follow-up SQL is consistent with the panels. Six panels
    share one aggregation by language, so the fact table is scanned only for that and the two movie rankings.
    """
    state = open_warehouse(spark, folder)
    state.register_views()
    partial_aggregates = (
        state.table(FACT)
        .groupBy(LANGUAGE.used_as)
        .agg(
            F.count("*").alias("movies"),
            total(positive_or_null("revenue")).alias("revenue"),
            partial_mean(positive_or_null("vote_average")).alias("ratings"),
        )
    )
    language_lookup = _get_language_lookup(state).withColumn("listed", F.lit(True))
    language_stats = checkpoint(
        partial_aggregates.join(language_lookup, LANGUAGE.used_as, "full")
    )
    avg_rating = finalize_mean(merge_partial_means(F.col("ratings")), 2).alias(
        "avg_rating"
    )
    kpis = language_stats.agg(
        F.expr("coalesce(sum(movies), 0) AS movies"),
        total("revenue").alias("revenue"),
        avg_rating,
        F.count("listed").alias("languages"),
    )
    stats_by_code = (
        language_stats.filter("listed")
        .groupBy("language_code")
        .agg(
            total("revenue").alias("revenue"),
            F.sum("ratings.values").alias("rated_movies"),
            avg_rating,
        )
    )
    stack_args = ", ".join(
        f"'{name}', try_cast({name} AS {TOTAL_TYPE})" for name in kpis.columns
    )
    kpi_panels = kpis.selectExpr(
        f"stack({len(kpis.columns)}, {stack_args}) AS (panel, figure)"
    ).selectExpr("panel", "1 AS place", "string(NULL) AS label", "figure")
    rankings = [
        ("top_profit", _get_top_movies_by_profit(state), "title", "profit"),
        (
            "revenue_by_language",
            _rank_languages_by_revenue(stats_by_code.filter("revenue > 0")),
            "language_code",
            "revenue",
        ),
        (
            "rating_by_language",
            _rank_languages_by_rating(stats_by_code),
            "language_code",
            "avg_rating",
        ),
        ("top_popularity", _get_top_movies_by_popularity(state), "title", "popularity"),
    ]
    ranking_panels = [
        df.select(
            F.lit(panel), "place", label, F.col(metric).try_cast(TOTAL_TYPE)
        ).toDF(*kpi_panels.columns)
        for panel, df, label, metric in rankings
    ]
    return union_all([kpi_panels, *ranking_panels])
