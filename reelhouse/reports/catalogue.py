"""Genre, company and country reports built on the bridge tables. Each takes a data folder.

Bridge tables contain duplicate and orphaned links, so every report deduplicates links and counts only those
whose movie and dimension member both exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.measures import positive_or_null, total
from reelhouse.model import (
    COMPANY,
    COMPANY_BRIDGE,
    COUNTRY_BRIDGE,
    FACT,
    GENRE,
    GENRE_BRIDGE,
    LANGUAGE,
    Bridge,
)
from reelhouse.operators.ranking import top_k
from reelhouse.reports.dashboard import TOP_MOVIES
from reelhouse.sources.table_set import TableSetState
from reelhouse.sources.warehouse import (
    join_movies_to_bridge,
    read_dimension_members,
    read_named_links,
    open_warehouse,
    join_dimensions,
)


def _ratio(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def genre_year_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute movie count, revenue, return on budget and rating per genre and year. Movies count fully in each genre."""
    state = open_warehouse(spark, folder)
    has_revenue_and_budget = F.expr("revenue > 0 AND budget > 0")
    metrics = (
        join_movies_to_bridge(state, GENRE_BRIDGE)
        .groupBy("member_id", F.year("release_date").alias("release_year"))
        .agg(
            F.count("*").alias("movies"),
            total(positive_or_null("revenue")).alias("revenue"),
            _ratio(
                *[
                    total(F.when(has_revenue_and_budget, F.col(name)))
                    for name in ("revenue", "budget")
                ]
            ).alias("return_ratio"),
            F.avg(positive_or_null("vote_average")).alias("avg_rating"),
        )
    )
    return (
        metrics.withColumnRenamed("member_id", GENRE.key)
        .join(state.table(GENRE.table), GENRE.key)
        .select(
            GENRE.key,
            "release_year",
            GENRE.name,
            "movies",
            "revenue",
            "return_ratio",
            "avg_rating",
        )
    )


def company_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each company's movies, with revenue both in full and split evenly among co-producers."""
    state = open_warehouse(spark, folder)
    producer_counts = (
        read_named_links(state, COMPANY_BRIDGE)
        .groupBy("movie_id")
        .agg(F.count_distinct("member_id").alias("producers"))
    )
    movies = state.table(FACT).join(producer_counts, "movie_id")
    revenue = F.coalesce(positive_or_null("revenue"), F.lit(0))
    profit_sort_key = F.when(
        F.isnotnull("profit"), F.struct(-F.col("profit"), "movie_id")
    )
    scorecards = (
        join_movies_to_bridge(state, COMPANY_BRIDGE, movies)
        .groupBy(F.col("member_id").alias(COMPANY.key))
        .agg(
            F.count("*").alias("movies"),
            total(revenue).alias("revenue"),
            F.sum(_ratio(revenue, F.col("producers"))).alias("shared_revenue"),
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("last_release"),
            F.min_by("movie_id", profit_sort_key).alias("best_movie_id"),
        )
    )
    return state.table(COMPANY.table).join(scorecards, COMPANY.key)


def top_profit_per_company(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's top 10 movies by profit, excluding null profits."""
    state = open_warehouse(spark, folder)
    movies = join_movies_to_bridge(state, COMPANY_BRIDGE).filter("profit IS NOT NULL")
    top_movies = top_k(
        movies, TOP_MOVIES, [F.desc("profit"), "movie_id"], by=["member_id"]
    )
    return top_movies.join(
        read_dimension_members(state, COMPANY), "member_id"
    ).selectExpr(
        "member_id AS company_id",
        "place",
        "member_name AS company_name",
        "movie_id",
        "title",
        "profit",
    )


def _aggregate_by_name_sets(state: TableSetState, **bridges: Bridge) -> DataFrame:
    """Aggregate movie count and positive revenue per distinct combination of member name sets from ``bridges``.

    Many movies share a combination, so pre-aggregating leaves far fewer rows to explode downstream. Set
    size is bounded by the dimension's cardinality, which is low for genres and countries.
    """
    movies = state.table(FACT)
    for column_name, bridge in bridges.items():
        member_names = F.sort_array(F.collect_set("member_name")).alias(column_name)
        movies = movies.join(
            read_named_links(state, bridge).groupBy("movie_id").agg(member_names),
            "movie_id",
        )
    return movies.groupBy(*bridges).agg(
        F.count("*").alias("movies"),
        total(positive_or_null("revenue")).alias("revenue"),
    )


def _sum_movies_and_revenue(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("movies").alias("movies"), total("revenue").alias("revenue")
    )


def country_coproductions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the co-production count, revenue and Jaccard similarity for each pair of countries."""
    country_sets = _aggregate_by_name_sets(
        open_warehouse(spark, folder), countries=COUNTRY_BRIDGE
    )
    # Include self-pairs to get each country's own movie count.
    pairs = country_sets.selectExpr(
        "*", "posexplode(countries) AS (place, country_a)"
    ).selectExpr(
        "country_a",
        "explode(slice(countries, place + 1, size(countries))) AS country_b",
        "movies",
        "revenue",
    )
    country_total = F.max(F.expr("IF(country_a = country_b, movies, NULL)"))
    union_count = sum(
        country_total.over(Window.partitionBy(side))
        for side in ("country_a", "country_b")
    ) - F.col("movies")
    pair_totals = _sum_movies_and_revenue(pairs, "country_a", "country_b").withColumn(
        "overlap", F.col("movies") / union_count
    )
    return pair_totals.filter("country_a < country_b")


def genre_country_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a cube of movie count and revenue by genre and country, counting each movie once per subtotal."""
    name_sets = _aggregate_by_name_sets(
        open_warehouse(spark, folder), genres=GENRE_BRIDGE, countries=COUNTRY_BRIDGE
    )
    # The appended null represents "all", so a movie contributes to each of its subtotals exactly once.
    exploded = name_sets.selectExpr(
        "*", "explode(array_append(genres, NULL)) AS genre_name"
    ).selectExpr("*", "explode(array_append(countries, NULL)) AS country_name")
    is_all_genres = F.isnull("genre_name")
    is_all_countries = F.isnull("country_name")
    level = (
        F.when(is_all_genres & is_all_countries, "total")
        .when(is_all_genres, "country")
        .when(is_all_countries, "genre")
    )
    return _sum_movies_and_revenue(exploded, "genre_name", "country_name").select(
        level.otherwise("cell").alias("group_level"), "*"
    )


def language_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sum positive revenue by language and release year, with year-over-year growth, running total and yearly share."""
    movies = join_dimensions(open_warehouse(spark, folder), [LANGUAGE], "inner").filter(
        "revenue > 0 AND release_date IS NOT NULL"
    )
    yearly_totals = movies.groupBy(
        "language_code", F.year("release_date").alias("release_year")
    ).agg(total("revenue").alias("revenue"))
    language_window = Window.partitionBy("language_code").orderBy("release_year")
    return yearly_totals.withColumns(
        {
            "growth": _ratio(
                yearly_totals.revenue,
                F.max("revenue").over(language_window.rangeBetween(-1, -1)),
            )
            - 1,
            "running_revenue": F.sum("revenue").over(language_window),
            "year_share": _ratio(
                yearly_totals.revenue,
                F.sum("revenue").over(Window.partitionBy("release_year")),
            ),
        }
    )
