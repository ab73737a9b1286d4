"""Detect duplicate movies stored under different ids, which deduplication by id misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.graph import connected_components, spanning_edges
from reelhouse.sources.lake import open_silver
from reelhouse.sources.silver import get_latest_per_movie
from reelhouse.storage import checkpoint


def duplicate_movie_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster movies that match on IMDb id, or on release date and title (ignoring case and whitespace).

    Matching uses each movie's latest silver row and is transitive. ``cluster_id`` is the cluster's lowest movie id.
    """
    latest_df = get_latest_per_movie(
        open_silver(spark, folder).read(), ["imdb_id", "release_date", "title"]
    )
    normalised_title = F.regexp_replace(F.lower("title"), r"\p{IsWhite_Space}", "")
    match_keys = F.array(
        F.concat(F.lit("id:"), "imdb_id"),
        F.when(
            normalised_title != "",
            F.concat(
                F.col("release_date").cast("string"), F.lit(":"), normalised_title
            ),
        ),
    )
    movies_df = checkpoint(
        latest_df.select(F.col("movie_id").alias("member"), match_keys.alias("keys"))
    )
    memberships_df = movies_df.select(
        "member", F.explode("keys").alias("group")
    ).filter(F.isnotnull("group"))
    clusters_df = connected_components(
        movies_df.selectExpr("member AS node"), spanning_edges(memberships_df)
    )
    return clusters_df.toDF("movie_id", "cluster_id", "cluster_size")
