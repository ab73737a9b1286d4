"""Change history reconstructed from daily silver snapshots, since loads overwrite earlier values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.model import ATTRIBUTES
from reelhouse.operators import history
from reelhouse.sources.lake import open_silver
from reelhouse.sources.silver import deduplicate_daily_movies
from reelhouse.storage import output_folder, replace_table

VERSIONED_FIELDS = (
    "title",
    "status",
    "original_language",
    "release_date",
    "revenue",
    "budget",
)


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the movies added, removed or updated in each snapshot, with the changed fields."""
    silver = open_silver(spark, folder)
    # Hash overviews to reduce shuffle size: they dominate row size and are only compared for equality.
    daily_movies = deduplicate_daily_movies(
        silver.read().withColumn("overview", F.unhex(F.sha2("overview", 256))),
        ATTRIBUTES,
    )
    changes = history.change_feed(
        daily_movies, "movie_id", "snapshot_date", ATTRIBUTES, silver.days()
    )
    return changes.withColumnRenamed("movie_id", "id")


def movie_versions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each movie's main attributes and their validity periods as a slowly changing dimension (SCD Type 2)."""
    daily_movies = deduplicate_daily_movies(
        open_silver(spark, folder).read(), VERSIONED_FIELDS
    )
    versions = history.versions(
        daily_movies, "movie_id", "snapshot_date", VERSIONED_FIELDS
    )
    return replace_table(versions, output_folder(spark, output), "movie_versions")


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions between production statuses, with the mean days spent in the previous status."""
    daily_movies = deduplicate_daily_movies(
        open_silver(spark, folder).read().filter("status IS NOT NULL"), ["status"]
    )
    transitions = history.field_transitions(
        daily_movies, "movie_id", "snapshot_date", "status"
    )
    return transitions.groupBy(
        transitions.from_value.alias("from_status"),
        transitions.to_value.alias("to_status"),
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("movie_id").alias("movies"),
        F.avg("stay_days").alias("mean_stay_days"),
    )
