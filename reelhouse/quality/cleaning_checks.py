"""Reports that account for the raw rows and values lost to deduplication and type coercion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.measures import total
from reelhouse.functions.readings import AMOUNT
from reelhouse.model import ATTRIBUTES, FACT, SOURCE_FIELDS
from reelhouse.operators.cleaning import (
    coerce,
    count_coercion_losses,
    summarise_duplicates,
    count_deduplication_losses,
)
from reelhouse.plans.refine import with_movie_of_day
from reelhouse.sources.lake import open_raw
from reelhouse.sources.silver import MOVIE_SNAPSHOT_KEY, get_arrival_order_columns
from reelhouse.sources.warehouse import open_warehouse


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Report the row kept for each movie and day, and how many dropped duplicates conflict with it."""
    raw = with_movie_of_day(open_raw(spark, folder))
    return summarise_duplicates(
        raw,
        MOVIE_SNAPSHOT_KEY,
        get_arrival_order_columns(raw),
        ATTRIBUTES,
        source="run_ts",
    ).selectExpr(
        "snapshot_date AS ingest_date",
        "id",
        "kept.row_id AS kept_row_id",
        "copies",
        "sources AS runs",
        "conflicting_copies",
    )


def dedup_value_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per day and field, the movies whose kept row is null where a dropped duplicate had a value.

    This measures the data lost by keeping the first row instead of merging duplicates.
    """
    typed = coerce(
        with_movie_of_day(open_raw(spark, folder)),
        {name: SOURCE_FIELDS[name] for name in ATTRIBUTES},
    )
    movies = typed.filter("id IS NOT NULL")
    losses = count_deduplication_losses(
        movies, ["snapshot_date"], "id", get_arrival_order_columns(movies), ATTRIBUTES
    )
    return losses.withColumnRenamed("keys", "movies")


def coercion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values that type coercion converts to null, by run, column and cause."""
    return count_coercion_losses(open_raw(spark, folder), SOURCE_FIELDS, ["run_ts"])


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each run's row count and revenue by outcome: missing id, duplicate, existing movie or new movie.

    Duplicates within a run are pre-aggregated before the shuffle. Duplicate totals are then derived by
    subtracting each movie's first row of the day.
    """
    typed = coerce(with_movie_of_day(open_raw(spark, folder)), {"revenue": AMOUNT})
    _, *order_columns = get_arrival_order_columns(typed)
    per_run = typed.groupBy(*MOVIE_SNAPSHOT_KEY, "run_ts").agg(
        F.count("*").alias("rows"),
        F.count("revenue").alias("amounts"),
        F.sum("revenue").alias("revenue"),
        F.min_by(
            "revenue",
            order_columns[0] if len(order_columns) == 1 else F.struct(*order_columns),
        ).alias("first_revenue"),
    )
    is_first_run = F.col("run_ts") == F.min("run_ts").over(
        Window.partitionBy(*MOVIE_SNAPSHOT_KEY)
    )
    existing_ids = (
        open_warehouse(spark, folder)
        .table(FACT)
        .selectExpr("movie_id AS id", "true AS is_stored")
    )
    flagged = per_run.join(existing_ids, "id", "left").withColumn(
        "survives", is_first_run & F.isnotnull("id")
    )
    outcomes = flagged.withColumn(
        "kept", F.expr("IF(survives, first_revenue, NULL)")
    ).selectExpr(
        "run_ts",
        """inline(array(
               named_struct('fate', IF(is_stored, 'known_movie', 'new_movie'), 'rows', bigint(survives),
                            'amounts', bigint(kept IS NOT NULL), 'revenue', kept),
               named_struct('fate', IF(id IS NULL, 'no_id', 'repeat'), 'rows', rows - bigint(survives),
                            'amounts', amounts - bigint(kept IS NOT NULL), 'revenue', revenue - coalesce(kept, 0))))""",
    )
    return (
        outcomes.filter("rows > 0")
        .groupBy("run_ts", "fate")
        .agg(
            F.sum("rows").alias("row_count"),
            F.when(F.sum("amounts") > 0, total("revenue")).alias("revenue"),
        )
    )
