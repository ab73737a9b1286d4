"""Incrementally aggregate revenue per language from a stream of movie updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions.measures import TOTAL_TYPE, total
from reelhouse.model import ARRIVAL_ORDER, LANGUAGE, SILVER_COLUMNS
from reelhouse.operators.joins import make_key_filter
from reelhouse.parallel import run_concurrently
from reelhouse.sources.silver import get_latest_per_movie
from reelhouse.sources.table_set import Transaction, TableSet
from reelhouse.sources.warehouse import open_warehouse, join_dimensions
from reelhouse.storage import stage
from reelhouse.streaming.runner import (
    FILES_PER_BATCH,
    for_each_batch,
    read_parquet_stream,
)

_SCHEMAS = {
    "contributions": {
        "movie_id": "bigint",
        "language_code": "string",
        "revenue": "decimal(20,2)",
    },
    "totals": {"language_code": "string", "movies": "bigint", "revenue": TOTAL_TYPE},
}


def _signed_contributions(movies_df: DataFrame, sign: int) -> DataFrame:
    eligible_df = movies_df.filter("language_code IS NOT NULL AND revenue > 0")
    return eligible_df.selectExpr(
        "language_code", f"{sign}L AS movies", f"{sign} * revenue AS revenue"
    )


def _sum_contributions(contributions_df: DataFrame) -> DataFrame:
    totals_df = contributions_df.groupBy("language_code").agg(
        F.sum("movies").alias("movies"), total("revenue").alias("revenue")
    )
    return totals_df.filter("movies > 0")


class RevenueTotals:
    """Revenue totals per language, stored with each movie's contribution so that it can be retracted.

    Both tables are committed in one transaction. An update upserts the changed movies and applies their
    deltas to the totals; other movies are neither rewritten nor reaggregated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = TableSet(spark, folder, _SCHEMAS)

    def current(self) -> DataFrame:
        """Return the count of ``movies`` with positive revenue and their total ``revenue`` per language."""
        return self._tables.state().table("totals")

    def start_from(self, movies_df: DataFrame) -> None:
        """Initialize the totals from ``movies_df``, unless they already exist."""
        transaction = self._tables.draft()
        if transaction.base.version == 0:
            self._publish(transaction, movies_df, _signed_contributions(movies_df, 1))

    def update(self, silver_df: DataFrame) -> None:
        """Apply rows with a later snapshot date than the stored movie. Late-arriving and replayed rows are ignored."""
        transaction = self._tables.draft()
        latest_df = get_latest_per_movie(silver_df, ["original_language", "revenue"])
        incoming_df = stage(
            latest_df.toDF("movie_id", "loaded_on", "language_code", "revenue"),
            "incoming",
        )
        existing_df = transaction.base.table(
            "contributions",
            lineage=True,
            narrow=make_key_filter(incoming_df, "movie_id"),
        )
        joined_df = incoming_df.join(
            existing_df.selectExpr("movie_id", "struct(*) AS last"), "movie_id", "left"
        )
        changes_df = stage(
            joined_df.filter("coalesce(loaded_on > last.loaded_on, true)"), "changes"
        )
        self._publish(
            transaction,
            changes_df,
            _signed_contributions(changes_df, 1).union(
                _signed_contributions(changes_df.select("last.*"), -1)
            ),
        )
        self._tables.compact()

    def _publish(
        self, transaction: Transaction, movies_df: DataFrame, deltas_df: DataFrame
    ) -> None:
        run_concurrently(
            self._tables.spark,
            [
                lambda: transaction.update("contributions", movies_df),
                lambda: transaction.replace(
                    "totals",
                    _sum_contributions(
                        transaction.base.table("totals").union(deltas_df)
                    ),
                ),
            ],
        )
        transaction.publish()


def start_revenue_by_language(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    progress_folder: str,
    warehouse_folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Initialize revenue per language from the warehouse fact table, then update it with each silver micro-batch."""
    totals = RevenueTotals(spark, output_folder)
    totals.start_from(
        join_dimensions(open_warehouse(spark, warehouse_folder), [LANGUAGE])
    )
    stream_df = read_parquet_stream(
        spark, input_folder, SILVER_COLUMNS, files_per_batch
    )
    updates_df = stream_df.select(
        "id", "snapshot_date", *ARRIVAL_ORDER, "original_language", "revenue"
    )
    return for_each_batch(updates_df, totals.update, progress_folder, every)
