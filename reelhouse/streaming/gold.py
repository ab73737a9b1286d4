"""Merge a stream of silver rows into the warehouse."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.model import (
    ARRIVAL_ORDER,
    DIM_MOVIES,
    GENRE,
    GENRE_BRIDGE,
    LIST_FIELDS,
    SILVER_COLUMNS,
)
from reelhouse.plans.load import LOADED_FIELDS, load
from reelhouse.sources.warehouse import Warehouse, read_named_links
from reelhouse.streaming.runner import (
    FILES_PER_BATCH,
    for_each_batch,
    read_parquet_stream,
)


def start_gold_load(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    progress_folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    tables: Collection[str] = (DIM_MOVIES, GENRE.table, GENRE_BRIDGE.table),
) -> StreamingQuery:
    """Start a stream that upserts each micro-batch into ``tables`` in a single commit.

    Late-arriving rows still add bridge rows, but never overwrite values from a later snapshot. Each batch
    writes only its changes, and a table is compacted only after enough changes have accumulated.
    """
    warehouse = Warehouse(spark, warehouse_folder)

    def load_batch(silver_df: DataFrame) -> None:
        load(warehouse, silver_df, tables, trickle=True)
        warehouse.compact()

    # Column pruning does not propagate through foreachBatch, so drop the long text columns here.
    required_columns = [
        "id",
        "snapshot_date",
        *ARRIVAL_ORDER,
        *LOADED_FIELDS,
        *LIST_FIELDS,
    ]
    stream_df = read_parquet_stream(
        spark, input_folder, SILVER_COLUMNS, files_per_batch
    ).select(*required_columns)
    return for_each_batch(stream_df, load_batch, progress_folder, every)


def read_streamed_movies(spark: SparkSession, warehouse_folder: str) -> DataFrame:
    """Return each movie in ``dim_movies`` with its source snapshot date and genre count."""
    state = Warehouse(spark, warehouse_folder).state()
    genre_counts_df = (
        read_named_links(state, GENRE_BRIDGE)
        .groupBy("movie_id")
        .agg(F.count_distinct("member_name").alias("genres"))
    )
    return (
        state.table(DIM_MOVIES, lineage=True)
        .join(genre_counts_df, "movie_id", "left")
        .fillna({"genres": 0})
        .select(
            "movie_id",
            "loaded_on",
            "title",
            "release_date",
            "revenue",
            "popularity",
            "profit",
            "genres",
        )
    )
