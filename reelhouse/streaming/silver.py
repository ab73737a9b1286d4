"""Incrementally update the silver snapshots from a stream of raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelhouse.model import LAYER_TABLES
from reelhouse.plans.refine import refine_rows
from reelhouse.sources.lake import Lake
from reelhouse.streaming.runner import (
    FILES_PER_BATCH,
    for_each_batch,
    read_parquet_stream,
)


def start_silver_refine(
    spark: SparkSession,
    input_folder: str,
    lake_folder: str,
    progress_folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Transform raw rows into silver as they arrive. A late-arriving row from an earlier run replaces the stored row.

    Each micro-batch writes only its first row per movie and day, and the silver layer deduplicates across batches.
    The stream is stateless, so no watermark is needed.

    If ``every`` is set, each batch ends by merging its rows into the snapshots. Otherwise, this call blocks until all
    available input is processed and merges once. Either way, all rows are then visible to any Parquet reader.
    """
    silver_layer = Lake(spark, lake_folder).silver

    def refine_batch(raw_df: DataFrame) -> None:
        silver_layer.add_arrivals(refine_rows(raw_df))
        if every:
            silver_layer.fold_arrivals()

    silver_layer.fold_arrivals()
    stream_df = read_parquet_stream(
        spark, input_folder, LAYER_TABLES["raw_movies"], files_per_batch
    )
    query = for_each_batch(stream_df, refine_batch, progress_folder, every)
    if not every:
        query.awaitTermination()
        silver_layer.fold_arrivals()
    return query
