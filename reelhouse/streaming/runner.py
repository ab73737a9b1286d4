"""Shared streaming helpers for reading Parquet file sources and processing micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reelhouse.sources.tables import Columns, to_ddl, with_finite_doubles
from reelhouse.storage import temporary_staging

FILES_PER_BATCH = 1000


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader that discovers files recursively and processes the oldest first."""
    # With the default maxFileAge, Spark silently skips files modified more than a week before the newest one.
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, columns: Columns, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files under ``folder`` as a streaming DataFrame."""
    return with_finite_doubles(
        build_file_stream_reader(spark, files_per_batch)
        .schema(to_ddl(columns))
        .parquet(folder),
        columns,
    )


def for_each_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame], None],
    checkpoint_folder: str,
    trigger_interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` on each micro-batch. Staged data is cleaned up after each batch."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_staging(stream_df.sparkSession):
            batch_fn(batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_folder
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
