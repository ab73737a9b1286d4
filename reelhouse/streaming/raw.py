"""Ingest CSV files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions.columns import nested_literal
from reelhouse.functions.measures import total
from reelhouse.functions.readings import AMOUNT, INTEGER
from reelhouse.operators.cleaning import coerce
from reelhouse.plans.ingest import store_runs, waiting_runs
from reelhouse.sources.csv_files import CSV_FILES
from reelhouse.sources.deliveries import Inbox
from reelhouse.sources.lake import Lake
from reelhouse.streaming.runner import (
    FILES_PER_BATCH,
    for_each_batch,
    build_file_stream_reader,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def start_raw_ingest(
    spark: SparkSession,
    input_folder: str,
    lake_folder: str,
    progress_folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    pattern: str = CSV_FILES,
) -> StreamingQuery:
    """Ingest each new CSV file under ``input_folder`` into the raw layer once, and quarantine malformed records.

    The stream contains only file paths, at most ``files_per_batch`` per micro-batch. File contents are loaded
    by the batch reader, which uses each file's own header and splits large files.
    """
    inbox = Inbox(spark, input_folder, pattern=pattern)
    raw_layer = Lake(spark, lake_folder).raw

    def ingest_files(files_df: DataFrame) -> None:
        if paths := [path for (path,) in files_df.collect()]:
            # A file's parts may arrive in different micro-batches, so ingest each affected run in full.
            for runs in waiting_runs(
                inbox,
                raw_layer.runs(),
                F.arrays_overlap("paths", nested_literal(paths)),
            ):
                raw_layer.register(store_runs(inbox, runs, raw_layer))

    reader = (
        build_file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    paths_df = reader.load(input_folder, pathGlobFilter=pattern).select(
        "_metadata.file_path"
    )
    return for_each_batch(paths_df, ingest_files, progress_folder, every)


def summarize_stored_files(spark: SparkSession, lake_folder: str) -> DataFrame:
    """Return the row count, distinct movie count and total revenue for each file in the raw layer."""
    typed_df = coerce(
        Lake(spark, lake_folder).raw.read(), {"id": INTEGER, "revenue": AMOUNT}
    )
    return typed_df.groupBy("file_id", "ingest_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("movies"),
        total("revenue").alias("revenue"),
    )
