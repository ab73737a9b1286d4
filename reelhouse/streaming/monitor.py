"""Compute daily data quality results from a stream of raw rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.model import LAYER_TABLES
from reelhouse.quality.suites import ROW_RULES
from reelhouse.sources.table_set import TableSet
from reelhouse.streaming.runner import (
    FILES_PER_BATCH,
    for_each_batch,
    read_parquet_stream,
)

STATE_PARTITIONS = 2

_RESULTS_TABLE = "daily_results"
_RESULT_COLUMNS = {
    "ingest_date": "date",
    "rule_id": "int",
    "evaluated": "bigint",
    "unexpected": "bigint",
    "success": "boolean",
}


def _tables(spark: SparkSession, folder: str) -> TableSet:
    return TableSet(spark, folder, {_RESULTS_TABLE: _RESULT_COLUMNS})


def _clone_session_for_small_state(spark: SparkSession) -> SparkSession:
    """Clone the session with few shuffle partitions, since Spark commits one state store per partition per batch."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {
        **spark.conf.getAll,
        "spark.sql.shuffle.partitions": str(STATE_PARTITIONS),
    }.items():
        try:
            if inherited_conf.get(key) != value:
                session.conf.set(key, value)
        except AnalysisException as error:
            # A session reused by getOrCreate reports the startup configs passed to it, even though they had no effect.
            if error.getCondition() not in (
                "CANNOT_MODIFY_CONFIG",
                "CANNOT_MODIFY_STATIC_CONFIG",
            ):
                raise
    return session


def start_validation_monitor(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    progress_folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Publish daily row-level validation results after each micro-batch. The state holds one row of counters per day."""
    tables = _tables(spark, output_folder)
    stream_df = read_parquet_stream(
        _clone_session_for_small_state(spark),
        input_folder,
        LAYER_TABLES["raw_movies"],
        files_per_batch,
    )
    validation = ROW_RULES.inspect(
        stream_df.withColumn("ingest_date", F.col("run_ts").cast("date")),
        ["ingest_date"],
    )

    def publish_results(counts_df: DataFrame) -> None:
        transaction = tables.draft()
        transaction.replace(_RESULTS_TABLE, validation.results_from(counts_df))
        transaction.publish()

    return for_each_batch(
        validation.tally(), publish_results, progress_folder, every, mode="complete"
    )


def read_monitor_results(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return the validation results as of the monitor's last completed micro-batch."""
    return _tables(spark, output_folder).state().table(_RESULTS_TABLE)
