"""Data lake layout: one root folder containing all layers and their side outputs.

Jobs take a *data folder*, which is either a lake or a folder of extracts with each table stored as
``<name>.parquet``. The ``open_*`` functions support both layouts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import csv_records
from reelhouse.sources.deliveries import Inbox
from reelhouse.sources.raw import RawLayer
from reelhouse.sources.silver import SilverLayer
from reelhouse.sources.tables import read_table, table_path
from reelhouse.storage import Location


class Lake:
    """The layers and output paths of a data lake rooted at ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.raw = RawLayer(spark, f"{folder}/raw")
        self.silver = SilverLayer(spark, f"{folder}/silver")
        self.validation = f"{folder}/validation"
        self.warehouse = f"{folder}/warehouse"


def _has_extract(spark: SparkSession, folder: str, table_name: str) -> bool:
    return Location(spark, table_path(folder, table_name)).exists()


def open_deliveries(
    spark: SparkSession, folder: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read records with their file's ``header`` and ``run_ts`` from the ``csv_records`` extract, or else CSV files."""
    if not _has_extract(spark, folder, "csv_records"):
        return csv_records.records_from_chunks(Inbox(spark, folder).chunks(), columns)
    lines_df = read_table(spark, folder, "csv_records").withColumnRenamed(
        "delivered_at", "run_ts"
    )
    return csv_records.records_from_lines(
        lines_df, "file_id", columns, from_header=["run_ts"]
    )


def open_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``raw_movies`` extract, or else the lake's raw layer, with arrival order and string source fields."""
    if _has_extract(spark, folder, "raw_movies"):
        return read_table(spark, folder, "raw_movies")
    return Lake(spark, folder).raw.read().drop("ingest_date", "run")


def open_silver(spark: SparkSession, folder: str) -> SilverLayer:
    """Open the silver snapshots in the ``silver_movies`` extract, or else the lake's silver layer."""
    if _has_extract(spark, folder, "silver_movies"):
        return SilverLayer(spark, table_path(folder, "silver_movies"))
    return Lake(spark, folder).silver
