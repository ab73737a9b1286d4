"""Approximate versions of the most expensive profiling statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.readings import as_text
from reelhouse.model import NUMERIC_FIELDS, SOURCE_FIELDS
from reelhouse.operators import sketches
from reelhouse.operators.profiling import QUARTILES, unpivot_columns
from reelhouse.sources.lake import open_raw, open_silver
from reelhouse.sources.tables import read_if_present
from reelhouse.storage import output_folder, replace_partitions

HIGH_CARDINALITY_FIELDS = ("id", "title", "imdb_id", "production_companies")

_SKETCH_TABLE = "distinct_summaries"
_SKETCH_COLUMNS = {
    "column_name": "string",
    "value_count": "bigint",
    "summary": "binary",
    "ingest_date": "date",
}


def _unpivot_raw_fields(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    with_ingest_date = raw.withColumn("ingest_date", F.col("run_ts").cast("date"))
    return unpivot_columns(
        with_ingest_date, fields, "string", ["ingest_date"]
    ).withColumn("value", as_text(F.col("value")))


def approx_numeric_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each snapshot's quartiles within 0.1% rank error, in one pass and without shuffling the values."""
    values = unpivot_columns(
        open_silver(spark, folder).read(), NUMERIC_FIELDS, "double", ["snapshot_date"]
    )
    return sketches.approximate_quantiles(
        values, ["snapshot_date", "column_name"], QUARTILES
    )


def track_distinct_values(raw: DataFrame, lake_folder: str) -> DataFrame:
    """Store a HyperLogLog sketch per day and field of ``raw``, and estimate distinct counts from all stored sketches.

    Pass only the new days: earlier ones are covered by the sketches already in the lake.
    """
    new_sketches = sketches.build_hll_sketches(
        _unpivot_raw_fields(raw, list(SOURCE_FIELDS)), ["ingest_date", "column_name"]
    )
    replace_partitions(new_sketches, lake_folder, _SKETCH_TABLE, "ingest_date")
    stored_sketches = read_if_present(
        raw.sparkSession, f"{lake_folder}/{_SKETCH_TABLE}", _SKETCH_COLUMNS
    )
    return sketches.estimate_cumulative_distinct(
        stored_sketches, ["column_name"], "ingest_date"
    ).select(
        "ingest_date", "column_name", "value_count", "day_distinct", "total_distinct"
    )


def approx_distinct_values(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct counts for every raw field."""
    return track_distinct_values(open_raw(spark, folder), output_folder(spark, output))


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate heavy hitters (at least 0.5% of values) in high-cardinality fields, such as an often duplicated id."""
    values = _unpivot_raw_fields(open_raw(spark, folder), HIGH_CARDINALITY_FIELDS)
    return sketches.estimate_frequent_values(
        values, ["column_name"], share=0.005, error=0.001
    )
