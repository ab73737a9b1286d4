"""Data quality checks for deliveries. Each job takes a folder of CSV files, or one with a ``csv_records`` extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.model import SOURCE_FIELDS
from reelhouse.operators import csv_records
from reelhouse.parallel import run_concurrently
from reelhouse.quality.suites import RAW_SUITE
from reelhouse.sources.lake import open_deliveries
from reelhouse.storage import output_folder, releases_staging, replace_table


@releases_staging
def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer column types per file from all values; a single unparseable value makes the column text."""
    return csv_records.infer_types(
        open_deliveries(spark, folder), "file_id", by=["file_id"]
    ).select(
        "file_id",
        "column_name",
        "inferred_type",
        "value_count",
        "number_count",
        "date_count",
    )


@releases_staging
def csv_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report each file's missing, added and reordered columns, with their value counts."""
    return csv_records.detect_header_drift(
        open_deliveries(spark, folder), "file_id", list(SOURCE_FIELDS)
    )


@releases_staging
def csv_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine records that do not match their header, with the reason, and write valid records separately."""
    output = output_folder(spark, output)
    records = open_deliveries(spark, folder)
    valid_records = csv_records.get_valid_records(records).select(
        "file_id", "line_no", "run_ts", "header", "record_text"
    )
    quarantined_records, _ = run_concurrently(
        spark,
        [
            lambda: replace_table(
                csv_records.get_malformed_records(records, ["file_id"]),
                output,
                "quarantined_records",
            ),
            lambda: replace_table(valid_records, output, "well_formed_records"),
        ],
    )
    return quarantined_records


@releases_staging
def validate_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the raw suite on each file. Rules on a missing column fail if required and are skipped otherwise."""
    records = open_deliveries(spark, folder, RAW_SUITE.columns)
    findings = RAW_SUITE.inspect(
        csv_records.align_to_schema(records, RAW_SUITE.columns, ["file_id"]),
        ["file_id"],
    ).staged()
    return findings.results(layouts=records.filter("is_header")).select(
        "file_id",
        "rule_id",
        "column_name",
        "evaluated",
        "unexpected",
        "unexpected_pct",
        "success",
    )
