"""Jobs that validate a data folder's raw rows against the raw suite.

Results are written under ``output``, which defaults to a new folder in shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import join_with_commas
from reelhouse.operators.ranking import top_k
from reelhouse.quality.suites import RAW_SUITE
from reelhouse.quality.validator import Validator
from reelhouse.sources.deliveries import get_run_key_columns
from reelhouse.sources.lake import Lake, open_raw
from reelhouse.storage import output_folder, replace_table

TOP_UNEXPECTED_VALUES = 20


def _run_validation(
    raw: DataFrame, output: str | None, list_offenders: bool = False
) -> Validator:
    spark = raw.sparkSession
    validator = Validator(
        spark, RAW_SUITE, Lake(spark, output_folder(spark, output)).validation
    )
    validator.validate(raw, list_offenders=list_offenders)
    return validator


def validate_suite(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate every raw run against the raw suite and store the result of each rule."""
    raw = open_raw(spark, folder)
    results = _run_validation(raw, output).results()
    return results.select(
        *get_run_key_columns(raw),
        "rule_id",
        "column_name",
        "evaluated",
        "unexpected",
        "success",
    )


def unexpected_values(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List every value that violates a rule, with its row id, so the supplier can see what to fix."""
    raw = open_raw(spark, folder)
    violations = _run_validation(raw, output, list_offenders=True).offenders()
    return violations.select(
        "row_id", "rule_id", *get_run_key_columns(raw), "column_name", "raw_value"
    )


def commonest_unexpected_values(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each rule's 20 most frequent unexpected values across all runs to identify common root causes."""
    raw = open_raw(spark, folder)
    counts = (
        RAW_SUITE.inspect(raw, get_run_key_columns(raw))
        .offenders()
        .groupBy("rule_id", "column_name", "raw_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("run_ts").alias("first_run"),
            F.max("run_ts").alias("last_run"),
        )
    )
    return top_k(
        counts,
        TOP_UNEXPECTED_VALUES,
        [F.desc("row_count"), F.asc_nulls_first("raw_value")],
        by=["rule_id"],
    )


def validation_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Add the runs to the validation history and return each run's summary and regressions."""
    raw = open_raw(spark, folder)
    summary_columns = [
        "row_count",
        "rules_passed",
        "rules_failed",
        "success",
        "failed_rules",
        "newly_failed",
        "is_latest",
    ]
    return (
        _run_validation(raw, output)
        .history()
        .select(*get_run_key_columns(raw), *summary_columns)
    )


def validation_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Split raw rows into accepted and quarantined sets. Duplicate ids are left to the deduplication step.

    Both sets are written in one pass, partitioned by day, to ``screened/accepted=true`` and
    ``screened/accepted=false``. The rows are unchanged apart from the added ``failed_rules``.
    """
    raw = open_raw(spark, folder)
    validated = (
        RAW_SUITE.inspect(raw, keep=raw.columns)
        .failed_rules()
        .selectExpr(
            "*", "size(failed_rules) = 0 AS accepted", "date(run_ts) AS ingest_date"
        )
    )
    written = replace_table(
        validated, output_folder(spark, output), "screened", "accepted", "ingest_date"
    )
    failed_rules = join_with_commas(written.failed_rules).alias("failed_rules")
    return written.select("row_id", *get_run_key_columns(raw), "accepted", failed_rules)
