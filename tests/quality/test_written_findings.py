"""Tests for the side outputs written by data quality checks."""

from __future__ import annotations

import json

from reelhouse.model import LAYER_TABLES
from reelhouse.quality.audits import audit_foreign_keys, audit_keys
from reelhouse.quality.delivery_checks import csv_header_drift, csv_quarantine
from reelhouse.quality.raw_checks import validation_quarantine
from reelhouse.sources.lake import open_raw
from tests.helpers import DAY_1, write_delivery, rows, run_sql


def test_audits_write_key_violations_and_orphan_rows(spark, odd_tables, tmp_path):
    audit_keys(spark, odd_tables, str(tmp_path))
    duplicates_df = spark.read.parquet(str(tmp_path / "key_violations")).filter(
        "table_name = 'dim_genre'"
    )
    assert rows(duplicates_df, "key_kind", "key_value", "row_count") == [
        ("natural", ["Acme"], 2),
        ("natural", ["Drama"], 2),
    ]

    audit_foreign_keys(spark, odd_tables, str(tmp_path))
    orphans_df = spark.read.parquet(str(tmp_path / "orphans")).filter(
        "parent = 'dim_status.id'"
    )
    _, expected = run_sql(
        odd_tables,
        "SELECT movie_id FROM fact_movies WHERE dim_status_id = 8 ORDER BY 1",
    )
    assert (
        sorted((json.loads(row)["movie_id"],) for (row,) in rows(orphans_df, "row"))
        == expected
    )


def test_validation_quarantine_preserves_all_raw_rows(spark, odd_tables, tmp_path):
    validation_quarantine(spark, odd_tables, str(tmp_path))
    screened_df = spark.read.parquet(str(tmp_path / "screened"))
    assert rows(screened_df, *LAYER_TABLES["raw_movies"]) == rows(
        open_raw(spark, odd_tables)
    )


def test_delivery_checks_process_csv_files_without_data_loss(spark, tmp_path):
    # The malformed records are synthetic.
    inbox = write_delivery(
        tmp_path / "inbox", DAY_1, 1, 'title,id,notes\nA,1,\nB\n"C"x,3,\n'
    )
    assert rows(csv_quarantine(spark, inbox, str(tmp_path))) == [
        (1, 3, "too_few_fields", 3, 1, "B"),
        (1, 4, "bad_quoting", None, None, '"C"x,3,'),
    ]
    assert rows(
        spark.read.parquet(str(tmp_path / "well_formed_records")), "record_text"
    ) == [("A,1,",)]
    assert rows(csv_header_drift(spark, inbox).filter("drift <> 'absent'")) == [
        (1, "id", 1, 2, "moved", 1),
        (1, "notes", None, 3, "extra", 0),
        (1, "title", 2, 1, "moved", 1),
    ]
