"""Tests for profile output and the scan and shuffle behavior of silver reports."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest

from reelhouse.reports import changes, profile
from reelhouse.reports.profile import write_profile
from tests.helpers import (
    DAY_1,
    DAY_2,
    write_extracts,
    get_physical_plan,
    rows,
    count_table_scans,
)


def test_write_profile_overwrites_and_skips_sections_with_missing_columns(
    spark, tmp_path
):
    for day in (DAY_1, DAY_2):
        silver_df = spark.createDataFrame(
            [(day, 1, 7.5)], ["snapshot_date", "row_id", "vote_average"]
        )
        write_profile(silver_df, str(tmp_path))
    report_df = spark.read.parquet(str(tmp_path / "profile")).filter(
        "created_at IS NOT NULL"
    )
    assert rows(report_df.select("snapshot_date", "section").distinct()) == [
        (DAY_2, "nulls"),
        (DAY_2, "numeric"),
        (DAY_2, "top_rated"),
    ]


def test_value_equal_to_iqr_bound_is_not_an_outlier(spark, tmp_path):
    amounts = [
        "9.97",
        "9.98",
        "10.01",
        "10.01",
        "10.01",
        "10.02",
        "10.02",
        "10.05",
        "10.06",
    ]
    folder = write_extracts(
        tmp_path,
        silver_movies=[
            {"snapshot_date": DAY_1, "revenue": Decimal(amount)} for amount in amounts
        ],
    )
    assert rows(
        profile.numeric_outliers(spark, folder), "measure", "low_fence", "high_fence"
    ) == [
        (9.97, 9.98, 10.05),
        (10.06, 9.98, 10.05),
    ]


def test_build_profile_scans_silver_four_times(spark, sample_tables):
    silver_df = spark.read.parquet(f"{sample_tables}/silver_movies.parquet")
    assert (
        count_table_scans(
            spark, "silver_movies", lambda: profile.build_profile(silver_df).collect()
        )
        == 4
    )


def test_long_strings_are_hashed_before_shuffle(spark, sample_tables):
    plan = get_physical_plan(profile.profile_categorical_columns(spark, sample_tables))
    assert plan.rindex("Exchange") < plan.index("sha2(")


def test_top_rated_pushes_down_rating_filter(spark, sample_tables):
    assert re.search(
        r"PushedFilters: \[IsNotNull\(vote_average\)",
        get_physical_plan(profile.top_rated(spark, sample_tables)),
    )


@pytest.mark.parametrize(
    "report", [changes.snapshot_changes, changes.status_transitions]
)
def test_change_reports_shuffle_by_movie_id_once(spark, sample_tables, report):
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(movie_id",
                get_physical_plan(report(spark, sample_tables)),
            )
        )
        == 1
    )
