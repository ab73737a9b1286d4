"""Tests for type coercion and deduplication."""

from __future__ import annotations

from reelhouse.functions.readings import TEXT, INTEGER
from reelhouse.operators.cleaning import (
    coerce,
    count_coercion_losses,
    summarise_duplicates,
    deduplicate,
    count_deduplication_losses,
)
from tests.helpers import rows

ROWS_WITH_DUPLICATES = [
    (1, 1, 2, "b"),
    (1, 1, 1, None),
    (1, 2, 0, None),
    (2, 1, 3, "c"),
    (None, 2, 4, "d"),
    (None, 1, 5, "e"),
]
SCHEMA = "id int, run int, line int, title string"


def test_deduplicate_keeps_entire_first_row_and_groups_null_keys(spark, like_a_cluster):
    deduplicated_df = deduplicate(
        spark.createDataFrame(ROWS_WITH_DUPLICATES, SCHEMA), ["id"], ["run", "line"]
    )
    assert rows(deduplicated_df) == [(None, 1, 5, "e"), (1, 1, 1, None), (2, 1, 3, "c")]


def test_duplicate_summary_counts_rows_sources_and_conflicts(spark):
    summary_df = summarise_duplicates(
        spark.createDataFrame(ROWS_WITH_DUPLICATES, SCHEMA),
        ["id"],
        ["run", "line"],
        ["title"],
        "run",
    )
    assert rows(
        summary_df, "id", "kept.line", "copies", "sources", "conflicting_copies"
    ) == [
        (None, 5, 2, 2, 1),
        (1, 1, 3, 2, 1),
        (2, 3, 1, 1, 0),
    ]


def test_deduplication_loss_requires_value_in_dropped_duplicate(spark):
    df = spark.createDataFrame([*ROWS_WITH_DUPLICATES, (3, 1, 6, None)], SCHEMA)
    assert rows(
        count_deduplication_losses(df, [], "id", ["run", "line"], ["title"])
    ) == [("title", 4, 2, 1)]


def test_coercion_passes_other_columns_through(spark):
    df = spark.createDataFrame([("7.0", "NA")], ["a.b", "other"])
    assert rows(coerce(df, {"a.b": INTEGER, "absent": TEXT})) == [(7, "NA")]


def test_coercion_losses_count_each_value_once_and_break_ties_lexicographically(spark):
    df = spark.createDataFrame(
        [(text,) for text in (None, "", "NA", "y", "x", " ", "y", "x", "1")], "n string"
    )
    assert rows(count_coercion_losses(df, {"n": INTEGER}, [])) == [
        ("n", 1, 1, 1, 5, 1, "x")
    ]
