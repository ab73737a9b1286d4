"""Tests for surrogate key assignment, inserts and upserts."""

from __future__ import annotations

from reelhouse.operators.merge import (
    assign_keys,
    get_first_seen_new_keys,
    get_newer_records,
    upsert,
)
from tests.helpers import rows


def test_surrogate_keys_are_consecutive_and_ordered_across_partitions(
    spark, like_a_cluster
):
    members_df = spark.range(500).selectExpr(
        "IF(id < 3, 'small', 'large') AS kind", "-id AS name"
    )
    keyed_dfs, max_keys = assign_keys(
        members_df, "key", "kind", ["name"], {"large": 40, "unused": 7}
    )
    assert max_keys == {"small": 3, "large": 537, "unused": 7}
    assert {kind: rows(df) for kind, df in keyed_dfs.items()} == {
        "small": [(-2, 1), (-1, 2), (0, 3)],
        "large": list(zip(range(-499, -2), range(41, 538))),
    }


def test_new_keys_are_deduplicated_with_first_seen_date(spark):
    batch_df = spark.createDataFrame([(1, 5), (2, 7), (2, 6), (2, 6)], ["id", "day"])
    target_df = spark.createDataFrame([(1,), (1,), (3,)], ["id"])
    assert rows(get_first_seen_new_keys(batch_df, target_df, ["id"], "day")) == [(2, 6)]


def test_upsert_replaces_entire_matched_rows_and_keeps_unmatched_rows(spark):
    target_df = spark.createDataFrame([(1, "a"), (2, "b")], ["id", "title"])
    batch_df = spark.createDataFrame([(None, 2), ("c", 3)], ["title", "id"])
    assert rows(upsert(target_df, batch_df, ["id"])) == [(1, "a"), (2, None), (3, "c")]


def test_newer_records_exclude_late_and_replayed_rows(spark):
    target_df = spark.createDataFrame(
        [(1, 4), (2, 5), (3, 6), (4, None)], ["id", "day"]
    )
    batch_df = spark.createDataFrame(
        [(record_id, 5) for record_id in range(1, 6)], ["id", "day"]
    )
    assert rows(get_newer_records(batch_df, target_df, ["id"], "day"), "id") == [
        (1,),
        (4,),
        (5,),
    ]
