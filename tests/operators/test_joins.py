"""Tests for skewed joins and size-limited broadcasts."""

from __future__ import annotations

from reelhouse.operators import joins
from tests.helpers import get_physical_plan, rows


def test_lookup_join_splits_skewed_partition_despite_aggregation_on_join_key(
    spark, like_a_cluster, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": 20,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    bridge_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS company", "sha(string(id)) AS movie"
    )
    joined_df = joins.lookup_join(
        bridge_df, bridge_df.groupBy("company").count(), ["company"]
    )
    assert sum(row["count"] == 10_000 for row in joined_df.collect()) == 10_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_lookup_join_is_null_safe(spark):
    df = spark.createDataFrame([(None, "none"), (1, "one")], "id int, name string")
    assert rows(joins.lookup_join(df.select("id"), df, ["id"])) == [
        (None, "none"),
        (1, "one"),
    ]


def test_key_filter_broadcasts_only_small_batches(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 3)
    target_df = spark.range(10)
    assert rows(joins.make_key_filter(spark.range(3), "id")(target_df)) == [
        (0,),
        (1,),
        (2,),
    ]
    assert joins.make_key_filter(spark.range(4), "id")(target_df) is target_df
