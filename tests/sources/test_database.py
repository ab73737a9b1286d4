"""Tests for JDBC reads and writes, using the in-memory Derby database bundled with Spark."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from reelhouse.sources import database
from reelhouse.sources.database import Database
from tests.helpers import rows

SCHEMA = "id bigint, title string, day date, amount decimal(21,2), score double, at timestamp_ntz"


def test_replace_table_overwrites_and_round_trips_values(spark):
    records = [
        (
            -5,
            " é🎬 ",
            dt.date(1800, 1, 1),
            Decimal("-0.01"),
            0.1,
            dt.datetime(2024, 3, 10, 2, 30, 0, 999999),
        ),
        (
            2**40,
            "x" * 50_000,
            dt.date.max,
            Decimal("9" * 19 + ".99"),
            1e300,
            dt.datetime(1970, 1, 1),
        ),
        (None, None, None, None, None, None),
    ]
    db = Database.configured(spark)
    for _ in range(2):
        db.replace_table("round_trip", spark.createDataFrame(records, SCHEMA))
    df = db.read_table("round_trip", "id")
    assert rows(df) == [records[2], *records[:2]]
    assert df.rdd.getNumPartitions() > 1


def test_empty_table_round_trips(spark):
    db = Database.configured(spark)
    db.replace_table("nothing", spark.createDataFrame([], SCHEMA))
    assert rows(db.read_table("nothing", "id")) == []


def test_spark_config_overrides_environment_variable(spark, configure, monkeypatch):
    # Both test databases are in-memory and exist only in this process.
    monkeypatch.setenv(
        "REELHOUSE_JDBC_URL", "jdbc:derby:memory:from_environment;create=true"
    )
    Database.configured(spark).replace_table("marker", spark.range(1))
    configure(
        {"spark.reelhouse.jdbc.url": "jdbc:derby:memory:from_settings;create=true"}
    )
    Database.configured(spark).replace_table("marker", spark.range(2))
    for db_name, row_count in {"from_environment": 1, "from_settings": 2}.items():
        assert (
            Database(spark, {"url": f"jdbc:derby:memory:{db_name}"})
            .read_table("marker", "id")
            .count()
            == row_count
        )


def test_cluster_requires_explicit_jdbc_url(spark, monkeypatch):
    monkeypatch.setattr(database, "is_single_process", lambda _: False)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.configured(spark)


def test_connection_limit_does_not_reduce_upstream_parallelism(spark, configure):
    configure({"spark.reelhouse.jdbc.numPartitions": 2})
    task_id_udf = F.pandas_udf(
        lambda ids: ids * 0 + TaskContext.get().taskAttemptId(), "long"
    )
    db = Database.configured(spark)
    db.replace_table(
        "tasks",
        spark.range(0, 6, numPartitions=6).select(task_id_udf("id").alias("task")),
    )
    assert db.read_table("tasks").distinct().count() == 6
