"""Tests for rankings, running totals and quantiles across many partitions."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np

from reelhouse.operators.ranking import exact_quantiles, add_running_totals, top_k
from tests.helpers import assert_same_rows, get_physical_plan, rows


def test_top_k_limits_each_group_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).selectExpr("id", "id % 2 AS side"), 2, ["id"], ["side"]
    )
    assert rows(top_df) == [(0, 0, 1), (1, 1, 1), (2, 0, 2), (3, 1, 2)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_running_totals_continue_across_partitions(spark, like_a_cluster):
    df = spark.range(200).selectExpr(
        "IF(id < 190, NULL, 'few') AS side", "id", "id AS n"
    )
    expected = [*accumulate(range(190)), *accumulate(range(190, 200))]
    assert rows(
        add_running_totals(df, ["side"], ["id"], ["n"]), "id", "n_through"
    ) == list(enumerate(expected))


def test_quantiles_match_numpy_for_any_group_size(spark, like_a_cluster, configure):
    configure({"spark.sql.shuffle.partitions": 23})
    rng = random.Random(2)
    groups = {
        size: [rng.choice([0.0, -0.0, rng.random()]) for _ in range(size)]
        for size in [*range(1, 12), 200]
    }
    df = spark.createDataFrame(
        [(size, x) for size, xs in groups.items() for x in [*xs, None]], ["size", "x"]
    )
    probabilities = {
        "least": 0.0,
        "middle": 0.5,
        "upper": 0.75,
        "high": 0.9,
        "most": 1.0,
    }
    expected = [
        (size, *np.quantile(values, list(probabilities.values())))
        for size, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, "x", ["size"], probabilities).collect(), expected
    )
