"""Approximate statistics from fixed-size sketches, for tables where exact computation is too expensive.

Inputs are in long format with one ``value`` per row, and nulls are ignored. Sketches are merged in two
stages where Spark allows it, so that no task receives a sketch from every input partition.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MERGE_BUCKETS = 64

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("_lane")


def approximate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the exact ``value_count`` and one quantile per entry of ``probabilities``, within ``rank_error``."""
    estimates = F.percentile_approx(
        "value", list(probabilities.values()), math.ceil(1 / rank_error)
    )
    quantiles = [
        F.get(estimates, i).alias(name) for i, name in enumerate(probabilities)
    ]
    return df.groupBy(*by).agg(F.count("value").alias("value_count"), *quantiles)


def build_hll_sketches(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the exact ``value_count`` and a mergeable HyperLogLog sketch (``summary``) of the distinct values."""
    partial_sketches = (
        df.select(*by, "value", _merge_bucket())
        .groupBy(*by, "_lane")
        .agg(
            F.count("value").alias("value_count"),
            F.hll_sketch_agg("value", HLL_PRECISION).alias("summary"),
        )
    )
    return partial_sketches.groupBy(*by).agg(
        F.sum("value_count").alias("value_count"),
        F.hll_union_agg("summary").alias("summary"),
    )


def estimate_cumulative_distinct(
    sketches: DataFrame, by: Sequence[str], date_col: str
) -> DataFrame:
    """Estimate daily (``day_distinct``) and cumulative (``total_distinct``) distinct counts from daily sketches."""
    running_window = Window.partitionBy(*by).orderBy(date_col)
    return sketches.withColumns(
        {
            "day_distinct": F.hll_sketch_estimate("summary"),
            "total_distinct": F.hll_sketch_estimate(
                F.hll_union_agg("summary").over(running_window)
            ),
        }
    ).drop("summary")


def estimate_frequent_values(
    df: DataFrame, by: Sequence[str], share: float, error: float
) -> DataFrame:
    """Return every ``item`` that makes up at least ``share`` of its group, and none below ``share - error``.

    The error in ``estimated_rows`` is less than ``error / 2`` times the exact ``value_count``.
    """
    # A Misra-Gries sketch with m counters has an error of at most 3.5 / m of the total row count.
    num_counters = math.ceil(7 / error)
    max_items = math.ceil(1 / (share - error))
    partial_sketches = (
        df.filter("value IS NOT NULL")
        .select(*by, "value", _merge_bucket())
        .groupBy(*by, "_lane")
        .agg(
            F.count("*").alias("value_count"),
            F.expr(f"approx_top_k_accumulate(value, {num_counters})").alias("summary"),
        )
    )
    merged = partial_sketches.groupBy(*by).agg(
        F.sum("value_count").alias("value_count"),
        F.expr(f"approx_top_k_combine(summary, {num_counters})").alias("summary"),
    )
    estimates = F.expr(f"approx_top_k_estimate(summary, {max_items})")
    items = merged.select(
        *by, F.inline(estimates).alias("item", "estimated_rows"), "value_count"
    )
    return items.filter(items.estimated_rows >= items.value_count * (share - error / 2))
