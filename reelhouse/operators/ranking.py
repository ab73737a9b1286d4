"""Top-k lists, running totals and exact quantiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join
from reelhouse.storage import checkpoint


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Each task keeps only its local top ``k`` rows per group before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    if not by:
        return df.orderBy(*order_by).limit(k).withColumn("place", rank)
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def _range_partition_with_offsets(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Range-partition the rows evenly and compute each partition's offsets within its group.

    For a weight ``w`` this adds ``w_start`` and ``w_end``, the group's running total at both ends of the
    row's partition, and ``w_total``. The group-wide window sorts only one row per partition. Range
    boundaries are sampled, so the partitioned data is checkpointed to keep them stable across both uses.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(*by, "_slice").agg(
        *[F.sum(weight).alias(weight) for weight in weights]
    )
    running_window = Window.partitionBy(*by).orderBy("_slice")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bounds = {}
    for weight in weights:
        end = F.sum(weight).over(running_window)
        bounds[f"{weight}_start"] = end - F.col(weight)
        bounds[f"{weight}_end"] = end
        bounds[f"{weight}_total"] = F.sum(weight).over(full_window)
    return lookup_join(
        partitioned, subtotals.withColumns(bounds).drop(*weights), [*by, "_slice"]
    )


def _add_cumulative_sums(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{weight}_through": F.col(f"{weight}_start") + F.sum(weight).over(window)
        for weight in weights
    }
    temp_cols = [
        f"{weight}_{bound}" for weight in weights for bound in ("start", "end")
    ]
    return df.withColumns(running_totals).drop("_slice", *temp_cols)


def add_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total (``w_through``) and group total (``w_total``) for each weight ``w``.

    ``order_by`` must be unique within a group.
    """
    return _add_cumulative_sums(
        _range_partition_with_offsets(df, by, order_by, weights), by, order_by, weights
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    probabilities: Mapping[str, float | Decimal],
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of ``value_col``, one column per entry of ``probabilities``.

    Spark's ``percentile`` holds all of a group's distinct values in one task. This counts rows per value
    first, then sorts only the few partitions that contain a target position. Groups with no non-null
    values are omitted.
    """
    counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("n"))
    )
    positions = {
        name: (F.col("n_total") - 1) * probability
        for name, probability in probabilities.items()
    }
    start = F.col("n_start")
    end = F.col("n_end")
    cumulative_count = F.col("n_through")
    has_quantile = reduce(
        or_,
        [
            (start <= F.ceil(position)) & (position < end)
            for position in positions.values()
        ],
    )
    ranked = _add_cumulative_sums(
        _range_partition_with_offsets(counts, by, [value_col], ["n"]).filter(
            has_quantile
        ),
        by,
        [value_col],
        ["n"],
    )

    def interpolate(position: Column) -> Column:
        lower = F.min(F.when(cumulative_count > F.floor(position), F.col(value_col)))
        upper = F.min(F.when(cumulative_count > F.ceil(position), F.col(value_col)))
        return lower + (upper - lower) * F.min(position % 1)

    return ranked.groupBy(*by).agg(
        *[interpolate(position).alias(name) for name, position in positions.items()]
    )
