"""Sums, means and percentages that are deterministic regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"


def positive_or_null(col_name: str) -> Column:
    """Return the measure if positive, else null. The catalogue uses 0 for an unknown amount or rating."""
    measure = F.col(col_name)
    return F.when(measure > 0, measure)


def total(amount: Column | str) -> Column:
    """Sum an amount exactly, using a decimal type wide enough to avoid overflow."""
    return F.sum(
        (F.col(amount) if isinstance(amount, str) else amount).cast(TOTAL_TYPE)
    )


def partial_mean(value: Column) -> Column:
    """Aggregate the counts and sums for a mean of doubles. Combine groups with :func:`merge_partial_means`."""
    decimal_value = value.try_cast("decimal(28,18)")
    return F.struct(
        F.count(value).alias("values"),
        F.count(decimal_value).alias("exact_values"),
        F.try_sum(decimal_value).alias("exact_sum"),
        F.sum(value).alias("sum"),
    )


def merge_partial_means(partial: Column) -> Column:
    """Merge :func:`partial_mean` aggregates. Groups whose exact sum overflowed add nothing to ``exact_values``."""
    return F.struct(
        F.sum(partial["values"]).alias("values"),
        F.sum(F.when(F.isnotnull(partial["exact_sum"]), partial["exact_values"])).alias(
            "exact_values"
        ),
        F.try_sum(partial["exact_sum"]).alias("exact_sum"),
        F.sum(partial["sum"]).alias("sum"),
    )


def finalize_mean(partial: Column, scale: int) -> Column:
    """Compute the mean from a :func:`partial_mean` aggregate, rounding half away from zero.

    Uses decimal arithmetic, because with a floating-point sum the rounding of ties would depend on row order.
    Falls back to floating point only when the values overflow the decimal type.
    """
    exact, approx = (
        F.round(F.try_divide(partial[name], partial["values"]), scale)
        for name in ("exact_sum", "sum")
    )
    return F.coalesce(
        F.when(partial["exact_values"] == partial["values"], exact.cast("double")),
        approx,
    )


def rounded_mean(value: Column, scale: int) -> Column:
    """Compute the mean of doubles, rounded as in :func:`finalize_mean`."""
    return finalize_mean(partial_mean(value), scale)


def percent_half_even(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half-even to two places; null if ``denominator`` is 0."""
    ratio = F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(18,0)")
    )
    return (F.bround(ratio, 4) * 100).cast("double")
