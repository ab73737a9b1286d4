"""Tests for rounding and overflow in sums, means and percentages."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from reelhouse.functions.measures import (
    positive_or_null,
    percent_half_even,
    rounded_mean,
    total,
)
from tests.helpers import evaluate


def test_mean_rounds_half_away_from_zero(spark):
    assert evaluate(
        spark, [0.1, 0.7, 2.215, None], rounded_mean(F.col("value"), 2), "double"
    ) == [1.01]


def test_mean_of_large_values_does_not_overflow(spark):
    assert evaluate(spark, [1e30, 1e30], rounded_mean(F.col("value"), 2), "double") == [
        1e30
    ]


def test_percentage_rounds_half_to_even(spark):
    assert evaluate(
        spark, [1, 3, 800], percent_half_even(F.col("value"), F.lit(800)), "long"
    ) == [0.12, 0.38, 100.0]


def test_total_of_positive_amounts_can_exceed_input_precision(spark):
    max_amount = Decimal("999999999999999999.99")
    amounts = [max_amount, max_amount, Decimal(-5), Decimal(0), None]
    assert evaluate(
        spark, amounts, total(positive_or_null("value")), "decimal(20,2)"
    ) == [2 * max_amount]
