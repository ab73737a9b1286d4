"""Tests for column statistics, using pandas as a reference."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reelhouse.operators import profiling
from tests.helpers import DAY_1, DAY_2, assert_same_rows, rows


@pytest.fixture
def measures():
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {"a": rng.lognormal(size=300), "b": rng.integers(0, 4, 300).astype(float)}
    )
    pdf["c"] = (pdf.a + pdf.b).round()
    return pdf.mask(rng.random(pdf.shape) < 0.2)


def test_numeric_summary_matches_pandas(spark, measures, like_a_cluster):
    summary_df = profiling.numeric_summary(
        spark.createDataFrame(measures).replace(np.nan, None), list(measures)
    )
    expected = [
        (name, *values.describe(), values.skew()) for name, values in measures.items()
    ]
    assert_same_rows(summary_df.collect(), expected)


def test_numeric_summary_handles_sparse_and_constant_columns(spark):
    df = spark.createDataFrame(
        [(0.1, 1.0, 7.0, None), (0.1, 3.0, None, None), (0.1, None, None, None)],
        "equal double, two double, one double, none double",
    )
    assert rows(
        profiling.numeric_summary(df, df.columns),
        "column_name",
        "std_dev",
        "q1",
        "skewness",
    ) == [
        ("equal", 0.0, 0.1, 0.0),
        ("none", None, None, None),
        ("one", None, 7.0, None),
        ("two", 2**0.5, 1.5, None),
    ]


def test_correlations_match_pandas(spark, measures, like_a_cluster):
    df = spark.createDataFrame(measures.reset_index()).replace(
        np.nan, None, ["a", "b", "c"]
    )
    pearson = measures.corr()
    spearman = measures.corr("spearman")
    expected = [
        (a, b, len(measures[[a, b]].dropna()), pearson[a][b], spearman[a][b])
        for a, b in ("ab", "ac", "bc")
    ]
    assert_same_rows(
        profiling.compute_correlations(df, list(measures), ["index"]).collect(),
        expected,
    )


def test_categorical_cardinality_and_length_thresholds_are_inclusive(spark):
    df = spark.range(100).selectExpr(
        "id % 5 AS five",
        "id % 6 AS six",
        "repeat('🎬', 50) AS short",
        "repeat('x', 51) AS long",
        "NULL AS empty",
    )
    categorical_df = profiling.cardinalities(
        profiling.value_counts(df, df.columns)
    ).where("categorical")
    assert rows(categorical_df, "column_name") == [("five",), ("short",)]


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    df = spark.createDataFrame(
        [("x", float(value)) for value in (-2, 1, 1, 1, 2, 2, 2, 5, 5.5)],
        ["of", "value"],
    )
    assert rows(profiling.find_outliers(df, ["of"])) == [("x", 5.5, -2.0, 5.0)]


def test_drift_counts_null_as_a_value(spark):
    df = spark.createDataFrame(
        [(DAY_1, "a"), (DAY_1, "b"), (DAY_2, "a"), (DAY_2, None)], ["day", "x"]
    )
    assert rows(profiling.compute_drift(df, ["x"], "day", {DAY_1: 2, DAY_2: 2})) == [
        (DAY_2, "x", DAY_1, 0.5, 0.5, 0, 0, 1)
    ]
