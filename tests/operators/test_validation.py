"""Tests for validation rules and suites."""

from __future__ import annotations

import datetime as dt

import pytest

from reelhouse.functions.readings import DATE, NUMBER, INTEGER
from reelhouse.operators.rules import (
    Between,
    Exists,
    Matches,
    NotMissing,
    OfKind,
    OneOf,
    Satisfies,
    Unique,
)
from reelhouse.operators.validation import Suite
from tests.helpers import rows

RESULT_FIELDS = ("rule_id", "evaluated", "unexpected", "success")


def column(spark, values, sql_type="string"):
    return spark.createDataFrame(list(enumerate(values)), f"line int, x {sql_type}")


def test_all_rule_types_on_string_column(spark):
    df = column(spark, ["1", "1.0", "2", "-1", "2.5", "ab", "NA", None])
    rules = (
        Exists(1, "x"),
        NotMissing(2, "x"),
        Unique(3, "x", kind=INTEGER),
        OfKind(4, "x", kind=NUMBER),
        Between(5, "x", 1, 2),
        Between(6, "x", low=-1),
        Matches(7, "x", r"\d"),
        OneOf(8, "x", ("1", "AB")),
        Satisfies(9, "x", "length(x) = 1"),
    )
    suite = Suite("all", rules, ("NA",))
    results = rows(suite.evaluate(df), *RESULT_FIELDS)
    assert results == [
        (1, 0, 0, True),
        (2, 8, 2, False),
        (3, 6, 4, False),
        (4, 6, 1, False),
        (5, 6, 3, False),
        (6, 6, 1, False),
        (7, 6, 1, False),
        (8, 6, 5, False),
        (9, 8, 6, False),
    ]
    violation_counts_df = (
        suite.inspect(df, keep=["line"]).offenders().groupBy("rule_id").count()
    )
    assert rows(violation_counts_df) == [
        (rule_id, unexpected) for rule_id, _, unexpected, _ in results[1:]
    ]


def test_rules_on_typed_columns(spark):
    numeric_suite = Suite(
        "numbers",
        (NotMissing(1, "x"), Between(2, "x", high=1), OfKind(3, "x", kind=INTEGER)),
    )
    assert rows(
        numeric_suite.evaluate(column(spark, [1.0, 1.5, float("nan")], "double")),
        *RESULT_FIELDS,
    ) == [
        (1, 3, 1, False),
        (2, 2, 1, False),
        (3, 2, 1, False),
    ]
    day = dt.date(2020, 1, 1)
    date_suite = Suite("dates", (Between(1, "x", day, day, kind=DATE),))
    assert rows(
        date_suite.evaluate(column(spark, [day, None], "date")), *RESULT_FIELDS
    ) == [(1, 1, 0, True)]


def test_pass_rate_threshold_is_inclusive_and_exact(spark):
    df = spark.range(300).selectExpr(
        "id DIV 100 AS run", "IF(id < 200, IF(id % 100 <= run + 6, -1, 0), NULL) AS x"
    )
    results_df = Suite("share", (Between(1, "x", low=0, mostly=0.93),)).evaluate(
        df, ["run"]
    )
    assert rows(results_df, "run", "unexpected", "success") == [
        (0, 7, True),
        (1, 8, False),
        (2, 0, True),
    ]


def test_empty_table_passes_validation(spark):
    suite = Suite("empty", (NotMissing(1, "x"), Unique(2, "x")))
    assert rows(suite.evaluate(column(spark, [])), *RESULT_FIELDS) == [
        (1, 0, 0, True),
        (2, 0, 0, True),
    ]


def test_suite_rejects_duplicate_rule_ids():
    with pytest.raises(ValueError, match="id of its own"):
        Suite("twice", (Exists(1, "a"), Exists(1, "b")))
