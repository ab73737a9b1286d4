"""Suggest a validation suite by profiling historical runs."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from decimal import ROUND_CEILING, ROUND_FLOOR, Context, Decimal
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.columns import nested_literal
from reelhouse.functions.readings import (
    DATE,
    BOOLEAN,
    FIELD_TYPES,
    MISSING_TOKENS,
    NUMBER,
    TEXT,
    INTEGER,
    FieldType,
    as_text,
)
from reelhouse.model import FREE_TEXT_FIELDS, SOURCE_FIELDS
from reelhouse.operators.profiling import unpivot_columns
from reelhouse.operators.rules import Between, NotMissing, OfKind, OneOf, Rule
from reelhouse.operators.sketches import estimate_frequent_values
from reelhouse.operators.validation import Suite
from reelhouse.parallel import run_concurrently
from reelhouse.sources.lake import open_raw

# Minimum fraction of historical values that must satisfy a type or completeness rule for it to be suggested.
MIN_KIND_SHARE = 0.9
# Fraction trimmed from each tail so that historical outliers do not widen the suggested ranges.
TAIL_SHARE = 0.005
# Values with a frequency of at least MIN_VALUE_SHARE form an allowed set if together they reach MIN_COVERAGE.
MIN_VALUE_SHARE = 0.01
MIN_COVERAGE = 0.95

_RULE_DESCRIPTION_SCHEMA = """array<struct<
    rule_id: int, column_name: string, rule: string, kind: string, low: string, high: string, allowed: string
>>"""


def _collect_column_stats(values: DataFrame) -> list[Row]:
    """Collect each column's row count, parseable count per type, and tail percentiles of numbers and years."""
    value = F.col("value")
    kinds = (INTEGER, NUMBER, DATE, BOOLEAN)
    parsed = values.select(
        "column_name",
        value.alias(TEXT.name),
        *[kind.read(value).alias(kind.name) for kind in kinds],
    )
    tail_percentiles = [TAIL_SHARE, 1 - TAIL_SHARE]
    return (
        parsed.groupBy("column_name")
        .agg(
            F.count("*").alias("rows"),
            *[F.count(kind.name).alias(kind.name) for kind in (TEXT, *kinds)],
            F.percentile_approx(NUMBER.name, tail_percentiles).alias("numbers"),
            F.percentile_approx(F.year(DATE.name), tail_percentiles).alias("years"),
        )
        .collect()
    )


def _infer_kind(stats: Row) -> FieldType:
    # Treat a few fractional values among integers as bad data; many indicate a continuous measure.
    kinds = (
        (INTEGER, NUMBER, DATE, BOOLEAN)
        if stats.whole >= 0.98 * stats.number
        else (NUMBER, DATE, BOOLEAN)
    )
    return next(
        (kind for kind in kinds if stats[kind.name] >= MIN_KIND_SHARE * stats.text > 0),
        TEXT,
    )


def _round_to_two_significant_digits(number: float, direction: str) -> float:
    return float(
        Context(prec=2, rounding=direction).create_decimal(Decimal(repr(number)))
    )


def _suggest_column_rules(
    stats: Row, common: dict[str, int], is_key: bool
) -> Iterator[Rule]:
    column = stats.column_name
    kind = _infer_kind(stats)
    if stats.text >= MIN_KIND_SHARE * stats.rows:
        yield NotMissing(0, column)
    if kind is not TEXT:
        yield OfKind(0, column, kind=kind)
    if kind in (INTEGER, NUMBER) and not is_key:
        low, high = stats.numbers
        yield Between(
            0,
            column,
            _round_to_two_significant_digits(low, ROUND_FLOOR),
            _round_to_two_significant_digits(high, ROUND_CEILING),
        )
    if kind is DATE:
        first_year, last_year = stats.years
        yield Between(
            0, column, dt.date(first_year, 1, 1), dt.date(last_year, 12, 31), kind=DATE
        )
    if kind is TEXT and sum(common.values()) >= MIN_COVERAGE * stats.text > 0:
        yield OneOf(0, column, tuple(sorted(common)))


def suggest_rules(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    free_text: Sequence[str] = (),
) -> list[Rule]:
    """Suggest completeness, type, range and allowed-value rules that fit nearly all values in the string ``columns``.

    ``keys`` get no range rule because they keep increasing; ``free_text`` columns get no allowed-value rule.
    Only a few statistics per column are collected to the driver.
    """

    def unpivot_as_text(column_names: Sequence[str]) -> DataFrame:
        return unpivot_columns(rows, column_names, "string", []).withColumn(
            "value", as_text(F.col("value"))
        )

    candidate_values = unpivot_as_text(
        [name for name in columns if name not in free_text]
    )
    column_stats, frequent_values = run_concurrently(
        rows.sparkSession,
        [
            lambda: _collect_column_stats(unpivot_as_text(columns)),
            estimate_frequent_values(
                candidate_values, ["column_name"], MIN_VALUE_SHARE, MIN_VALUE_SHARE / 10
            ).collect,
        ],
    )
    value_counts = defaultdict(dict)
    for row in frequent_values:
        value_counts[row.column_name][row.item] = row.estimated_rows
    sorted_stats = sorted(
        column_stats, key=lambda stats: list(columns).index(stats.column_name)
    )
    rules = chain(
        *[
            _suggest_column_rules(
                stats, value_counts[stats.column_name], stats.column_name in keys
            )
            for stats in sorted_stats
        ]
    )
    return [
        replace(rule, rule_id=rule_id) for rule_id, rule in enumerate(rules, start=1)
    ]


def backtest(
    rules: Sequence[Rule], rows: DataFrame, holdout_ts: dt.datetime | None
) -> DataFrame:
    """Calibrate each rule's ``required_share`` on the runs in ``rows`` and evaluate the runs against it.

    The threshold is the 25th percentile of historical pass rates, minus one percentage point of tolerance
    unless that rate is 100%. The run at ``holdout_ts`` is excluded from calibration.
    """
    results = Suite("suggested", tuple(rules), MISSING_TOKENS).evaluate(
        rows, ["run_ts"]
    )
    pass_rate = F.coalesce(1 - F.col("unexpected_pct") / 100, F.lit(1.0))
    is_past = ~F.equal_null(
        "run_ts", F.lit(holdout_ts and holdout_ts.isoformat()).cast("timestamp_ntz")
    )
    pass_rates = results.select(
        "rule_id",
        F.when(is_past, pass_rate).alias("past"),
        F.when(~is_past, pass_rate).alias("held_out"),
    )
    rule_window = Window.partitionBy("rule_id")
    baseline = F.percentile_approx("past", 0.25).over(rule_window)
    threshold = F.when(baseline == 1, 1.0).otherwise(
        F.greatest(F.floor(baseline * 100) - 1, F.lit(0)) / 100
    )
    return (
        pass_rates.withColumn("required_share", threshold)
        .groupBy("rule_id", "required_share")
        .agg(
            F.count("past").alias("past_runs"),
            F.expr("count_if(past >= required_share)").alias("past_runs_passed"),
            F.expr("bool_and(held_out >= required_share)").alias("held_out_run_passes"),
        )
    )


def _describe_rule(rule: Rule) -> dict:
    description = {
        "rule_id": rule.rule_id,
        "column_name": rule.column,
        "rule": rule.name,
        "kind": rule.kind.name,
    }
    if isinstance(rule, Between):
        description |= {"low": str(rule.low), "high": str(rule.high)}
    if isinstance(rule, OneOf):
        description["allowed"] = json.dumps(rule.allowed, ensure_ascii=False)
    return description


def validation_rule_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Infer rules from the raw runs, holding out the latest run for testing. Return one row per proposed rule.

    After review, pass the accepted rows to :func:`build_suite_from_proposals` to get a runnable suite.
    """
    raw = open_raw(spark, folder)
    first_run_ts, last_run_ts = raw.agg(F.min("run_ts"), F.max("run_ts")).first()
    holdout_ts = last_run_ts if last_run_ts != first_run_ts else None
    past_runs = (
        raw.filter(f"run_ts < TIMESTAMP_NTZ '{holdout_ts}'") if holdout_ts else raw
    )
    rules = suggest_rules(
        past_runs, list(SOURCE_FIELDS), keys=["id"], free_text=FREE_TEXT_FIELDS
    ) or [NotMissing(1, "id")]
    description = F.element_at(
        nested_literal(
            [_describe_rule(rule) for rule in rules], _RULE_DESCRIPTION_SCHEMA
        ),
        F.col("rule_id"),
    )
    results = backtest(rules, raw, holdout_ts)
    return results.select(description.alias("described"), *results.columns[1:]).select(
        "described.*", *results.columns[1:]
    )


def build_suite_from_proposals(name: str, proposals: Iterable[Row]) -> Suite:
    """Build a suite from rows returned by :func:`validation_rule_suggestion`."""

    def build_rule(row: Row) -> Rule:
        settings = {"kind": FIELD_TYPES[row.kind], "mostly": row.required_share}
        if row.rule == Between.name:
            parse_bound = dt.date.fromisoformat if row.kind == DATE.name else float
            return Between(
                row.rule_id,
                row.column_name,
                parse_bound(row.low),
                parse_bound(row.high),
                **settings,
            )
        if row.rule == OneOf.name:
            return OneOf(
                row.rule_id, row.column_name, tuple(json.loads(row.allowed)), **settings
            )
        return {NotMissing.name: NotMissing, OfKind.name: OfKind}[row.rule](
            row.rule_id, row.column_name, **settings
        )

    return Suite(name, tuple(map(build_rule, proposals)), MISSING_TOKENS)
