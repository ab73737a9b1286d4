"""Tests for validation suites inferred from historical runs, using synthetic data quality issues."""

from __future__ import annotations

import json

from reelhouse.quality.suggestion import (
    build_suite_from_proposals,
    validation_rule_suggestion,
)
from reelhouse.sources.lake import open_raw
from tests.helpers import DAY_1, DAY_2, DAY_3, at, write_extracts, rows


def make_raw_run(day, **overrides) -> list[dict]:
    movies = [
        {
            "run_ts": at(day),
            "id": str(day.day * 1000 + index),
            "title": "Same title",
            "status": ["Released", "Planned"][index % 2],
            "runtime": str(60 + index % 61),
            "release_date": f"{1990 + index % 20}-06-01",
            "tagline": None if index % 2 else "Sometimes",
            **overrides,
        }
        for index in range(400)
    ]
    movies[0] |= {
        "runtime": "99999",
        "status": "Shelved",
        "release_date": "soon",
        "title": "NA",
    }
    return movies


def test_suggested_rules_fit_historical_runs_and_detect_drift(spark, tmp_path):
    folder = write_extracts(
        tmp_path,
        raw_movies=[
            *make_raw_run(DAY_1),
            *make_raw_run(DAY_2),
            *make_raw_run(DAY_3, runtime="5400"),
        ],
    )
    proposals = validation_rule_suggestion(spark, folder).collect()
    rules = {(row.column_name, row.rule): row for row in proposals}

    assert (rules["runtime", "between"].low, rules["runtime", "between"].high) == (
        "60.0",
        "120.0",
    )
    assert (
        rules["release_date", "between"].low,
        rules["release_date", "between"].high,
    ) == ("1990-01-01", "2009-12-31")
    assert json.loads(rules["status", "one_of"].allowed) == ["Planned", "Released"]
    assert (rules["id", "of_kind"].kind, rules["id", "of_kind"].required_share) == (
        "whole",
        1,
    )
    assert not {
        ("id", "between"),
        ("title", "one_of"),
        ("tagline", "not_missing"),
    } & set(rules)
    assert [key for key, row in rules.items() if not row.held_out_run_passes] == [
        ("runtime", "between")
    ]

    results_df = build_suite_from_proposals("learned", proposals).evaluate(
        open_raw(spark, folder), ["run_ts"]
    )
    assert rows(results_df.filter("NOT success"), "run_ts", "column_name") == [
        (at(DAY_3), "runtime")
    ]
