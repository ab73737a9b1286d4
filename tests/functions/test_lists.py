"""Tests for extracting names from list fields. The malformed lists are synthetic."""

from __future__ import annotations

import json
import sys

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from reelhouse.functions.lists import WHITE_SPACE, list_names, extract_names
from tests.helpers import evaluate

CASES = {
    None: [],
    " \t\u3000": [],
    ", ,": [],
    "Action, Drama": ["Action", "Drama"],
    "A ,, A": ["A", "A"],
    "\x1cA  B\u00a0,\nC\nD": ["A  B", "C\nD"],
    "Acme, Inc.": ["Acme", "Inc."],
    "1984": ["1984"],
    '"A, B"': ['"A', 'B"'],
    '["Acme, Inc."]': ["Acme, Inc."],
    " ['A', ' B '] ": ["A", "B"],
    "[{'id': 1, 'name': 'A'}]": ["A"],
    '["A", 1, null, {"name": "B"}, {"name": 5}, {"Name": "C"}, ["D"]]': ["A", "B"],
    '["\\u00e9", "a\\\\b"]': ["é", "a\\b"],
    '{"name": "A, B"}': ["A, B"],
    '{"name": ""}': [],
    '{"name": null}': ['{"name": null}'],
    '{"id": 1}': ['{"id": 1}'],
    "[]": ["[]"],
    '[" "]': ['[" "]'],
    "[1, 2]": ["[1", "2]"],
    '["A",]': ['["A"', "]"],
    '["Bob\'s", "X"]': ['["Bob\'s"', '"X"]'],
    '["A"] x': ['["A"] x'],
    '["A"], ["B"]': ['["A"]', '["B"]'],
    '["A"]]': ['["A"]]'],
}

NAMES = (
    st.text(st.characters(codec="utf-8", exclude_characters="',[{"), min_size=1)
    .map(str.strip)
    .filter(bool)
)


def test_parses_known_cases(spark):
    assert (
        dict(zip(CASES, evaluate(spark, list(CASES), list_names(F.col("value")))))
        == CASES
    )


def test_whitespace_matches_python_isspace():
    assert set(WHITE_SPACE) == {
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    }


@given(st.lists(st.lists(NAMES, min_size=1, max_size=4), min_size=25, max_size=25))
def test_names_round_trip_through_every_encoding(spark, name_lists):
    encoders = (
        ", ".join,
        json.dumps,
        lambda names: json.dumps([{"id": 1, "name": name} for name in names]),
    )
    texts = [encode(names) for encode in encoders for names in name_lists]
    assert evaluate(spark, texts, list_names(F.col("value"))) == name_lists * len(
        encoders
    )


def test_parses_long_list_without_truncation(spark):
    names = [f"Studio {i}" for i in range(20_000)]
    assert evaluate(
        spark, [", ".join(names), json.dumps(names)], list_names(F.col("value"))
    ) == [names, names]


@pytest.mark.parametrize(
    ("sql_type", "value", "names"),
    [
        ("array<string>", [" a, b ", None, " ", "[]"], ["a, b", "[]"]),
        (
            "array<struct<id: int, name: string>>",
            [(1, "A"), None, (2, None), (3, "A")],
            ["A", "A"],
        ),
        ("array<map<string, string>>", [{"name": "A"}, {"id": "2"}], ["A"]),
        ("struct<name: string>", (" A",), ["A"]),
        ("struct<name: int>", (5,), []),
        ("int", 5, []),
    ],
)
def test_structured_values_are_stripped_but_never_split(spark, sql_type, value, names):
    names_expr = extract_names(F.col("value"), DataType.fromDDL(sql_type))
    assert evaluate(spark, [value, None], names_expr, sql_type) == [names, []]
