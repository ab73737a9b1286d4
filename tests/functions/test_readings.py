"""Tests for parsing raw strings into typed values."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.functions import readings
from tests.helpers import evaluate

CASES = {
    "text": {
        None: None,
        "": None,
        "None": None,
        "#N/A N/A": None,
        " ": " ",
        " NA": " NA",
        "none": "none",
        "[]": "[]",
    },
    "number": {
        "7.5": 7.5,
        " 5. ": 5.0,
        ".5": 0.5,
        "-1E-2": -0.01,
        "+3": 3.0,
        **dict.fromkeys(
            [
                "7,5",
                "1d",
                "1f",
                "inf",
                "NaN",
                "0x1A",
                "1e400",
                ".",
                "1e",
                "\t1",
                "1\n",
                "９",
            ]
        ),
    },
    "whole": {
        "12": 12,
        "012": 12,
        "12.0": 12,
        "1e3": 1000,
        "1200e-2": 12,
        "-0.0": 0,
        "0e999": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9007199254740993.0": 2**53 + 1,
        **dict.fromkeys(
            [
                "12.5",
                "1,000",
                "9223372036854775808",
                "1e-999999999",
                "1." + "0" * 50 + "1",
            ]
        ),
    },
    "amount": {
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.0049": 0,
        "1e-999999999": 0,
        "1.5e3": 1500,
        "999999999999999999.994": Decimal("999999999999999999.99"),
        **dict.fromkeys(["999999999999999999.995", "1e30", "$5"]),
    },
    "date": {
        "2010-07-15": dt.date(2010, 7, 15),
        "0001-01-01": dt.date.min,
        "1582-10-10": dt.date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2010-02-30",
                "2010-7-5",
                "2010-07-15 junk",
                " 2010-07-15",
                "0000-01-01",
                "2010",
            ]
        ),
    },
    "flag": {
        "True": True,
        "fALSE": False,
        "1": True,
        "0.0": False,
        **dict.fromkeys(["yes", "t", " True", "1.00", "true\n", "falſe"]),
    },
}

NUMBER_TEXTS = st.from_regex(r"\A[+-]?[0-9]{1,20}(\.[05]{0,4})?(e-?[0-9])?\Z")


@pytest.mark.parametrize("kind", CASES)
def test_parses_known_cases(spark, kind):
    texts = list(CASES[kind])
    assert (
        dict(
            zip(
                texts,
                evaluate(spark, texts, readings.FIELD_TYPES[kind].read(F.col("value"))),
            )
        )
        == CASES[kind]
    )


def test_missing_tokens_parse_as_null_for_every_type(spark):
    parse_expr = F.struct(
        *[
            field_type.read(F.col("value"))
            for field_type in readings.FIELD_TYPES.values()
        ]
    )
    assert {
        value
        for row in evaluate(spark, readings.MISSING_TOKENS, parse_expr)
        for value in row
    } == {None}


def test_supports_custom_missing_tokens(spark):
    parse_expr = readings.as_text(F.col("value"), (*readings.MISSING_TOKENS, "[]"))
    assert evaluate(spark, ["[]", "[ ]"], parse_expr) == [None, "[ ]"]


@given(st.lists(NUMBER_TEXTS, min_size=60, max_size=60))
def test_integer_and_amount_parsers_match_decimal_arithmetic(spark, texts):
    def compute_expected(text: str) -> tuple:
        number = Decimal(text)
        rounded = number.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=60))
        is_bigint = number == int(number) and -(2**63) <= number < 2**63
        return int(number) if is_bigint else None, (
            rounded if -(10**18) < rounded < 10**18 else None
        )

    parse_expr = F.struct(
        readings.as_whole(F.col("value")), readings.as_amount(F.col("value"))
    )
    assert [tuple(row) for row in evaluate(spark, texts, parse_expr)] == [
        compute_expected(text) for text in texts
    ]


def test_custom_date_formats_are_parsed_strictly(spark):
    cases = {
        "04/07/2003": dt.date(2003, 7, 4),
        "2003-07-05": dt.date(2003, 7, 5),
        "01/01/0001": dt.date.min,
        "10/10/1582": dt.date(1582, 10, 10),
        **dict.fromkeys(
            [
                "4/7/2003",
                "31/04/2003",
                "04/07/03",
                "04/07/2003 ",
                "01/01/0000",
                "01/01/+10000",
                None,
            ]
        ),
    }
    parse_expr = readings.as_date(F.col("value"), ["yyyy-MM-dd", "dd/MM/yyyy"])
    assert evaluate(spark, list(cases), parse_expr) == list(cases.values())
