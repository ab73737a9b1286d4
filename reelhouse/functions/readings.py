"""Strict parsers that convert raw strings to typed values.

Spark's lenient casts hide invalid data: ``1d`` is accepted as a double, ``yes`` as a boolean and
``2010-07-15 junk`` as a date. These parsers validate the format first and return null for invalid input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
)

from reelhouse.functions.columns import nested_literal, evaluate_once

# Null markers written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

ISO_DATE = "yyyy-MM-dd"

_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_SHORT_INTEGER_PATTERN = r"\A-?\d{1,18}\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_TRUE_PATTERN = r"\A(?i:true|1|1\.0)\z"
_FALSE_PATTERN = r"\A(?i:false|0|0\.0)\z"


def is_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Check whether the string is null or exactly matches one of ``tokens``."""
    return F.coalesce(F.array_contains(nested_literal(tokens), text), F.lit(True))


def as_text(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return the string unchanged, or null if it is missing. Whitespace-only strings do not count as missing."""
    return F.when(~F.array_contains(nested_literal(tokens), text), text)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def as_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def _as_decimal(text: Column, sql_type: str) -> Column:
    # Check for extreme exponents as a double first: rescaling 1e-999999999 as an exact decimal would hang.
    bounded = evaluate_once(
        F.abs(text.try_cast("double")),
        lambda x: F.when(x < 1e-3, "0").when(x < 1e19, text),
    )
    return F.when(text.rlike(_NUMBER_PATTERN), bounded.try_cast(sql_type))


def _significant_digits(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))


def as_whole(text: Column) -> Column:
    """Parse a number whose exact value is a 64-bit integer, such as ``12``, ``012``, ``12.0`` or ``1e3``."""

    def keep_if_lossless(rounded: Column) -> Column:
        return F.when(
            _significant_digits(text) == _significant_digits(rounded.cast("string")),
            rounded,
        )

    decimal_value = evaluate_once(_as_decimal(text, "decimal(20,0)"), keep_if_lossless)
    return F.when(text.rlike(_SHORT_INTEGER_PATTERN), text.try_cast("long")).otherwise(
        decimal_value.try_cast("long")
    )


def as_amount(text: Column) -> Column:
    """Parse a monetary amount to two decimal places, rounding half away from zero. Returns null on overflow."""
    return _as_decimal(text, "decimal(20,2)")


def as_date(text: Column, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse a valid date in the years 1 to 9999, using the first of ``formats`` that round-trips exactly."""

    def parse_with_format(pattern: str) -> Column:
        if pattern == ISO_DATE:
            return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
        return evaluate_once(
            F.try_to_date(text, pattern),
            lambda date: F.when(
                F.year(date).between(1, 9999) & (F.date_format(date, pattern) == text),
                date,
            ),
        )

    return F.coalesce(*map(parse_with_format, formats))


def as_flag(text: Column) -> Column:
    """Parse a boolean from ``true`` or ``false`` (case-insensitive), ``1``, ``0``, ``1.0`` or ``0.0``."""
    return F.when(text.rlike(_FALSE_PATTERN), False).when(
        text.rlike(_TRUE_PATTERN), True
    )


@dataclass(frozen=True)
class FieldType:
    """A logical field type, with its string parser and the native Spark types that need no parsing."""

    name: str
    sql_type: str
    read: Callable[[Column], Column]
    native: type[DataType]


TEXT = FieldType("text", "string", as_text, StringType)
NUMBER = FieldType("number", "double", as_number, NumericType)
INTEGER = FieldType("whole", "bigint", as_whole, IntegralType)
AMOUNT = FieldType("amount", "decimal(20,2)", as_amount, DecimalType)
DATE = FieldType("date", "date", as_date, DateType)
BOOLEAN = FieldType("flag", "boolean", as_flag, BooleanType)

FIELD_TYPES = {
    field_type.name: field_type
    for field_type in (TEXT, NUMBER, INTEGER, AMOUNT, DATE, BOOLEAN)
}
