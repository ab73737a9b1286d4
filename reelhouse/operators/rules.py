"""Data quality rule types. A new rule type only needs to define which values it accepts."""

from __future__ import annotations

from dataclasses import KW_ONLY, dataclass
from typing import Any, ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.readings import NUMBER, TEXT, FieldType


@dataclass(frozen=True)
class Rule:
    """A data quality expectation on a single column.

    The rule passes if the valid fraction of evaluated records is at least ``mostly``, or if there is nothing
    to evaluate. If the column is missing, a ``required`` rule fails and any other is skipped. Values are
    first parsed as ``kind``; unparseable values count as violations.
    """

    rule_id: int
    column: str
    _: KW_ONLY
    kind: FieldType = TEXT
    mostly: float = 1.0
    required: bool = False

    name: ClassVar[str]
    # Evaluation scope: the column's non-missing "values", all "rows", or "nothing".
    evaluates: ClassVar[str] = "values"

    def accepts(self, value: Column) -> Column:
        """Return whether a row is valid. ``value`` is null if missing or unparseable; a null result means invalid."""
        return F.isnotnull(value)


@dataclass(frozen=True)
class Exists(Rule):
    """Checks that the column exists in the table."""

    _: KW_ONLY
    required: bool = True

    name = "exists"
    evaluates = "nothing"


@dataclass(frozen=True)
class NotMissing(Rule):
    """Checks that every row has a value."""

    name = "not_missing"
    evaluates = "rows"


@dataclass(frozen=True)
class OfKind(Rule):
    """Checks that every value can be parsed as ``kind``."""

    name = "of_kind"


@dataclass(frozen=True)
class Unique(Rule):
    """Checks that values are unique within a group. All duplicates are violations, including the first occurrence."""

    name = "unique"


@dataclass(frozen=True)
class Between(Rule):
    """Checks that values are within inclusive bounds. ``None`` leaves that side unbounded."""

    low: Any = None
    high: Any = None
    _: KW_ONLY
    kind: FieldType = NUMBER

    name = "between"

    def accepts(self, value: Column) -> Column:
        return value.between(
            value if self.low is None else self.low,
            value if self.high is None else self.high,
        )


@dataclass(frozen=True)
class Matches(Rule):
    """Checks that values contain a regex match. Anchor the pattern to match the whole value."""

    pattern: str

    name = "matches"

    def accepts(self, value: Column) -> Column:
        return value.rlike(self.pattern)


@dataclass(frozen=True)
class OneOf(Rule):
    """Checks that each value exactly matches one of the ``allowed`` values."""

    allowed: tuple[Any, ...]

    name = "one_of"

    def accepts(self, value: Column) -> Column:
        return value.isin(*self.allowed)


@dataclass(frozen=True)
class Satisfies(Rule):
    """Checks that a SQL condition, which may reference other columns, holds for every row."""

    condition: str

    name = "satisfies"
    evaluates = "rows"

    def accepts(self, value: Column) -> Column:
        return F.expr(self.condition)
