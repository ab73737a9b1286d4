"""Suites of data-quality rules, evaluated for any number of groups in one aggregation.

A :class:`Suite` supports both raw string columns and typed columns. It reports violations without filtering rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from reelhouse.functions.columns import nested_literal, quoted
from reelhouse.functions.readings import FieldType, is_missing
from reelhouse.operators.joins import lookup_join, union_all
from reelhouse.operators.rules import Rule, Unique
from reelhouse.storage import stage

_RULE_METADATA_SCHEMA = "array<struct<rule_id: int, rule: string, column_name: string, mostly: decimal(10,9), required: boolean>>"


@dataclass(frozen=True)
class Suite:
    """A named list of rules. In string columns, both nulls and ``missing_tokens`` count as missing."""

    name: str
    rules: tuple[Rule, ...]
    missing_tokens: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.rules or len({rule.rule_id for rule in self.rules}) != len(
            self.rules
        ):
            raise ValueError(
                f"Suite {self.name!r} needs at least one rule, each with an id of its own"
            )

    @property
    def columns(self) -> list[str]:
        """The distinct columns that the rules validate."""
        return list(dict.fromkeys(rule.column for rule in self.rules))

    def only(self, rule_ids: Sequence[int]) -> Suite:
        """Return a copy of the suite restricted to ``rule_ids``."""
        return replace(
            self, rules=tuple(rule for rule in self.rules if rule.rule_id in rule_ids)
        )

    def inspect(
        self, df: DataFrame, by: Sequence[str] = (), keep: Sequence[str] = ()
    ) -> RuleEvaluation:
        """Apply every rule to every row. ``by`` lists the grouping columns and ``keep`` the row identifier columns.

        Each column's missing-value check and type conversions are computed once and shared between rules.
        """
        column_types = {field.name: field.dataType for field in df.schema}
        sources = {
            name: _SourceColumn(name, column_types.get(name), self.missing_tokens)
            for name in self.columns
        }
        column_index = self.columns.index
        rules_by_alias = {
            f"_{rule.kind.name}_{column_index(rule.column)}": rule
            for rule in self.rules
        }
        parsed_df = df.withColumns(
            {
                **{
                    f"_present_{column_index(name)}": source.present
                    for name, source in sources.items()
                },
                **{
                    alias: sources[rule.column].read_as(rule.kind)
                    for alias, rule in rules_by_alias.items()
                },
            }
        )

        check_columns = {}
        for index, rule in enumerate(self.rules):
            value = F.col(f"_{rule.kind.name}_{column_index(rule.column)}")
            scopes = {
                "values": f"_present_{column_index(rule.column)}",
                "rows": "true",
                "nothing": "false",
            }
            is_evaluated = F.expr(
                scopes[rule.evaluates if rule.column in column_types else "nothing"]
            )
            check_columns[f"_sound_{index}"] = F.when(
                is_evaluated, F.equal_null(rule.accepts(value), F.lit(True))
            )
            if isinstance(rule, Unique):
                check_columns[f"_key_{index}"] = value
        # Keep a raw value only if it may need to be reported as a violation.
        raw_value_exprs = [
            f"IF({isinstance(rule, Unique)} OR NOT _sound_{index}, {sources[rule.column].text}, NULL) AS _text_{index}"
            for index, rule in enumerate(self.rules)
        ]
        checked_df = parsed_df.withColumns(check_columns).selectExpr(
            *map(quoted, [*by, *keep]), *check_columns, *raw_value_exprs
        )
        return RuleEvaluation(
            self.rules, checked_df, tuple(by), tuple(keep), tuple(column_types)
        )

    def evaluate(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return one result per group and rule; see :meth:`RuleEvaluation.results`."""
        return self.inspect(df, by).results()


class _SourceColumn:
    """A column of the table being validated. ``data_type`` is ``None`` if the column is not in the schema."""

    def __init__(
        self, name: str, data_type: DataType | None, missing_tokens: Sequence[str]
    ):
        self.text = f"string({quoted(name) if data_type else 'NULL'})"
        self._column = F.col(quoted(name)) if data_type else F.expr(self.text)
        self._type = data_type or StringType()
        if isinstance(self._type, StringType):
            self.present = ~is_missing(self._column, missing_tokens)
        elif isinstance(self._type, (FloatType, DoubleType)):
            self.present = self._column.isNotNull() & ~F.isnan(self._column)
        else:
            self.present = self._column.isNotNull()

    def read_as(self, field_type: FieldType) -> Column:
        value = (
            self._column
            if isinstance(self._type, field_type.native)
            else field_type.read(F.expr(self.text))
        )
        return F.when(self.present, value)


@dataclass(frozen=True)
class RuleEvaluation:
    """Row-level outcomes of each rule, used to derive aggregate results and violations.

    For the rule at index ``n``, ``marks`` has a pass/fail flag ``_sound_n``, which is null for rows the rule skips.
    """

    rules: tuple[Rule, ...]
    marks: DataFrame
    by: tuple[str, ...]
    keep: tuple[str, ...]
    table_columns: tuple[str, ...]

    def staged(self) -> RuleEvaluation:
        """Materialize ``marks``. Use this when the input is expensive to read or is queried more than once."""
        return replace(self, marks=stage(self.marks, "findings"))

    def results(self, layouts: DataFrame | None = None) -> DataFrame:
        """Return one result per group and applicable rule.

        The output has ``rule_id``, ``rule``, ``column_name``, ``mostly``, ``row_count``, ``evaluated``,
        ``unexpected``, ``unexpected_pct`` and ``success``. When groups have different schemas, as
        source files can, ``layouts`` lists every group with its column names in ``header``. Empty
        groups are then evaluated too.
        """
        count_dfs = [self._per_rule(self.tally())]
        for index in self._unique_places():
            duplicates = self._repeated_keys(index).groupBy(*self.by)
            count_dfs.append(
                duplicates.agg(
                    F.lit(index).alias("_place"), F.sum("_copies").alias("unexpected")
                )
            )
        header = nested_literal(self.table_columns)
        if layouts is not None:
            count_dfs.append(
                layouts.selectExpr(
                    *self.by,
                    f"explode(sequence(0, {len(self.rules) - 1})) _place",
                    "header",
                )
            )
            header = F.max("header")
        totals = [
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("row_count", "evaluated", "unexpected")
        ]
        return self._verdicts(
            union_all(count_dfs)
            .groupBy(*self.by, "_place")
            .agg(*totals, header.alias("header"))
        )

    def tally(self) -> DataFrame:
        """Return one row of counts per group, covering only the row-level check of each rule.

        This is a single aggregation with small, fixed state, so it also works on a streaming DataFrame.
        """
        return self.marks.groupBy(*self.by).agg(
            F.count("*").alias("row_count"),
            F.expr(f"array({self._each('count(_sound_{0})')}) AS evaluated"),
            F.expr(f"array({self._each('count_if(NOT _sound_{0})')}) AS unexpected"),
        )

    def results_from(self, counts_df: DataFrame) -> DataFrame:
        """Compute rule results from the counts returned by :meth:`tally`."""
        return self._verdicts(
            self._per_rule(counts_df).withColumn(
                "header", nested_literal(self.table_columns)
            )
        )

    def failed_rules(self) -> DataFrame:
        """Return each row with the sorted ids of its ``failed_rules``, excluding duplicate-key violations."""
        failed_rules_expr = f"sort_array(array_compact(array({self._each('IF(NOT _sound_{0}, {1}, NULL)')}))) AS failed_rules"
        return self.marks.selectExpr(
            *map(quoted, (*self.by, *self.keep)), failed_rules_expr
        )

    def offenders(self) -> DataFrame:
        """Return one row per input row and violated rule, even if the rule meets its ``mostly`` threshold.

        The output has the ``by`` and ``keep`` columns, ``rule_id``, ``column_name`` and the original ``raw_value``.
        """
        id_columns = [*self.by, *self.keep]
        # Filtering on all the flags would also work, but Spark's planning time doubles with every rule.
        violations_sql = self._each(
            "IF(NOT _sound_{0}, struct({0} AS _place, _text_{0} AS raw_value), NULL)"
        )
        violation_dfs = [
            self.marks.selectExpr(
                *id_columns, f"inline(array_compact(array({violations_sql})))"
            )
        ]
        for index in self._unique_places():
            duplicates_df = lookup_join(
                self.marks,
                self._repeated_keys(index),
                [*self.by, f"_key_{index}"],
                "left_semi",
            )
            violation_dfs.append(
                duplicates_df.selectExpr(
                    *id_columns, f"{index} AS _place", f"_text_{index} AS raw_value"
                )
            )
        return self._described(union_all(violation_dfs)).select(
            *id_columns, "rule_id", "column_name", "raw_value"
        )

    def _each(self, template: str) -> str:
        """Render ``template`` per rule as a comma-separated SQL list. ``{0}`` is the rule's index, ``{1}`` its id."""
        return ", ".join(
            template.format(index, rule.rule_id)
            for index, rule in enumerate(self.rules)
        )

    def _unique_places(self) -> list[int]:
        return [
            index for index, rule in enumerate(self.rules) if isinstance(rule, Unique)
        ]

    def _repeated_keys(self, index: int) -> DataFrame:
        key = f"_key_{index}"
        return (
            self.marks.groupBy(*self.by, key)
            .agg(F.count(key).alias("_copies"))
            .filter("_copies > 1")
        )

    def _per_rule(self, counts_df: DataFrame) -> DataFrame:
        exploded_df = counts_df.selectExpr(
            *self.by,
            "row_count",
            "unexpected",
            "posexplode(evaluated) AS (_place, evaluated)",
        )
        return exploded_df.withColumn("unexpected", F.get("unexpected", "_place"))

    def _described(self, df: DataFrame) -> DataFrame:
        metadata = [
            {
                "rule_id": rule.rule_id,
                "rule": rule.name,
                "column_name": rule.column,
                "mostly": rule.mostly,
                "required": rule.required,
            }
            for rule in self.rules
        ]
        return df.withColumn(
            "_rule", F.get(nested_literal(metadata, _RULE_METADATA_SCHEMA), "_place")
        ).select("*", "_rule.*")

    def _verdicts(self, counts_df: DataFrame) -> DataFrame:
        enriched_df = self._described(counts_df).withColumn(
            "_found", F.array_contains("header", F.col("column_name"))
        )
        return enriched_df.filter("required OR _found").selectExpr(
            *self.by,
            "rule_id",
            "rule",
            "column_name",
            "CAST(mostly AS DOUBLE) AS mostly",
            "row_count",
            "IF(_found, evaluated, 0) AS evaluated",
            "IF(_found, unexpected, 0) AS unexpected",
            "IF(_found, try_divide(100 * unexpected, evaluated), NULL) AS unexpected_pct",
            "_found AND evaluated - unexpected >= mostly * evaluated AS success",
        )
