"""Unique and foreign key checks, run after writing because Parquet does not enforce constraints."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join, with_size_hint, union_all
from reelhouse.operators.profiling import as_array

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class UniqueKey:
    """Columns that uniquely identify a row of ``table``. ``kind`` (e.g. ``primary``) distinguishes a table's keys."""

    table: str
    kind: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """A column whose values must exist in a column of another table."""

    table: str
    column: str
    parent_table: str
    parent_column: str


def key_violations(read_table: TableReader, keys: Sequence[UniqueKey]) -> DataFrame:
    """Return each ``key_value`` that is duplicated or has a null, with its ``row_count``. All keys share one shuffle."""
    key_values_df = union_all(
        [
            read_table(key.table).select(
                F.lit(key.table).alias("table_name"),
                F.lit(key.kind).alias("key_kind"),
                as_array(key.columns, "string").alias("key_value"),
            )
            for key in keys
        ]
    )
    counts_df = key_values_df.groupBy("table_name", "key_kind", "key_value").agg(
        F.count("*").alias("row_count")
    )
    return counts_df.withColumn("has_null", F.exists("key_value", F.isnull)).filter(
        "has_null OR row_count > 1"
    )


def summarise_key_violations(
    read_table: TableReader, keys: Sequence[UniqueKey], violations_df: DataFrame
) -> DataFrame:
    """Summarise :func:`key_violations` with one row per unique key, including those with no violations."""
    row_counts_df = union_all(
        [
            read_table(name)
            .agg(F.count("*").alias("row_count"))
            .select(
                F.lit(name).alias("table_name"),
                F.explode(F.lit([key.kind for key in keys if key.table == name])).alias(
                    "key_kind"
                ),
                "row_count",
            )
            for name in dict.fromkeys(key.table for key in keys)
        ]
    )
    violation_counts_df = violations_df.groupBy("table_name", "key_kind").agg(
        F.expr("sum(IF(has_null, row_count, 0))").alias("null_rows"),
        F.expr("count_if(NOT has_null)").alias("repeated_keys"),
        F.expr("sum(IF(has_null, 0, row_count))").alias("repeated_rows"),
    )
    summary_df = row_counts_df.join(
        violation_counts_df, ["table_name", "key_kind"], "left"
    ).fillna(0)
    return summary_df.withColumn(
        "success", F.expr("null_rows = 0 AND repeated_keys = 0")
    )


def find_orphans(
    read_table: TableReader,
    keys: Sequence[ForeignKey],
    row_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return each row whose non-null foreign key has no parent, as JSON, with the constraint it violates.

    ``row_counts`` optionally gives an upper bound on each parent table's rows, used to decide whether to broadcast it.
    """

    def find_orphans_for_key(key: ForeignKey) -> DataFrame:
        parent_df = read_table(key.parent_table).select(
            F.col(key.parent_column).alias(key.column)
        )
        if row_counts:
            parent_df = with_size_hint(parent_df, row_counts[key.parent_table])
        return lookup_join(
            read_table(key.table).filter(F.isnotnull(key.column)),
            parent_df,
            [key.column],
            "left_anti",
        ).select(
            F.lit(key.table).alias("table_name"),
            F.lit(key.column).alias("column_name"),
            F.lit(f"{key.parent_table}.{key.parent_column}").alias("parent"),
            F.col(key.column).cast("string").alias("key_value"),
            F.to_json(F.struct("*")).alias("row"),
        )

    return union_all([find_orphans_for_key(key) for key in keys])


def summarise_foreign_key_violations(
    read_table: TableReader, keys: Sequence[ForeignKey], orphans_df: DataFrame
) -> DataFrame:
    """Summarise :func:`find_orphans` with one row per foreign key, including those with no violations."""
    row_counts_df = union_all(
        [
            read_table(key.table).agg(
                F.lit(key.table).alias("table_name"),
                F.lit(key.column).alias("column_name"),
                F.count_if(F.isnull(key.column)).alias("null_rows"),
                F.count(key.column).alias("checked_rows"),
            )
            for key in keys
        ]
    )
    orphan_counts_df = orphans_df.groupBy("table_name", "column_name").agg(
        F.count("*").alias("orphan_rows"),
        F.count_distinct("key_value").alias("orphan_keys"),
    )
    summary_df = row_counts_df.join(
        orphan_counts_df, ["table_name", "column_name"], "left"
    ).fillna(0)
    return summary_df.withColumn("success", F.col("orphan_rows") == 0)
