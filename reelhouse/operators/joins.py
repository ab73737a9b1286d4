"""Join and union helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of integer keys to broadcast explicitly: about 30 MB of executor memory.
MAX_BROADCAST_KEYS = 1_000_000
# A lookup's hash table takes about 120 bytes per row, and a job may hold several at once.
MAX_BROADCAST_LOOKUP_ROWS = 100_000

KeyFilter = Callable[[DataFrame], DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the possibly skewed ``rows`` to ``table`` using null-safe equality on ``keys``.

    Spark broadcasts ``table`` only if it is small enough. Otherwise adaptive query execution splits the
    skewed key across tasks, which requires both sides to be shuffled solely for the join. A plain join
    next to an aggregation on the same keys reuses that aggregation's shuffle and is never split;
    the null-safe comparison here always forces dedicated shuffles.
    """
    aliases = {key: f"_lookup_{i}" for i, key in enumerate(keys)}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_size_hint(keys: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a table of at most ``row_count`` integer keys if it is small, else a sort-merge join.

    Without a hint, Spark decides by file size. Keys compress so well that a few megabytes on disk can
    expand to a hundred on the driver, where every broadcast is built.
    """
    return keys.hint("broadcast" if row_count <= MAX_BROADCAST_LOOKUP_ROWS else "merge")


def all_rows(table: DataFrame) -> DataFrame:
    """Return ``table`` unchanged, as a no-op ``KeyFilter``."""
    return table


def make_key_filter(batch: DataFrame, key: str) -> KeyFilter:
    """Build a filter that prunes a large table to the rows whose integer ``key`` is in the materialized ``batch``.

    A small batch's keys are broadcast, so the table is filtered during the scan and the remainder is cheap
    to shuffle. For a larger batch the filter is a no-op, and the downstream join does the filtering.
    """
    if batch.count() > MAX_BROADCAST_KEYS:
        return all_rows
    return lambda table: table.join(F.broadcast(batch.select(key)), key, "left_semi")
