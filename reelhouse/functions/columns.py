"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def nested_literal(value: Any, sql_type: str = "array<string>") -> Column:
    """Build a nested literal such as an array or map. Spark constant-folds it during query planning."""
    return F.from_json(F.lit(json.dumps(value, default=str)), sql_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame with a ``schema`` such as ``id: int, name: string``, without a Python worker."""
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it.

    A projection containing this expression is also compiled into many small methods instead of one. That is
    several times faster for wide projections, because the JVM does not JIT-compile very large methods.
    """
    return F.get(F.transform(F.array(value), func), 0)


def matching_labels(conditions: Mapping[Any, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return F.array_compact(
        F.array(
            *[
                F.when(condition, F.lit(label))
                for label, condition in conditions.items()
            ]
        )
    )


def join_with_commas(items: Column) -> Column:
    """Join array elements into a comma-separated string, such as ``2,5,14``."""
    return F.array_join(items.cast("array<string>"), ",")
