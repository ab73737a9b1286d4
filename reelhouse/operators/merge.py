"""Set-based merges for dimensional models: surrogate keys, insert-if-not-exists and upserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import nested_literal
from reelhouse.storage import stage


def get_new_records(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``target``. Appending them is an idempotent insert."""
    return batch.join(target.selectExpr(*keys), list(keys), "left_anti")


def get_first_seen_new_keys(
    batch: DataFrame, target: DataFrame, keys: Sequence[str], seen_col: str
) -> DataFrame:
    """Return one row per key that is in ``batch`` but not in ``target``, with its minimum ``seen_col``.

    Either side may contain duplicate keys. Aggregating their union takes a single shuffle and, unlike
    an anti join, reduces skewed keys map-side.
    """
    combined = batch.selectExpr(*keys, seen_col, "0 AS _stored").union(
        target.selectExpr(*keys, "NULL", "1")
    )
    earliest = combined.groupBy(*keys).agg(
        F.expr(f"min({seen_col}) AS {seen_col}"), F.expr("max(_stored) AS _stored")
    )
    return earliest.filter("_stored = 0").drop("_stored")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    batch_keys: DataFrame | None = None,
) -> DataFrame:
    """Return ``target`` with ``batch`` upserted. Matched rows are replaced entirely, including with nulls.

    ``batch_keys`` is an optional table with the same keys as ``batch`` that is cheaper to read.
    """
    unmatched = get_new_records(
        target, batch if batch_keys is None else batch_keys, keys
    )
    return unmatched.unionByName(batch.selectExpr(*target.columns))


def get_newer_records(
    batch: DataFrame, target: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the rows of ``batch`` that are new or have a greater ``version_col`` than in ``target``.

    A null target version counts as the oldest. Late-arriving and replayed rows are dropped, so upserting
    the result is safe in any arrival order.
    """
    joined = batch.join(
        target.selectExpr(*keys, f"{version_col} AS _stored"), list(keys), "left"
    )
    return joined.filter(f"_stored IS NULL OR {version_col} > _stored").drop("_stored")


def row_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two tables, with ``rows_before`` and ``rows_after``."""
    combined = before.selectExpr("*", "true AS _before").unionByName(
        after.selectExpr("*", "false AS _before")
    )
    counts = combined.groupBy(*before.columns).agg(
        F.expr("count_if(_before) AS rows_before"),
        F.expr("count_if(NOT _before) AS rows_after"),
    )
    return counts.filter("rows_before <> rows_after")


def assign_keys(
    members: DataFrame,
    key: str,
    sequence_col: str,
    order_by: Sequence[str],
    max_keys: Mapping[str, int],
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Assign consecutive surrogate keys to ``members`` in ``order_by`` order, without a single-partition sort.

    ``order_by`` must be unique. ``sequence_col`` names one of a few independent key sequences, each of which
    continues after its entry in ``max_keys``, or starts at 1 if it has none. Returns the keyed members of each
    non-empty sequence and an updated copy of ``max_keys``.

    The rows are sorted into range partitions and staged so that retries cannot renumber them. Only partition
    statistics are collected to the driver, and each key is the partition's offset plus the row's position.
    """
    ordered = members.orderBy(sequence_col, *order_by).selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _position",
    )
    ordered = stage(ordered, "keys")
    partition_stats = (
        ordered.groupBy(sequence_col, "_range")
        .agg(F.min("_position"), F.count("*"))
        .collect()
    )

    new_max_keys, offsets = dict(max_keys), {}
    for name, partition_id, first_position, row_count in sorted(partition_stats):
        offsets.setdefault(name, {})[partition_id] = (
            new_max_keys.setdefault(name, 0) + 1 - first_position
        )
        new_max_keys[name] += row_count

    def assign_sequence_keys(name: str) -> DataFrame:
        offset_array = nested_literal(
            [offsets[name].get(i) for i in range(max(offsets[name]) + 1)],
            "array<bigint>",
        )
        keyed = ordered.filter(F.col(sequence_col) == name).withColumn(
            key, F.get(offset_array, "_range") + F.col("_position")
        )
        return keyed.drop(sequence_col, "_range", "_position")

    return {name: assign_sequence_keys(name) for name in offsets}, new_max_keys
