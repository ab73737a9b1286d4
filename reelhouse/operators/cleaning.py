"""Type coercion and deduplication, with metrics on the data each step discards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import nested_literal, quoted
from reelhouse.functions.readings import TEXT, FieldType, is_missing

COERCION_OUTCOMES = ("null", "empty", "placeholder", "unreadable", "kept")


def coerce(df: DataFrame, field_types: Mapping[str, FieldType]) -> DataFrame:
    """Parse string columns into their field types. Missing and unparseable values become null.

    Columns not in ``field_types`` pass through unchanged, and entries with no matching column in ``df`` are ignored.
    """
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: field_type.read(F.col(quoted(name)))
            for name, field_type in field_types.items()
            if name in existing_cols
        }
    )


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first row per key by ``order_by``, optionally selecting only ``columns``. Null keys form one group.

    Partial aggregation lets each task reduce a skewed key to one row before the shuffle.
    """
    columns = columns or df.columns
    non_key_struct = F.expr(
        f"struct({', '.join(quoted(name) for name in columns if name not in keys)})"
    )
    first_df = df.groupBy(*keys).agg(
        F.min_by(non_key_struct, F.struct(*order_by)).alias("_first")
    )
    return first_df.selectExpr(
        *[
            quoted(name) if name in keys else f"_first.{quoted(name)}"
            for name in columns
        ]
    )


def summarise_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    compare_cols: Sequence[str],
    source: str,
) -> DataFrame:
    """Summarise the effect of :func:`deduplicate` on each key.

    Returns ``kept`` (the ``order_by`` values of the retained row), ``copies``, ``sources`` (distinct
    count of ``source``) and ``conflicting_copies`` (rows that differ from the retained row in
    ``compare_cols``). Rows are compared by SHA-256 digest to avoid shuffling their contents.
    """
    content_hash = F.unhex(F.sha2(F.to_json(F.struct(*compare_cols)), 256))
    hashed_df = df.select(
        *keys,
        F.struct(*order_by).alias("_order"),
        content_hash.alias("_content"),
        source,
    )
    by_content = [*keys, "_content"]
    by_source = [*keys, source]
    grouped_df = hashed_df.groupingSets(
        [by_content, by_source], *by_content, source
    ).agg(F.count("*").alias("_rows"), F.min("_order").alias("_order"))
    is_content_group = F.isnotnull("_content")
    row_count = F.sum(F.when(is_content_group, F.col("_rows")))
    return grouped_df.groupBy(*keys).agg(
        F.min("_order").alias("kept"),
        row_count.alias("copies"),
        F.count_if(~is_content_group).alias("sources"),
        (
            row_count - F.min_by("_rows", F.when(is_content_group, F.col("_order")))
        ).alias("conflicting_copies"),
    )


def count_deduplication_losses(
    df: DataFrame,
    group_by: Sequence[str],
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Count the distinct ``keys`` and the nulls left by :func:`deduplicate`, per group and column.

    ``null_values`` counts nulls in the retained rows, and ``lost_values`` counts those that were non-null in a
    dropped duplicate. Each row is reduced to a bitmask before the shuffle, so at most 63 columns are supported.
    """
    bitmask_sql = " + ".join(
        f"IF({quoted(name)} IS NULL, 0, {1 << i}L)" for i, name in enumerate(columns)
    )
    bitmasks_df = (
        df.withColumn("_filled", F.expr(bitmask_sql))
        .groupBy(*group_by, key)
        .agg(
            F.min_by("_filled", F.struct(*order_by)).alias("_in_first"),
            F.bit_or("_filled").alias("_in_any"),
        )
    )
    exploded_df = bitmasks_df.select(
        "*", F.posexplode(nested_literal(list(columns))).alias("_place", "column_name")
    )
    return exploded_df.groupBy(*group_by, "column_name").agg(
        F.count("*").alias("keys"),
        F.expr("count_if(getbit(_in_first, _place) = 0) AS null_values"),
        F.expr("count_if(getbit(_in_any - _in_first, _place) = 1) AS lost_values"),
    )


def count_coercion_losses(
    df: DataFrame, field_types: Mapping[str, FieldType], group_by: Sequence[str]
) -> DataFrame:
    """Count values by their :func:`coerce` outcome, per group and column.

    Returns an ``<outcome>_values`` count for each of ``COERCION_OUTCOMES``, and ``top_unreadable``: the most
    frequent unparseable value, with ties broken by the lowest value.
    """
    parseable_flags = F.array(
        *[
            (
                F.lit(True)
                if field_type is TEXT
                else F.isnotnull(field_type.read(F.col(name)))
            )
            for name, field_type in field_types.items()
        ]
    )
    exploded_df = df.select(
        *group_by,
        parseable_flags.alias("readable"),
        F.array(*field_types).alias("texts"),
    ).select(*group_by, "readable", F.posexplode("texts").alias("place", "text"))
    text = F.col("text")
    outcome = (
        F.when(text.isNull(), "null")
        .when(text == "", "empty")
        .when(is_missing(text), "placeholder")
        .when(F.get("readable", "place"), "kept")
        .otherwise("unreadable")
    )
    outcomes_df = exploded_df.withColumn("fate", outcome)
    unparseable_text = F.when(outcomes_df.fate == "unreadable", text).alias("text")
    counts_df = outcomes_df.groupBy(*group_by, "place", "fate", unparseable_text).agg(
        F.count("*").alias("n")
    )
    return counts_df.groupBy(
        *group_by,
        F.get(nested_literal(list(field_types)), "place").alias("column_name"),
    ).agg(
        *[
            F.sum(F.when(counts_df.fate == name, counts_df.n).otherwise(0)).alias(
                f"{name}_values"
            )
            for name in COERCION_OUTCOMES
        ],
        F.min_by(text, F.when(text.isNotNull(), F.struct(-counts_df.n, text))).alias(
            "top_unreadable"
        ),
    )
