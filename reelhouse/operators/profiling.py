"""Exact column statistics per group. The number of scans does not grow with the number of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import combinations
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.columns import nested_literal, quoted
from reelhouse.functions.measures import percent_half_even
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.ranking import exact_quantiles, add_running_totals, top_k
from reelhouse.storage import checkpoint, stage

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
NULL_STATISTICS = ("null_count", "null_pct")
NUMERIC_STATISTICS = (
    "value_count",
    "mean_value",
    "std_dev",
    "min_value",
    *QUARTILES,
    "max_value",
    "skewness",
)
_MOMENTS = {
    "mean_value": "avg",
    "std_dev": "stddev_samp",
    "min_value": "min",
    "max_value": "max",
    "skew": "skewness",
}

# A string column is categorical if it has low cardinality relative to its row count and its values are short.
MAX_CATEGORY_RATIO = 0.05
MAX_CATEGORY_LENGTH = 50


def as_array(columns: Sequence[str], sql_type: str) -> Column:
    """Combine ``columns`` into an array, casting each to ``sql_type``."""
    casts = ", ".join(f"CAST({quoted(name)} AS {sql_type})" for name in columns)
    return F.expr(f"CAST(array({casts}) AS array<{sql_type}>)")


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], sql_type: str, id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_cols``, ``column_name`` and ``value``, keeping nulls."""
    exploded = df.select(
        *id_cols, F.posexplode(as_array(columns, sql_type)).alias("_place", "value")
    )
    return exploded.select(
        *id_cols,
        F.get(nested_literal(list(columns)), "_place").alias("column_name"),
        "value",
    )


def _counts_and_moments(
    df: DataFrame,
    columns: Sequence[str],
    numeric_cols: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Compute value and null counts for ``columns`` and moments for ``numeric_cols`` in a single aggregation."""

    def build_stats_expr(name: str) -> str:
        template = (
            "{}(double({})) AS {}" if name in numeric_cols else "double(NULL) AS {2}"
        )
        moments = [
            template.format(function, quoted(name), alias)
            for alias, function in _MOMENTS.items()
        ]
        return f"struct(count({quoted(name)}) AS value_count, {', '.join(moments)})"

    column_stats = F.expr(f"array({', '.join(map(build_stats_expr, columns))})")
    aggregated = df.groupBy(*by).agg(
        F.count("*").alias("_rows"), column_stats.alias("_all")
    )
    null_count = F.col("_rows") - F.col("_one.value_count")
    return aggregated.select(
        *by, "_rows", F.posexplode_outer("_all").alias("_place", "_one")
    ).select(
        *by,
        F.get(nested_literal(list(columns)), "_place").alias("column_name"),
        null_count.alias("null_count"),
        percent_half_even(null_count, F.col("_rows")).alias("null_pct"),
        "_one.*",
    )


def null_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``null_count`` and ``null_pct`` per column, with its rank (``place``) by descending ``null_pct``."""
    rank = F.row_number().over(
        Window.partitionBy(*by).orderBy(F.desc("null_pct"), "column_name")
    )
    return _counts_and_moments(df, columns, (), by).select(
        *by, "column_name", *NULL_STATISTICS, rank.alias("place")
    )


def column_summary(
    df: DataFrame,
    columns: Sequence[str],
    numeric_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``NULL_STATISTICS`` for all ``columns`` and ``NUMERIC_STATISTICS`` for ``numeric_cols``."""
    group_cols = [*by, "column_name"]
    n = F.col("value_count").cast("double")
    corrected_skew = F.col("skew") * F.sqrt(n * (n - 1)) / (n - 2)
    skewness = F.when(
        n >= 3, F.when(F.expr("min_value = max_value"), 0.0).otherwise(corrected_skew)
    )
    stats = _counts_and_moments(df, columns, numeric_cols, by).withColumn(
        "skewness", skewness
    )
    quartiles = exact_quantiles(
        unpivot_columns(df, numeric_cols, "double", by), "value", group_cols, QUARTILES
    )
    return lookup_join(stats, quartiles, group_cols, "left").select(
        *group_cols, *NULL_STATISTICS, *NUMERIC_STATISTICS
    )


def numeric_summary(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max, exact quartiles and bias-corrected skewness per column."""
    return column_summary(df, columns, columns, by).drop(*NULL_STATISTICS)


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), digests: bool = False
) -> DataFrame:
    """Return ``length`` and ``row_count`` for each distinct ``value`` per column, cast to string and including null.

    With ``digests``, values longer than a SHA-256 hash are replaced by their hash to avoid shuffling long strings.
    """
    value_expr = (
        "IF(octet_length(value) > 32, unhex(sha2(value, 256)), binary(value))"
        if digests
        else "value"
    )
    unpivoted = unpivot_columns(df, columns, "string", by).selectExpr(
        *by, "column_name", f"{value_expr} AS value", "length(value) AS length"
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("row_count"))


def cardinalities(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute distinct count, distinct ratio, mean length and a ``categorical`` flag from :func:`value_counts`."""
    non_null_count = F.sum(F.when(F.isnotnull("value"), counts.row_count))
    stats = counts.groupBy(*by, "column_name").agg(
        F.count("value").alias("distinct_values"),
        (F.count("value") / F.sum("row_count")).alias("distinct_ratio"),
        (F.sum(counts.length * counts.row_count) / non_null_count).alias("mean_length"),
    )
    within_thresholds = (stats.distinct_ratio <= MAX_CATEGORY_RATIO) & (
        stats.mean_length <= MAX_CATEGORY_LENGTH
    )
    return stats.withColumn(
        "categorical", (stats.distinct_values > 0) & within_thresholds
    )


def get_most_frequent_values(
    df: DataFrame, columns: Sequence[str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's ``k`` most frequent non-null values (lowest first on ties) and its ``categorical`` flag."""
    group_cols = [*by, "column_name"]
    counts = checkpoint(value_counts(df, columns, by))
    top_values = top_k(
        counts.filter("value IS NOT NULL"),
        k,
        [F.desc("row_count"), "value"],
        group_cols,
    )
    with_cardinality = lookup_join(top_values, cardinalities(counts, by), group_cols)
    return with_cardinality.select(
        *group_cols, "place", F.col("value").alias("item"), "row_count", "categorical"
    )


def get_top_categories(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), k: int = 5
) -> DataFrame:
    """Return :func:`get_most_frequent_values` for the categorical ``columns`` only."""
    return (
        get_most_frequent_values(df, columns, k, by)
        .filter("categorical")
        .drop("categorical")
    )


def find_outliers(
    df: DataFrame, by: Sequence[str], iqr_multiplier: int | Decimal = 3
) -> DataFrame:
    """Return the rows whose ``value`` is more than ``iqr_multiplier`` IQRs outside their group's quartiles.

    For a decimal ``value`` the Tukey fences are exact, so a value lying on a fence is never flagged.
    """
    quartiles = exact_quantiles(
        df, "value", by, {"q1": Decimal("0.25"), "q3": Decimal("0.75")}
    )
    margin = (quartiles.q3 - quartiles.q1) * iqr_multiplier
    fences = quartiles.withColumns(
        {"low_fence": quartiles.q1 - margin, "high_fence": quartiles.q3 + margin}
    )
    with_fences = lookup_join(
        df.filter("value IS NOT NULL"), stage(fences.drop("q1", "q3"), "fences"), by
    )
    return with_fences.filter("value < low_fence OR value > high_fence")


def _safe_corr(a: Column, b: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant, where Spark's ``corr`` would fail."""
    has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    )


def compute_correlations(
    df: DataFrame,
    columns: Sequence[str],
    row_key: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each column pair, over the rows where both are non-null.

    A value's rank depends on the other column, whose nulls determine which rows are included. All of a
    value's ranks are computed in one pass over the distinct values, with one running count per paired column.
    """
    count_cols = [f"with_{index}" for index in range(len(columns))]
    exploded = df.withColumn("_row", as_array(columns, "double")).select(
        *by, *row_key, "_row", F.posexplode("_row").alias("_place", "value")
    )
    group_cols = [*by, "_place"]
    counts = (
        exploded.filter("value IS NOT NULL")
        .groupBy(*group_cols, "value")
        .agg(
            *[
                F.count(F.get("_row", index)).alias(name)
                for index, name in enumerate(count_cols)
            ]
        )
    )
    mean_ranks = F.array(
        *[F.expr(f"{name}_through - ({name} - 1) / 2") for name in count_cols]
    )
    ranks = add_running_totals(counts, group_cols, ["value"], count_cols).select(
        *group_cols, "value", mean_ranks.alias("ranks")
    )
    ranked_rows = (
        lookup_join(exploded.drop("_row"), ranks, [*group_cols, "value"], "left")
        .groupBy(*by, *row_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("_place", "value", "ranks"))).alias(
                "cell"
            )
        )
    )

    column_pairs = [
        {"i": i, "j": j, "column_a": column_a, "column_b": column_b}
        for (i, column_a), (j, column_b) in combinations(enumerate(columns), 2)
    ]
    pair_type = "array<struct<i: int, j: int, column_a: string, column_b: string>>"
    both_non_null = "cell[i].value IS NOT NULL AND cell[j].value IS NOT NULL"
    paired = ranked_rows.select(
        *by, "cell", F.inline(nested_literal(column_pairs, pair_type))
    ).selectExpr(
        *by,
        "column_a",
        "column_b",
        f"IF({both_non_null}, cell[i].value, NULL) AS a",
        f"IF({both_non_null}, cell[j].value, NULL) AS b",
        f"IF({both_non_null}, cell[i].ranks[j], NULL) AS rank_a",
        f"IF({both_non_null}, cell[j].ranks[i], NULL) AS rank_b",
    )
    return paired.groupBy(*by, "column_a", "column_b").agg(
        F.count("a").alias("row_count"),
        _safe_corr(paired.a, paired.b).alias("linear_corr"),
        _safe_corr(paired.rank_a, paired.rank_b).alias("rank_corr"),
    )


def compute_drift(
    df: DataFrame,
    columns: Sequence[str],
    date_col: str,
    daily_counts: Mapping[Any, int],
) -> DataFrame:
    """Measure each column's distribution drift since the previous available day, given each day's row count.

    ``distance`` is the total variation distance, with null treated as a distinct value.
    """
    days = sorted(daily_counts)
    comparisons: dict[str, list[dict]] = {str(day): [] for day in days}
    for earlier, later in zip(days, days[1:]):
        for day in (earlier, later):
            comparison = {
                "later": later,
                "earlier": earlier,
                "is_later": day == later,
                "size": daily_counts[day],
            }
            comparisons[str(day)].append(comparison)
    map_type = "map<string, array<struct<later: date, earlier: date, is_later: boolean, size: bigint>>>"
    counts = value_counts(df, columns, [date_col]).select(
        "column_name",
        "value",
        "row_count",
        F.inline(nested_literal(comparisons, map_type)[F.col(date_col).cast("string")]),
    )
    group_cols = [
        F.col("later").alias(date_col),
        "column_name",
        F.col("earlier").alias("previous_date"),
    ]
    frequencies = counts.groupBy("later", "earlier", "column_name", "value").agg(
        F.expr("sum(IF(is_later, row_count / size, 0))").alias("now"),
        F.expr("sum(IF(is_later, 0, row_count / size))").alias("before"),
    )
    return frequencies.groupBy(*group_cols).agg(
        F.expr("least(sum(abs(now - before)) / 2, 1)").alias("distance"),
        F.expr("sum(IF(value IS NULL, now, 0))").alias("null_share"),
        F.expr("sum(IF(value IS NULL, before, 0))").alias("previous_null_share"),
        F.expr("count_if(value IS NOT NULL AND before = 0)").alias("new_values"),
        F.expr("count_if(value IS NOT NULL AND now = 0)").alias("lost_values"),
    )
