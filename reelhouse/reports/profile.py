"""Statistical profiling reports for silver snapshots. Each report takes a data folder."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import nested_literal, create_literal_df
from reelhouse.functions.readings import as_number
from reelhouse.model import (
    ARRIVAL_ORDER,
    FREE_TEXT_FIELDS,
    NUMERIC_FIELDS,
    SOURCE_FIELDS,
    TEXT_FIELDS,
)
from reelhouse.operators import profiling
from reelhouse.operators.joins import union_all
from reelhouse.operators.ranking import top_k
from reelhouse.parallel import run_concurrently
from reelhouse.sources.lake import Lake, open_silver
from reelhouse.sources.silver import SilverLayer, get_arrival_order_columns
from reelhouse.storage import Location, output_folder, releases_staging, replace_table

TOP_ENTRIES = 10
TOP_CATEGORIES = 5
CATEGORY_CANDIDATES = tuple(
    name for name in TEXT_FIELDS if name not in FREE_TEXT_FIELDS
)
DRIFT_FIELDS = (
    "status",
    "original_language",
    "adult",
    "runtime",
    "genres",
    "production_countries",
)
OUTLIER_FIELDS = ("revenue", "budget", "runtime", "vote_count")
MEASURES = tuple(sorted(name for name in NUMERIC_FIELDS if name != "id"))

_SNAPSHOT_KEY = ["snapshot_date"]
_ENTRY_COLUMNS = ["section", "column_name", "item", "place", "figure"]
_TOP_SECTIONS = {"revenue": "top_revenue", "vote_average": "top_rated"}


def _get_top_rows(silver: DataFrame, measure: str, by: Sequence[str] = ()) -> DataFrame:
    return top_k(
        silver,
        TOP_ENTRIES,
        [F.desc(measure), *get_arrival_order_columns(silver)],
        [*_SNAPSHOT_KEY, *by],
    )


def _build_statistics_sections(
    silver: DataFrame, columns: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    section_stats = {
        "nulls": profiling.NULL_STATISTICS,
        "numeric": profiling.NUMERIC_STATISTICS,
    }
    stack_args = [
        f"'{section}', '{stat}', double({stat})"
        for section in section_stats
        for stat in section_stats[section]
    ]
    unpivoted_df = profiling.column_summary(
        silver, columns, numeric, _SNAPSHOT_KEY
    ).selectExpr(
        *_SNAPSHOT_KEY,
        "column_name",
        "0 AS place",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (section, item, figure)",
    )
    return unpivoted_df.filter(
        (unpivoted_df.section == "nulls") | unpivoted_df.column_name.isin(*numeric)
    )


def _build_value_sections(silver: DataFrame, columns: Sequence[str]) -> DataFrame:
    sections_expr = f"""stack(2, 'categories', categorical AND place <= {TOP_CATEGORIES},
                            'languages', column_name = 'original_language') AS (section, applies)"""
    frequent_values_df = profiling.get_most_frequent_values(
        silver, columns, TOP_ENTRIES, _SNAPSHOT_KEY
    )
    return frequent_values_df.selectExpr(
        "*", "double(row_count) AS figure", sections_expr
    ).filter("applies")


def _build_top_sections(silver: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Rank the top rows for all measures in one scan by unpivoting to one row per measure, with the others null."""
    stack_args = [
        f"'{_TOP_SECTIONS[measure]}', '{measure}', double({measure}), "
        f"struct({', '.join(f'IF({name == measure}, {name}, NULL) AS {name}' for name in measures)})"
        for measure in measures
    ]
    unpivoted_df = silver.selectExpr(
        *_SNAPSHOT_KEY,
        *get_arrival_order_columns(silver),
        "title AS item" if "title" in silver.columns else "string(NULL) AS item",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (section, column_name, figure, exact)",
    )
    return _get_top_rows(
        unpivoted_df.filter("figure IS NOT NULL"), "exact", ["section"]
    )


def _build_profile_entries(
    silver: DataFrame,
    columns: Sequence[str],
    numeric: Sequence[str],
    text_columns: Sequence[str],
) -> DataFrame:
    sections = run_concurrently(
        silver.sparkSession,
        [
            lambda: _build_statistics_sections(silver, columns, numeric),
            lambda: _build_value_sections(silver, text_columns),
        ],
    )
    if measures := [name for name in _TOP_SECTIONS if name in columns]:
        sections.append(_build_top_sections(silver, measures))
    return union_all(
        section.select(*_SNAPSHOT_KEY, *_ENTRY_COLUMNS) for section in sections
    )


class _UnknownColumns:
    """Column aliases for ``extra_fields`` entries, which are given as ``(name, is_numeric)`` pairs.

    Aliases are needed because Spark resolves column names case-insensitively, so ``ID`` would collide with ``id``.
    """

    def __init__(self, columns: Iterable[tuple[str, bool]]):
        self.alias_of = {
            column: f"_unknown_{index}"
            for index, column in enumerate(dict.fromkeys(columns))
        }
        self.numeric = [
            alias for (_, is_numeric), alias in self.alias_of.items() if is_numeric
        ]
        self.texts = [
            alias for (_, is_numeric), alias in self.alias_of.items() if not is_numeric
        ]

    def added_to(self, silver: DataFrame) -> DataFrame:
        def extract_field(name: str, is_numeric: bool) -> Column:
            text = F.col("extra_fields")[name]
            return as_number(text) if is_numeric else text

        return silver.withColumns(
            {alias: extract_field(*column) for column, alias in self.alias_of.items()}
        )


def build_profile(
    silver: DataFrame, unknown_is_numeric: Mapping[str, bool] | None = None
) -> DataFrame:
    """Build the full profile in long format using four scans, skipping entries that need a column ``silver`` lacks.

    The ``extra_fields`` entries listed in ``unknown_is_numeric`` are profiled like the source fields.
    """
    unknown_columns = _UnknownColumns((unknown_is_numeric or {}).items())

    def filter_existing(names: Iterable[str]) -> list[str]:
        return [name for name in names if name in silver.columns]

    entries_df = _build_profile_entries(
        unknown_columns.added_to(silver),
        [*filter_existing(SOURCE_FIELDS), *unknown_columns.alias_of.values()],
        filter_existing(NUMERIC_FIELDS) + unknown_columns.numeric,
        filter_existing(CATEGORY_CANDIDATES) + unknown_columns.texts,
    )
    name_by_alias = nested_literal(
        {alias: name for (name, _), alias in unknown_columns.alias_of.items()},
        "map<string, string>",
    )
    return entries_df.withColumn(
        "column_name", F.coalesce(name_by_alias[F.col("column_name")], "column_name")
    )


def write_profile(
    silver: DataFrame, folder: str, unknown_is_numeric: Mapping[str, bool] | None = None
) -> DataFrame:
    """Overwrite the ``profile`` table in ``folder`` with the profile of ``silver`` and a ``created_at`` timestamp."""
    profile_df = build_profile(silver, unknown_is_numeric).withColumn(
        "created_at", F.current_timestamp()
    )
    return replace_table(profile_df, folder, "profile")


def _snapshot_marker_location(spark: SparkSession, folder: str) -> Location:
    return Location(spark, f"{folder}/profile/_snapshot.json")


def profile_snapshot(silver: SilverLayer, day: dt.date, folder: str) -> DataFrame:
    """Write a stored snapshot's profile, including unknown columns, and a marker file identifying the snapshot."""
    metadata = silver.note(day)
    profile_df = write_profile(
        silver.read([day]), folder, metadata.get("unknown_is_numeric")
    )
    _snapshot_marker_location(silver.spark, folder).create_text(
        json.dumps([str(day), metadata])
    )
    return profile_df


def refresh_profile(lake: Lake) -> None:
    """Profile the lake's latest complete snapshot, unless the stored profile is already up to date."""
    marker = _snapshot_marker_location(lake.spark, lake.folder)
    day, metadata = next(lake.silver.noted_days(), (None, None))
    if day and not (
        marker.exists() and json.loads(marker.read_bytes()) == [str(day), metadata]
    ):
        profile_snapshot(lake.silver, day, lake.folder)


def profile_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the full profile of the latest snapshot under ``output``, or in shared scratch space."""
    silver = open_silver(spark, folder)
    latest_day = max(silver.days(), default=dt.date.min)
    return profile_snapshot(silver, latest_day, output_folder(spark, output)).select(
        *_ENTRY_COLUMNS
    )


def unknown_columns_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile delivered columns that are not in the source schema, for each snapshot in a lake."""
    silver = open_silver(spark, folder)
    snapshot_columns = [
        (day, column)
        for day, metadata in silver.noted_days()
        for column in metadata.get("unknown_is_numeric", {}).items()
    ]
    unknown_columns = _UnknownColumns(column for _, column in snapshot_columns)
    snapshots_df = unknown_columns.added_to(
        silver.read(sorted({day for day, _ in snapshot_columns}))
    )
    entries_df = _build_profile_entries(
        snapshots_df,
        ["id", *unknown_columns.alias_of.values()],
        unknown_columns.numeric,
        unknown_columns.texts,
    )
    # All snapshots are profiled in the same scans; the join then restricts each one to its own columns.
    alias_rows = [
        {
            "snapshot_date": day,
            "alias": unknown_columns.alias_of[column],
            "column_name": column[0],
        }
        for day, column in snapshot_columns
    ]
    aliases_df = create_literal_df(
        spark, alias_rows, "snapshot_date: date, alias: string, column_name: string"
    )
    return (
        entries_df.withColumnRenamed("column_name", "alias")
        .join(aliases_df, [*_SNAPSHOT_KEY, "alias"])
        .select(*_SNAPSHOT_KEY, *_ENTRY_COLUMNS)
    )


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls per field in each snapshot, ranked by descending null count."""
    return profiling.null_counts(
        open_silver(spark, folder).read(), list(SOURCE_FIELDS), _SNAPSHOT_KEY
    )


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact moments, min, max and quartiles for every numeric field in each snapshot."""
    return profiling.numeric_summary(
        open_silver(spark, folder).read(), NUMERIC_FIELDS, _SNAPSHOT_KEY
    )


def profile_categorical_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the categorical text fields in each snapshot. Free-text fields never qualify, even at low cardinality."""
    counts_df = profiling.value_counts(
        open_silver(spark, folder).read(), TEXT_FIELDS, _SNAPSHOT_KEY, digests=True
    )
    cardinality_df = profiling.cardinalities(counts_df, _SNAPSHOT_KEY)
    return cardinality_df.withColumn(
        "categorical",
        cardinality_df.categorical
        & cardinality_df.column_name.isin(*CATEGORY_CANDIDATES),
    )


def profile_top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent values of each categorical field per snapshot."""
    return profiling.get_top_categories(
        open_silver(spark, folder).read(),
        CATEGORY_CANDIDATES,
        _SNAPSHOT_KEY,
        TOP_CATEGORIES,
    )


def top_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten movies by revenue per snapshot, breaking ties by earliest arrival."""
    top_df = _get_top_rows(
        open_silver(spark, folder).read(where="revenue IS NOT NULL"), "revenue"
    )
    return top_df.select(*_SNAPSHOT_KEY, "place", "id", "title", "revenue")


def top_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten movies by rating per snapshot, with no minimum vote count."""
    top_df = _get_top_rows(
        open_silver(spark, folder).read(where="vote_average IS NOT NULL"),
        "vote_average",
    )
    return top_df.select(*_SNAPSHOT_KEY, "place", "id", "title", "vote_average")


def language_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent original languages per snapshot."""
    movies_df = open_silver(spark, folder).read(where="original_language IS NOT NULL")
    counts_df = movies_df.groupBy(
        *_SNAPSHOT_KEY, F.col("original_language").alias("language_code")
    ).agg(F.count("*").alias("movies"))
    ranked_df = top_k(
        counts_df, TOP_ENTRIES, [F.desc("movies"), "language_code"], _SNAPSHOT_KEY
    )
    return ranked_df.select(*_SNAPSHOT_KEY, "place", "language_code", "movies")


def profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure distribution drift in the main fields between snapshots to detect unannounced supplier changes."""
    silver = open_silver(spark, folder).read()
    return profiling.compute_drift(
        silver,
        DRIFT_FIELDS,
        "snapshot_date",
        dict(silver.groupBy(*_SNAPSHOT_KEY).count().collect()),
    )


@releases_staging
def numeric_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find quartile-based outliers in amounts, runtimes and vote counts per snapshot. Zero is treated as missing."""
    unpivoted_df = profiling.unpivot_columns(
        open_silver(spark, folder).read(),
        OUTLIER_FIELDS,
        "decimal(21,2)",
        ["row_id", *_SNAPSHOT_KEY],
    )
    return profiling.find_outliers(
        unpivoted_df.filter("value <> 0"), [*_SNAPSHOT_KEY, "column_name"]
    ).selectExpr(
        "row_id",
        "column_name",
        *_SNAPSHOT_KEY,
        "double(value) AS measure",
        "double(low_fence)",
        "double(high_fence)",
    )


def measure_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute linear and rank correlations for every pair of measures in each snapshot."""
    return profiling.compute_correlations(
        open_silver(spark, folder).read(), MEASURES, ARRIVAL_ORDER, _SNAPSHOT_KEY
    )
