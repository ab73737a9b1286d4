"""Jobs that load a data folder's silver snapshots into its warehouse tables and report the result.

The merged tables are published to the lake at ``output``, or to shared scratch space if it is omitted, so
a load can be tested without modifying the existing tables. Later calls with the same ``output`` resume from
that state. Passing the source lake as ``output`` loads it in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse import model
from reelhouse.functions.columns import (
    join_with_commas,
    nested_literal,
    create_literal_df,
    matching_labels,
)
from reelhouse.model import BRIDGES_BY_NAME, DIM_MOVIES, FACT, Bridge, Dimension
from reelhouse.operators.history import differing_fields
from reelhouse.operators.joins import lookup_join, union_all
from reelhouse.operators.merge import get_first_seen_new_keys
from reelhouse.operators.ranking import add_running_totals
from reelhouse.plans.load import LOADED_FIELDS, load, load_latest, build_staging_movies
from reelhouse.sources.lake import open_silver
from reelhouse.sources.silver import SilverLayer
from reelhouse.sources.table_set import TableSetState
from reelhouse.sources.warehouse import (
    Warehouse,
    branch_warehouse,
    read_bridge_links,
    open_warehouse,
    join_dimensions,
    count_table_rows,
)


def summarize_loaded_movies(
    state: TableSetState, bridge_names: Sequence[str] = tuple(BRIDGES_BY_NAME)
) -> DataFrame:
    """Return the fact table with language, status and each movie's distinct member count per bridge."""
    bridges = list(enumerate(bridge_names))
    links_df = union_all(
        read_bridge_links(state, BRIDGES_BY_NAME[name]).withColumn(
            "bridge", F.lit(index)
        )
        for index, name in bridges
    )
    counts_df = (
        links_df.distinct()
        .groupBy("movie_id")
        .agg(
            *[
                F.expr(f"count_if(bridge = {index}) AS {name}")
                for index, name in bridges
            ]
        )
    )
    return (
        join_dimensions(state)
        .join(counts_df, "movie_id", "left")
        .fillna(0, list(bridge_names))
    )


def warehouse_create(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Copy the existing tables into a warehouse, create missing ones empty, and return each table's row count."""
    return count_table_rows(branch_warehouse(spark, folder, output).own_all())


def load_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging movie rows for the latest silver snapshot, with profit but without defaults applied."""
    return build_staging_movies(open_silver(spark, folder).latest())


def gold_load(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge the latest silver snapshot into all eleven tables and return a summary of each published movie."""
    state = load_latest(
        spark,
        open_silver(spark, folder).folder,
        branch_warehouse(spark, folder, output).folder,
    )
    titles_df = state.table(DIM_MOVIES).selectExpr("movie_id", "title AS dim_title")
    return (
        summarize_loaded_movies(state)
        .join(titles_df, "movie_id", "left")
        .select(
            "movie_id",
            "title",
            "profit",
            "updated_at",
            "language_code",
            "status",
            "dim_title",
            *BRIDGES_BY_NAME,
        )
    )


def backfill(warehouse: Warehouse, silver: SilverLayer) -> DataFrame:
    """Load silver snapshots starting at the first day not yet backfilled, and report each table's daily growth.

    The backfilled days are published with the tables, so a restart cannot skip or repeat one. A late-arriving
    snapshot is loaded together with all later ones, so that the latest values still take precedence.
    """
    before = warehouse.own_all()
    completed_days = before.notes.get("backfilled_days", [])
    days = list(dropwhile(lambda day: str(day) in completed_days, silver.days()))
    silver_df = silver.read(days)
    after = (
        load(
            warehouse,
            silver_df,
            backfilled_days=sorted({*completed_days, *map(str, days)}),
        )
        if days
        else before
    )
    return _compute_table_growth(before, after, silver_df, days)


def _compute_table_growth(
    before: TableSetState,
    after: TableSetState,
    silver: DataFrame,
    days: Sequence[dt.date],
) -> DataFrame:
    movies_df = silver.filter("id IS NOT NULL").selectExpr(
        "id AS movie_id", "snapshot_date AS loaded_on"
    )

    def get_insert_dates(name: str) -> DataFrame:
        """Return one row per table row with the snapshot date that inserted it, or null if it already existed."""
        existing_df = before.table(name)
        if name in (FACT, DIM_MOVIES):
            added_df = get_first_seen_new_keys(
                movies_df, existing_df, ["movie_id"], "loaded_on"
            )
        else:
            added_df = after.appended_since(before, name)
        dates_df = added_df.select("loaded_on").union(existing_df.selectExpr("NULL"))
        return dates_df.selectExpr(
            f"'{name}' AS table_name", "loaded_on AS snapshot_date", "1 AS n"
        )

    zero_counts = [
        {"table_name": name, "snapshot_date": day, "n": 0}
        for name in after.schemas
        for day in days
    ]
    zeros_df = create_literal_df(
        silver.sparkSession,
        zero_counts,
        "table_name: string, snapshot_date: date, n: int",
    )
    growth_df = (
        union_all([zeros_df, *map(get_insert_dates, after.schemas)])
        .groupBy("snapshot_date", "table_name")
        .agg(F.sum("n").alias("rows_added"))
    )
    cumulative_window = Window.partitionBy("table_name").orderBy(
        F.asc_nulls_first("snapshot_date")
    )
    return growth_df.withColumn(
        "row_count", F.sum("rows_added").over(cumulative_window)
    ).filter("snapshot_date IS NOT NULL")


def gold_backfill(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill all pending silver snapshots into the warehouse and report each table's growth."""
    return backfill(branch_warehouse(spark, folder, output), open_silver(spark, folder))


def _load_all_days(
    spark: SparkSession, folder: str, output: str | None, tables: Sequence[str]
) -> TableSetState:
    return load(
        branch_warehouse(spark, folder, output),
        open_silver(spark, folder).read(),
        tables,
    )


def _get_added_members(
    state: TableSetState, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return the members added by loads, with ``key_order`` ranking them by key within each table."""
    added_df = union_all(
        state.table(dimension.table, lineage=True)
        .withColumn("table_name", F.lit(dimension.table))
        .toDF("member_id", "member_name", "added_on", "table_name")
        for dimension in dimensions
    ).filter("added_on IS NOT NULL")
    # Loads assign consecutive keys, so the offset from the minimum key gives the order without a sort.
    min_ids = nested_literal(
        dict(added_df.groupBy("table_name").min("member_id").collect()),
        "map<string, bigint>",
    )
    key_order = added_df.member_id - min_ids[added_df.table_name] + 1
    return added_df.select(
        "table_name",
        "member_name",
        "member_id",
        key_order.alias("key_order"),
        "added_on",
    )


def dim_language_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert new language codes in first-seen order and return the whole dimension."""
    table = model.LANGUAGE.table
    languages_df = _load_all_days(spark, folder, output, [table]).table(
        table, lineage=True
    )
    ranked_df = add_running_totals(
        languages_df.withColumn("members", F.lit(1)), [], ["id"], ["members"]
    )
    return ranked_df.selectExpr(
        "language_code", "id", "members_through AS key_order", "loaded_on AS added_on"
    )


def dim_company_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert and return new production companies, assigning keys by first-seen date and then name."""
    state = _load_all_days(spark, folder, output, [model.COMPANY.table])
    added_df = _get_added_members(state, [model.COMPANY]).drop("table_name")
    return added_df.toDF("company_name", "company_id", "key_order", "added_on")


def small_dimensions_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert and return new genres, countries and statuses, assigning keys by first-seen date and then name."""
    dimensions = [model.GENRE, model.COUNTRY, model.STATUS]
    return _get_added_members(
        _load_all_days(
            spark, folder, output, [dimension.table for dimension in dimensions]
        ),
        dimensions,
    )


def dim_movies_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest row per movie, filling missing titles and measures with defaults."""
    return _load_all_days(spark, folder, output, [DIM_MOVIES]).table(DIM_MOVIES)


def fact_movies_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert all silver snapshots into the fact table, inserting any new languages and statuses it references."""
    state = _load_all_days(spark, folder, output, [FACT])
    return join_dimensions(state).select(
        *model.MOVIE_COLUMNS, "language_code", "status", "updated_at"
    )


def _merge_bridge(
    spark: SparkSession, folder: str, output: str | None, bridge: Bridge
) -> DataFrame:
    state = _load_all_days(spark, folder, output, [bridge.table])
    members_df = state.table(bridge.dimension.table).withColumnRenamed(
        bridge.dimension.key, bridge.member_key
    )
    return lookup_join(
        state.table(bridge.table, lineage=True), members_df, [bridge.member_key]
    )


def _merge_and_summarize_bridge(
    spark: SparkSession, folder: str, output: str | None, bridge: Bridge
) -> DataFrame:
    return (
        _merge_bridge(spark, folder, output, bridge)
        .groupBy("movie_id", bridge.dimension.name)
        .agg(F.count("*").alias("link_rows"), F.min("loaded_on").alias("added_on"))
    )


def bridge_genre_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert new movie-genre links from all silver snapshots and return all links by genre name."""
    return _merge_and_summarize_bridge(spark, folder, output, model.GENRE_BRIDGE)


def bridge_company_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert new movie-company links from all silver snapshots and return all links by company name."""
    return _merge_and_summarize_bridge(spark, folder, output, model.COMPANY_BRIDGE)


def bridge_country_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert new movie-country links from all silver snapshots and return all links by country name."""
    return _merge_and_summarize_bridge(spark, folder, output, model.COUNTRY_BRIDGE)


def bridge_language_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Link each movie to every original language that it has been loaded with."""
    return _merge_bridge(spark, folder, output, model.LANGUAGE_BRIDGE).selectExpr(
        "movie_id", "language_code", "language_id", "loaded_on AS added_on"
    )


def load_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview what the latest silver snapshot would insert, update or set to null in the fact table, without writing."""
    values = F.struct(*LOADED_FIELDS)
    incoming_df = load_staging(spark, folder).select("movie_id", values.alias("new"))
    existing_df = join_dimensions(open_warehouse(spark, folder)).withColumnRenamed(
        "language_code", "original_language"
    )
    nulled_fields = matching_labels(
        {
            name: F.expr(f"old.{name} IS NOT NULL AND new.{name} IS NULL")
            for name in LOADED_FIELDS
        }
    )
    diff_df = incoming_df.join(
        existing_df.select("movie_id", values.alias("old")), "movie_id", "left"
    ).withColumn(
        "changed", join_with_commas(differing_fields("old", "new", LOADED_FIELDS))
    )
    action = (
        F.when(F.isnull("old"), "insert")
        .when(diff_df.changed == "", "unchanged")
        .otherwise("update")
    )
    return diff_df.select(
        "movie_id",
        action.alias("load_action"),
        F.when(action == "update", diff_df.changed).alias("changed_fields"),
        F.size(nulled_fields).alias("erased_values"),
    )
