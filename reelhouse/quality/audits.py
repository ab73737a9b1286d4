"""Warehouse audits: key constraints, referential integrity, fact values, and unused or stale rows."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.lists import list_names
from reelhouse.model import (
    DIMENSIONS,
    FACT,
    FACT_DIMENSIONS,
    LIST_BRIDGES,
    LIST_FIELDS,
    Bridge,
    Dimension,
)
from reelhouse.operators import constraints
from reelhouse.operators.constraints import ForeignKey, UniqueKey
from reelhouse.operators.joins import lookup_join, union_all
from reelhouse.quality.suites import FACT_SUITE
from reelhouse.sources.lake import open_silver
from reelhouse.sources.silver import get_latest_per_movie
from reelhouse.sources.warehouse import (
    read_dimension_members,
    read_named_links,
    open_warehouse,
)
from reelhouse.storage import output_folder, releases_staging, replace_table, stage

UNIQUE_KEYS = (
    UniqueKey(FACT, "primary", ("movie_id",)),
    *(
        UniqueKey(dimension.table, "primary", (dimension.key,))
        for dimension in DIMENSIONS
    ),
    *(
        UniqueKey(dimension.table, "natural", (dimension.name,))
        for dimension in DIMENSIONS
    ),
    *(
        UniqueKey(bridge.table, "primary", ("movie_id", bridge.member_key))
        for bridge in LIST_BRIDGES
    ),
)
FOREIGN_KEYS = (
    *(
        ForeignKey(dimension.used_by, dimension.used_as, dimension.table, dimension.key)
        for dimension in DIMENSIONS
    ),
    *(
        ForeignKey(bridge.table, "movie_id", FACT, "movie_id")
        for bridge in LIST_BRIDGES
    ),
)


def audit_keys(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Check that primary and natural keys are non-null and unique, write the violations and return a summary."""
    get_table = cache(open_warehouse(spark, folder).table)
    violations = constraints.key_violations(get_table, UNIQUE_KEYS)
    stored_violations = replace_table(
        violations, output_folder(spark, output), "key_violations"
    )
    return constraints.summarise_key_violations(
        get_table, UNIQUE_KEYS, stored_violations
    )


def audit_foreign_keys(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Check referential integrity, write the orphaned rows and return a summary."""
    get_table = cache(open_warehouse(spark, folder).table)
    orphans = replace_table(
        constraints.find_orphans(get_table, FOREIGN_KEYS),
        output_folder(spark, output),
        "orphans",
    )
    return constraints.summarise_foreign_key_violations(
        get_table, FOREIGN_KEYS, orphans
    )


def validate_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the fact table per load day to identify the loads that introduced invalid values."""
    fact = (
        open_warehouse(spark, folder)
        .table(FACT)
        .withColumn("load_day", F.col("updated_at").cast("date"))
    )
    return FACT_SUITE.evaluate(fact, ["load_day"]).selectExpr(
        "load_day", "column_name AS check_name", "evaluated", "unexpected", "success"
    )


def unused_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return dimension members that no stored movie references. Bridge rows for unknown movies are ignored."""
    state = open_warehouse(spark, folder)
    fact = state.table(FACT)

    def select_foreign_keys(df: DataFrame, dimension: Dimension) -> DataFrame:
        return df.selectExpr(
            f"'{dimension.table}' AS table_name",
            "movie_id",
            f"{dimension.used_as} AS member_id",
        )

    bridge_refs = union_all(
        select_foreign_keys(state.table(bridge.table), bridge.dimension)
        for bridge in LIST_BRIDGES
    )
    fact_refs = [select_foreign_keys(fact, dimension) for dimension in FACT_DIMENSIONS]
    all_refs = union_all(
        [*fact_refs, lookup_join(bridge_refs, fact.select("movie_id"), ["movie_id"])]
    )
    all_members = union_all(
        read_dimension_members(state, dim).selectExpr(
            f"'{dim.table}' AS table_name", "*"
        )
        for dim in DIMENSIONS
    )
    ref_counts = all_refs.groupBy("table_name", "member_id").count()
    return (
        all_members.join(ref_counts, ["table_name", "member_id"], "left")
        .filter("count IS NULL")
        .drop("count")
    )


@releases_staging
def stale_bridge_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find bridge links absent from a movie's latest silver row. They remain because bridge loads are append-only."""
    state = open_warehouse(spark, folder)
    latest = get_latest_per_movie(open_silver(spark, folder).read(), LIST_FIELDS)
    parsed_lists = stage(
        latest.withColumns({field: list_names(F.col(field)) for field in LIST_FIELDS}),
        "current-names",
    )

    def find_stale_links(bridge: Bridge) -> DataFrame:
        field = bridge.dimension.source_field
        current_names = parsed_lists.selectExpr(
            "movie_id", "snapshot_date AS checked_on", f"{field} AS names"
        )
        joined = lookup_join(
            read_named_links(state, bridge), current_names, ["movie_id"]
        )
        return joined.filter("NOT array_contains(names, member_name)").select(
            F.lit(bridge.table).alias("table_name"),
            "movie_id",
            "member_id",
            "member_name",
            "checked_on",
        )

    return union_all(map(find_stale_links, LIST_BRIDGES)).distinct()
