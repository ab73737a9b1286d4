"""The movie warehouse: eleven tables that are committed atomically, and common joins over them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.model import (
    BRIDGES_BY_NAME,
    FACT,
    FACT_DIMENSIONS,
    WAREHOUSE_TABLES,
    Bridge,
    Dimension,
)
from reelhouse.operators.joins import lookup_join, union_all
from reelhouse.parallel import run_concurrently
from reelhouse.sources.lake import Lake
from reelhouse.sources.table_set import TableSetState, TableSet
from reelhouse.sources.tables import table_path
from reelhouse.storage import Location, output_folder


class TableProvider(Protocol):
    """Interface for reading warehouse tables by name."""

    def table(self, name: str) -> DataFrame: ...


class Warehouse(TableSet):
    """The eleven tables of ``WAREHOUSE_TABLES`` under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, WAREHOUSE_TABLES)

    def create(self, initial_state: TableSetState | None = None) -> TableSetState:
        """Create the eleven typed tables, unless the warehouse already exists.

        Tables in ``initial_state`` are shallow-cloned: referenced in place and copied when a load first writes to
        them. The others start empty.
        """
        if self.versions():
            return self.state()
        txn = self.draft()
        if initial_state:
            txn.adopt(initial_state)
        return txn.publish()

    def own_all(self) -> TableSetState:
        """Copy all tables that still reference external data, so that their source can be modified or deleted."""
        txn = self.draft()
        run_concurrently(self.spark, [partial(txn.own, name) for name in self.schemas])
        return txn.base if txn.state() == txn.base else txn.publish()


def open_warehouse(spark: SparkSession, folder: str) -> TableSetState:
    """Load the latest state from ``folder``, which may be a warehouse, a lake containing one, or a folder of extracts."""
    location = Location(spark, folder)
    folder = location.absolute()
    existing_paths = {f"{folder}/{child}" for child in location.children()}
    if f"{folder}/_versions" in existing_paths:
        return Warehouse(spark, folder).state()
    if (warehouse_path := Lake(spark, folder).warehouse) in existing_paths:
        return Warehouse(spark, warehouse_path).state()
    schemas = {
        name: columns
        for name, columns in WAREHOUSE_TABLES.items()
        if table_path(folder, name) in existing_paths
    }
    return TableSetState(
        spark, schemas, {name: [table_path(folder, name)] for name in schemas}
    )


def branch_warehouse(
    spark: SparkSession, folder: str, output: str | None = None
) -> Warehouse:
    """Return the warehouse of the lake at ``output``, shallow-cloning it from ``folder`` if it does not exist.

    Loads into it leave the tables in ``folder`` untouched.
    """
    warehouse = Warehouse(spark, Lake(spark, output_folder(spark, output)).warehouse)
    warehouse.create(open_warehouse(spark, folder))
    return warehouse


def read_dimension_members(state: TableProvider, dimension: Dimension) -> DataFrame:
    """Read a dimension table as ``member_id`` and ``member_name``."""
    return state.table(dimension.table).toDF("member_id", "member_name")


def read_bridge_links(state: TableProvider, bridge: Bridge) -> DataFrame:
    """Read a bridge table as ``movie_id`` and ``member_id``, including duplicate and orphaned rows."""
    return state.table(bridge.table).toDF("movie_id", "member_id")


def read_named_links(state: TableProvider, bridge: Bridge) -> DataFrame:
    """Join a bridge table to its dimension to add ``member_name``, dropping unmatched links."""
    return lookup_join(
        read_bridge_links(state, bridge),
        read_dimension_members(state, bridge.dimension),
        ["member_id"],
    )


def aggregate_linked_names(
    state: TableProvider, bridge_names: Sequence[str]
) -> DataFrame:
    """Aggregate each linked movie's distinct member names into one sorted, ``|``-delimited column per bridge.

    ``bridge_names`` are keys of ``BRIDGES_BY_NAME``.
    """
    names_df = union_all(
        read_named_links(state, BRIDGES_BY_NAME[name]).withColumn("list", F.lit(name))
        for name in bridge_names
    )

    def concat_member_names(bridge_name: str) -> Column:
        member_names = F.sort_array(
            F.collect_set(F.when(F.col("list") == bridge_name, F.col("member_name")))
        )
        return F.when(F.size(member_names) > 0, F.array_join(member_names, "|")).alias(
            bridge_name
        )

    return names_df.groupBy("movie_id").agg(*map(concat_member_names, bridge_names))


def join_movies_to_bridge(
    state: TableSetState, bridge: Bridge, movies_df: DataFrame | None = None
) -> DataFrame:
    """Join ``movies_df`` (default: the fact table) to a bridge, giving one row per movie and distinct ``member_id``."""
    return lookup_join(
        read_bridge_links(state, bridge).distinct(),
        state.table(FACT) if movies_df is None else movies_df,
        ["movie_id"],
    )


def read_valid_links(state: TableSetState, bridge: Bridge) -> DataFrame:
    """Return the distinct links whose movie and dimension member both exist."""
    matched_df = lookup_join(
        join_movies_to_bridge(state, bridge),
        read_dimension_members(state, bridge.dimension),
        ["member_id"],
    )
    return matched_df.select("movie_id", "member_id")


def join_dimensions(
    state: TableProvider,
    dimensions: Sequence[Dimension] = FACT_DIMENSIONS,
    how: str = "left",
) -> DataFrame:
    """Join dimension names onto the fact table. Unmatched keys give null, or drop the row in an ``inner`` join."""
    movies_df = state.table(FACT)
    for dimension in dimensions:
        dimension_df = state.table(dimension.table).withColumnRenamed(
            dimension.key, dimension.used_as
        )
        movies_df = movies_df.join(dimension_df, dimension.used_as, how)
    return movies_df


def count_table_rows(state: TableSetState) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for every table, including empty ones, in a single aggregation."""
    zero_counts_sql = ", ".join(f"('{name}', 0)" for name in state.schemas)
    table_dfs = [
        state.table(name).selectExpr(f"'{name}' AS table_name", "1 AS n")
        for name in state.schemas
    ]
    combined_df = union_all(
        [
            *table_dfs,
            state.spark.sql(f"VALUES {zero_counts_sql} AS tables(table_name, n)"),
        ]
    )
    return combined_df.groupBy("table_name").sum("n").toDF("table_name", "row_count")
