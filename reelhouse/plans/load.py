"""Merge daily silver snapshots into the warehouse and publish them atomically.

Dimensions and bridges are append-only, so a load writes only their new rows. The two movie tables are
upserted. All snapshots in a load share the same few shuffles, and the result matches loading them in order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import model
from reelhouse.functions.lists import list_names
from reelhouse.model import DIM_MOVIES, FACT, Bridge, Dimension
from reelhouse.operators.joins import all_rows, lookup_join, make_key_filter, union_all
from reelhouse.operators.merge import (
    get_new_records,
    assign_keys,
    get_first_seen_new_keys,
    get_newer_records,
    upsert,
)
from reelhouse.parallel import run_concurrently
from reelhouse.sources.silver import (
    SilverLayer,
    get_arrival_order_columns,
    get_latest_per_movie,
)
from reelhouse.sources.table_set import Transaction, TableSetState
from reelhouse.sources.warehouse import Warehouse, read_dimension_members
from reelhouse.storage import stage, temporary_staging

# Defaults that replace nulls in dim_movies. The fact table keeps its nulls.
MOVIE_DEFAULTS = {
    "title": "Unknown Title",
    "revenue": 0,
    "budget": 0,
    "profit": 0,
    "vote_average": 0,
    "vote_count": 0,
    "popularity": 0,
}

# Silver fields loaded into the movie tables, in the order used to report changes.
LOADED_FIELDS = (
    *(name for name in model.MOVIE_COLUMNS if name not in ("movie_id", "profit")),
    *(dimension.source_field for dimension in model.FACT_DIMENSIONS),
)


def load_latest(
    spark: SparkSession, silver_folder: str, warehouse_folder: str
) -> TableSetState:
    """Merge the latest silver snapshot into the warehouse, creating the warehouse if it does not exist."""
    return load(
        Warehouse(spark, warehouse_folder), SilverLayer(spark, silver_folder).latest()
    )


def load(
    warehouse: Warehouse,
    silver: DataFrame,
    tables: Collection[str] = tuple(model.WAREHOUSE_TABLES),
    trickle: bool = False,
    **metadata: Any,
) -> TableSetState:
    """Merge ``silver`` rows into ``tables`` and the dimensions they reference, in a single transaction.

    The load is idempotent. Rows with a null id are skipped and bridge links are never deleted.
    ``metadata`` is published with the tables.

    A daily snapshot touches most movies, so the movie tables are rewritten. Set ``trickle`` for out-of-order
    streaming micro-batches: only changed movies are written, and only a later snapshot date updates a movie.
    """
    bridges = [bridge for bridge in model.BRIDGES if bridge.table in tables]
    referenced = {bridge.dimension for bridge in bridges}.union(
        model.FACT_DIMENSIONS if FACT in tables else ()
    )
    dimensions = [
        dimension
        for dimension in model.DIMENSIONS
        if dimension.table in tables or dimension in referenced
    ]
    movie_tables = [name for name in (FACT, DIM_MOVIES) if name in tables]

    txn = warehouse.draft()
    with temporary_staging(warehouse.spark):
        merge = _Merge(txn, silver, dimensions, bool(movie_tables), trickle)
        merge.write(movie_tables, bridges)
    return txn.publish(**metadata, highest_keys=merge.highest_keys)


def reload_days(
    warehouse: Warehouse,
    silver: SilverLayer,
    earlier_days: Sequence[dt.date],
    days: Sequence[dt.date],
    **metadata: Any,
) -> TableSetState:
    """Reload ``days``, the most recently loaded dates, from their current snapshots in a single transaction.

    Rows that came only from the superseded snapshots are removed. Remaining members keep their keys, and a movie
    that is no longer in these snapshots reverts to its state after ``earlier_days``.
    """
    if missing_days := set(days).difference(silver.days()):
        raise FileNotFoundError(
            f"Cannot reload {min(missing_days)}: {silver.folder} has no snapshot of it"
        )
    txn = warehouse.draft()
    silver_df = silver.read(days)
    with temporary_staging(warehouse.spark):
        previous_df = txn.base.table(FACT, lineage=True).filter(
            F.col("loaded_on").isin(*days)
        )
        removed_ids_df = stage(
            get_new_records(
                previous_df.selectExpr("movie_id AS id"), silver_df, ["id"]
            ),
            "withdrawn",
        )
        baseline_dfs = {}
        if not removed_ids_df.isEmpty():
            silver_df = silver_df.unionByName(
                silver.read(earlier_days).join(removed_ids_df, "id", "left_semi")
            )
            for name in (FACT, DIM_MOVIES):
                imported_df = (
                    warehouse.state(1)
                    .table(name, lineage=True)
                    .filter("loaded_on IS NULL")
                )
                baseline_dfs[name] = imported_df.join(
                    removed_ids_df.toDF("movie_id"), "movie_id", "left_semi"
                )
        merge = _CorrectionMerge(txn, silver_df, days, baseline_dfs)
        merge.write((FACT, DIM_MOVIES), model.BRIDGES)
    return txn.publish(**metadata, highest_keys=merge.highest_keys)


def build_staging_movies(silver: DataFrame) -> DataFrame:
    """Return each movie's latest record with ``profit``, which is null if revenue or budget is null."""
    latest_df = get_latest_per_movie(silver, LOADED_FIELDS).withColumnRenamed(
        "snapshot_date", "loaded_on"
    )
    return latest_df.withColumn("profit", F.col("revenue") - F.col("budget"))


class _Merge:
    """Stage a load's input once, assign surrogate keys to new members, and write each target table."""

    def __init__(
        self,
        txn: Transaction,
        silver: DataFrame,
        dimensions: Sequence[Dimension],
        movies: bool,
        trickle: bool,
    ):
        self._draft = txn
        self._base = txn.base
        self._dimensions = dimensions
        self._trickle = trickle
        self._movies, self._names, max_keys = run_concurrently(
            silver.sparkSession,
            [
                lambda: (
                    stage(build_staging_movies(silver), "movies") if movies else None
                ),
                lambda: (
                    stage(_parse_dimension_names(silver, dimensions), "names")
                    if dimensions
                    else None
                ),
                lambda: _get_max_keys(txn.base, dimensions),
            ],
        )
        self._new, self.highest_keys = _build_new_members(
            txn.base, self._names, dimensions, max_keys
        )
        batch_df = self._movies if movies else self._names
        self._narrow = make_key_filter(batch_df, "movie_id") if trickle else all_rows

    def write(self, movie_tables: Sequence[str], bridges: Sequence[Bridge]) -> None:
        run_concurrently(
            self._base.spark,
            [
                *(partial(self.upsert_movies, name) for name in movie_tables),
                *(partial(self.add_links, bridge) for bridge in bridges),
                *(
                    partial(self.add_members, dimension)
                    for dimension in self._dimensions
                ),
            ],
        )

    def add_members(self, dimension: Dimension) -> None:
        if dimension.table in self._new:
            self._draft.append(
                dimension.table,
                self._new[dimension.table].selectExpr(
                    f"member_id AS {dimension.key}",
                    f"member_name AS {dimension.name}",
                    "loaded_on",
                ),
            )
        else:
            self._draft.own(dimension.table)

    def add_links(self, bridge: Bridge) -> None:
        """Link each movie to every dimension member that matches by name, skipping existing links."""
        keys_df = self._members(bridge.dimension).withColumnRenamed(
            "member_id", bridge.member_key
        )
        links_df = lookup_join(
            self._mentions(bridge.dimension), keys_df, ["member_name"]
        )
        existing_df = self._draft.state().table(bridge.table, narrow=self._narrow)
        self._draft.append(
            bridge.table,
            get_first_seen_new_keys(
                links_df, existing_df, ["movie_id", bridge.member_key], "loaded_on"
            ),
        )

    def upsert_movies(self, name: str) -> None:
        updates_df = (
            self._fact_rows() if name == FACT else self._movies.fillna(MOVIE_DEFAULTS)
        )
        if self._trickle:
            self._draft.own(name)
            self._draft.update(
                name,
                get_newer_records(
                    updates_df, self._stored_movies(name), ["movie_id"], "loaded_on"
                ),
            )
        else:
            # Spark knows the size of the staged movies, so a small load avoids shuffling the target table.
            self._draft.replace(
                name,
                upsert(
                    self._stored_movies(name),
                    updates_df,
                    ["movie_id"],
                    batch_keys=self._movies,
                ),
            )

    def _stored_movies(self, name: str) -> DataFrame:
        return self._base.table(name, lineage=True, narrow=self._narrow)

    def _mentions(self, dimension: Dimension) -> DataFrame:
        return self._names.selectExpr(
            "movie_id", "loaded_on", f"explode({dimension.table}) AS member_name"
        )

    def _fact_rows(self) -> DataFrame:
        """Return the movies with their dimension keys, using the lowest key if a member name is duplicated."""
        fact_df = self._movies.selectExpr(
            "*", "CAST(loaded_on AS TIMESTAMP_NTZ) AS updated_at"
        )
        for dimension in model.FACT_DIMENSIONS:
            keys_df = (
                self._members(dimension)
                .dropna()
                .groupBy("member_name")
                .min("member_id")
            )
            fact_df = lookup_join(
                fact_df,
                keys_df.toDF(dimension.source_field, dimension.used_as),
                [dimension.source_field],
                "left",
            )
        return fact_df

    def _members(self, dimension: Dimension) -> DataFrame:
        existing_df = read_dimension_members(self._base, dimension)
        new_df = self._new.get(dimension.table)
        return (
            existing_df
            if new_df is None
            else existing_df.union(new_df.selectExpr("member_id", "member_name"))
        )


class _CorrectionMerge(_Merge):
    """A merge that first removes the rows previously loaded for ``days`` from each table.

    ``baseline_dfs`` maps each movie table to rows that predate the first load, restored unless ``silver`` has them.
    """

    def __init__(
        self,
        txn: Transaction,
        silver: DataFrame,
        days: Sequence[dt.date],
        baseline_dfs: dict[str, DataFrame],
    ):
        super().__init__(txn, silver, model.DIMENSIONS, movies=True, trickle=False)
        self._taken_back = F.coalesce(F.col("loaded_on").isin(*days), F.lit(False))
        self._opening = baseline_dfs

    def add_members(self, dimension: Dimension) -> None:
        existing_df = self._base.table(dimension.table, lineage=True)
        first_seen_df = (
            self._mentions(dimension).groupBy("member_name").agg(F.min("loaded_on"))
        )
        still_referenced_df = (
            existing_df.filter(self._taken_back)
            .drop("loaded_on")
            .join(first_seen_df.toDF(dimension.name, "loaded_on"), dimension.name)
        )
        self._draft.replace(
            dimension.table,
            self._kept(dimension.table).unionByName(still_referenced_df),
        )
        super().add_members(dimension)

    def add_links(self, bridge: Bridge) -> None:
        self._draft.replace(bridge.table, self._kept(bridge.table))
        super().add_links(bridge)

    def _stored_movies(self, name: str) -> DataFrame:
        return (
            self._kept(name).unionByName(self._opening[name])
            if self._opening
            else self._kept(name)
        )

    def _kept(self, name: str) -> DataFrame:
        return self._base.table(name, lineage=True).filter(~self._taken_back)


def _parse_dimension_names(
    silver: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Extract each row's member names into one array per dimension, so that each list field is parsed once."""
    list_fields = [
        dimension.source_field
        for dimension in dimensions
        if dimension.source_field in model.LIST_FIELDS
    ]

    def build_names_expr(field: str) -> str:
        return (
            f"parsed[{list_fields.index(field)}]"
            if field in list_fields
            else f"IF({field} IS NULL, NULL, array({field}))"
        )

    parsed = (
        F.transform(F.array(*list_fields), list_names) if list_fields else F.lit(None)
    )
    return (
        silver.filter("id IS NOT NULL")
        .withColumn("parsed", parsed)
        .selectExpr(
            "id AS movie_id",
            "snapshot_date AS loaded_on",
            f"struct({', '.join(get_arrival_order_columns(silver))}) AS arrival",
            *[
                f"{build_names_expr(dimension.source_field)} AS {dimension.table}"
                for dimension in dimensions
            ],
        )
    )


def _get_max_keys(
    base: TableSetState, dimensions: Sequence[Dimension]
) -> dict[str, int]:
    """Return the highest key ever used per dimension, including orphaned foreign keys so they are never reused.

    Each load records these in its metadata, so only imported tables need to be scanned, and only once.
    """
    recorded_max_keys = base.notes.get("highest_keys", {})
    key_columns = dict.fromkeys(
        [
            *((dimension, dimension.table, dimension.key) for dimension in dimensions),
            *(
                (dimension, dimension.used_by, dimension.used_as)
                for dimension in dimensions
            ),
            *(
                (bridge.dimension, bridge.table, bridge.member_key)
                for bridge in model.BRIDGES
            ),
        ]
    )
    key_dfs = [
        base.table(table).selectExpr(f"{column} AS {dimension.table}")
        for dimension, table, column in key_columns
        if dimension in dimensions
        and dimension.table not in recorded_max_keys
        and base.folders.get(table)
    ]
    if not key_dfs:
        return recorded_max_keys
    used_keys_df = union_all(key_dfs)
    max_keys_df = used_keys_df.selectExpr(
        *[f"greatest(max({name}), 0) AS {name}" for name in used_keys_df.columns]
    )
    return {**recorded_max_keys, **max_keys_df.first().asDict()}


def _find_new_names(
    base: TableSetState,
    names_df: DataFrame,
    dimensions: Sequence[Dimension],
    order_expr: str,
) -> DataFrame:
    """Return names not yet in their dimension, each with its minimum ``order_expr``, in one pass for all dimensions."""
    stack_args = ", ".join(
        f"'{dimension.table}', {dimension.table}" for dimension in dimensions
    )
    stacked_df = names_df.selectExpr(
        f"{order_expr} AS seen",
        f"stack({len(dimensions)}, {stack_args}) AS (table_name, names)",
    )
    exploded_df = stacked_df.selectExpr(
        "table_name", "explode(names) AS member_name", "seen"
    )
    existing_df = union_all(
        base.table(dimension.table).selectExpr(
            f"'{dimension.table}' AS table_name", f"{dimension.name} AS member_name"
        )
        for dimension in dimensions
    )
    return get_first_seen_new_keys(
        exploded_df, existing_df, ["member_name", "table_name"], "seen"
    )


def _build_new_members(
    base: TableSetState,
    names_df: DataFrame,
    dimensions: Sequence[Dimension],
    max_keys: dict[str, int],
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Return the new members with their surrogate keys, and the updated maximum key, per dimension table.

    Keys are assigned by first-seen date, then by arrival order or by name, depending on the dimension.
    """
    new_name_dfs = []
    if by_name := [dimension for dimension in dimensions if not dimension.first_seen]:
        new_name_dfs.append(
            _find_new_names(base, names_df, by_name, "loaded_on").withColumnRenamed(
                "seen", "loaded_on"
            )
        )
    if by_arrival := [dimension for dimension in dimensions if dimension.first_seen]:
        new_name_dfs.append(
            _find_new_names(
                base, names_df, by_arrival, "struct(loaded_on, arrival)"
            ).select("*", "seen.loaded_on")
        )
    if not new_name_dfs:
        return {}, max_keys
    order_columns = ["loaded_on", *(["seen"] if by_arrival else []), "member_name"]
    return assign_keys(
        union_all(new_name_dfs), "member_id", "table_name", order_columns, max_keys
    )
