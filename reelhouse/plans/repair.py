"""Repair violations of the warehouse's unique and foreign key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.model import (
    BRIDGES,
    DIMENSIONS,
    FACT,
    FACT_DIMENSIONS,
    Bridge,
    Dimension,
)
from reelhouse.operators import constraints
from reelhouse.operators.joins import lookup_join, with_size_hint, union_all
from reelhouse.operators.merge import row_differences
from reelhouse.parallel import run_concurrently
from reelhouse.quality.audits import FOREIGN_KEYS, UNIQUE_KEYS
from reelhouse.sources.table_set import TableSetState
from reelhouse.sources.warehouse import (
    Warehouse,
    branch_warehouse,
    read_bridge_links,
    read_dimension_members,
    count_table_rows,
)
from reelhouse.storage import checkpoint, replace_partitions, stage, temporary_staging

QUARANTINE = "quarantine"

# Imported rows have a null loaded_on, which counts as earlier than any date.
_FIRST_LOADED_ON_EXPR = (
    "IF(count(loaded_on) = count(*), min(loaded_on), NULL) AS loaded_on"
)


def _union_dimension_members(state: TableSetState) -> DataFrame:
    return union_all(
        read_dimension_members(state, dimension).withColumn(
            "table_name", F.lit(dimension.table)
        )
        for dimension in DIMENSIONS
    )


class _RepairPlan:
    """Compute the repaired version of each table in ``state``, evaluating every member and link once.

    The dimensions share one join, and the bridges share one join to the fact table, because each additional
    query and shuffle also uses driver memory.
    """

    def __init__(self, state: TableSetState, row_counts: Mapping[str, int]):
        self._state, self._row_counts = state, row_counts
        self._members = stage(self._kept_ids(), "kept-ids")
        self._links = stage(self.judged(self._stored_links), "judged-links")

    def _kept_ids(self) -> DataFrame:
        members_df = _union_dimension_members(self._state)
        join_keys = ["table_name", "member_name"]
        min_ids_df = members_df.groupBy(*join_keys).agg(
            F.min("member_id").alias("kept_id")
        )
        # Names can be arbitrarily long, so avoid a broadcast join even when there are few rows.
        return lookup_join(members_df, min_ids_df.hint("merge"), join_keys).drop(
            "member_name"
        )

    def _kept(self, dimension: Dimension) -> DataFrame:
        id_map_df = self._members.filter(F.col("table_name") == dimension.table).drop(
            "table_name"
        )
        return with_size_hint(id_map_df, self._row_counts[dimension.table])

    def _stored_links(self, bridge: Bridge) -> DataFrame:
        return self._state.table(bridge.table, lineage=True).withColumnRenamed(
            bridge.member_key, "member_id"
        )

    def dimension(self, dimension: Dimension) -> DataFrame:
        grouped = self._state.table(dimension.table, lineage=True).groupBy(
            dimension.name
        )
        return grouped.agg(
            F.min(dimension.key).alias(dimension.key), F.expr(_FIRST_LOADED_ON_EXPR)
        )

    def judged(self, get_links: Callable[[Bridge], DataFrame]) -> DataFrame:
        """Union all bridges' ``(movie_id, member_id)`` links, adding ``table_name``, ``kept_id`` and ``orphan``."""

        def resolve_member_ids(bridge: Bridge) -> DataFrame:
            links_df = lookup_join(
                get_links(bridge), self._kept(bridge.dimension), ["member_id"], "left"
            )
            return links_df.withColumn("table_name", F.lit(bridge.table))

        movies_df = self._state.table(FACT).selectExpr("movie_id", "true AS has_movie")
        movies_df = with_size_hint(movies_df, self._row_counts[FACT])
        joined_df = lookup_join(
            union_all(map(resolve_member_ids, BRIDGES)), movies_df, ["movie_id"], "left"
        )
        return joined_df.withColumn(
            "orphan", F.expr("kept_id IS NULL OR has_movie IS NULL")
        )

    def bridge(self, bridge: Bridge) -> DataFrame:
        valid_df = self._links.filter(F.col("table_name") == bridge.table).filter(
            "NOT orphan"
        )
        return valid_df.groupBy(
            "movie_id", F.col("kept_id").alias(bridge.member_key)
        ).agg(F.expr(_FIRST_LOADED_ON_EXPR))

    def fact(self) -> DataFrame:
        movies_df = self._state.table(FACT, lineage=True)
        for dimension in FACT_DIMENSIONS:
            id_map_df = self._kept(dimension).withColumnRenamed(
                "member_id", dimension.used_as
            )
            joined_df = lookup_join(movies_df, id_map_df, [dimension.used_as], "left")
            movies_df = joined_df.drop(dimension.used_as).withColumnRenamed(
                "kept_id", dimension.used_as
            )
        return movies_df

    def set_aside(self) -> DataFrame:
        """Return the rows to quarantine: orphan links and fact foreign keys with no matching member."""

        def find_unmatched_keys(dimension: Dimension) -> DataFrame:
            keys_df = (
                self._state.table(FACT)
                .selectExpr("movie_id", f"{dimension.used_as} AS member_id")
                .dropna()
            )
            unmatched_df = lookup_join(
                keys_df, self._kept(dimension), ["member_id"], "left_anti"
            )
            return unmatched_df.withColumns(
                {"table_name": F.lit(FACT), "column_name": F.lit(dimension.used_as)}
            )

        member_keys = F.create_map(
            *(
                F.lit(name)
                for bridge in BRIDGES
                for name in (bridge.table, bridge.member_key)
            )
        )
        orphans_df = self._links.filter("orphan").withColumn(
            "column_name", member_keys[F.col("table_name")]
        )
        quarantine_df = union_all(
            [orphans_df, *map(find_unmatched_keys, FACT_DIMENSIONS)]
        )
        return quarantine_df.select(
            "table_name", "column_name", "movie_id", "member_id"
        )

    def changes_in(self, published: TableSetState) -> DataFrame:
        """Return the members and links whose row count differs in ``published``, each with the ``reason``."""
        member_diff_df = row_differences(
            _union_dimension_members(self._state), _union_dimension_members(published)
        )
        link_diff_df = self.judged(
            lambda bridge: row_differences(
                read_bridge_links(self._state, bridge),
                read_bridge_links(published, bridge),
            )
        )
        reason_expr = """CASE WHEN orphan THEN 'orphan' WHEN kept_id <> member_id THEN 'merged'
                         WHEN rows_before = 0 THEN 'moved_here' ELSE 'repeated' END AS reason"""
        changes_df = union_all(
            [
                link_diff_df.selectExpr("*", reason_expr),
                member_diff_df.selectExpr("*", "'merged' AS reason"),
            ]
        )
        return changes_df.select(
            "table_name", "movie_id", "member_id", "reason", "rows_before", "rows_after"
        )


def _assert_constraints(state: TableSetState, row_counts: Mapping[str, int]) -> None:
    read_table = cache(state.table)
    checks = [
        constraints.key_violations(read_table, UNIQUE_KEYS).first,
        constraints.find_orphans(read_table, FOREIGN_KEYS, row_counts).first,
    ]
    if violations := [row for row in run_concurrently(state.spark, checks) if row]:
        raise ValueError(
            f"The repaired tables still break a constraint, so nothing was published: {violations[0]}"
        )


def repair(warehouse: Warehouse) -> DataFrame:
    """Deduplicate dimension members and bridge links, restore referential integrity, and publish the warehouse.

    Members with the same name merge into the lowest id, and foreign keys are remapped to it. Orphan links are removed
    and unmatched fact keys set to null; both are saved under ``quarantine``, partitioned by source version.
    Returns the changes to the dimensions and bridges.
    """
    spark, txn = warehouse.spark, warehouse.draft()
    # A repair adds no movies or members, so these counts are also upper bounds for the repaired tables.
    row_counts = dict(count_table_rows(txn.base).collect())
    with temporary_staging(spark):
        plan = _RepairPlan(txn.base, row_counts)
        repaired_dfs = {
            FACT: plan.fact(),
            **{dimension.table: plan.dimension(dimension) for dimension in DIMENSIONS},
            **{bridge.table: plan.bridge(bridge) for bridge in BRIDGES},
        }
        quarantine_df = plan.set_aside().withColumn("version", F.lit(txn.base.version))
        run_concurrently(
            spark,
            [
                *(partial(txn.replace, name, df) for name, df in repaired_dfs.items()),
                partial(
                    replace_partitions,
                    quarantine_df,
                    warehouse.folder,
                    QUARANTINE,
                    "version",
                ),
            ],
        )
        _assert_constraints(txn.state(), row_counts)
        return checkpoint(plan.changes_in(txn.publish()))


def warehouse_repair(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate members and links and quarantine orphans in a branch of the warehouse."""
    return repair(branch_warehouse(spark, folder, output))
