"""Recovery drills: inject a failure into a load and report what readers see before and after the retry.

Atomic publishing depends on the file system's rename and listing semantics. Run these drills on a new cluster or
storage system before relying on it. They use their own isolated warehouses.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from reelhouse.model import BRIDGES, DIM_MOVIES, FACT
from reelhouse.operators.joins import union_all
from reelhouse.plans.daily_run import catch_up
from reelhouse.plans.load import load
from reelhouse.sources.lake import Lake, open_silver
from reelhouse.sources.table_set import Transaction, TableSetState
from reelhouse.sources.warehouse import (
    Warehouse,
    branch_warehouse,
    open_warehouse,
    count_table_rows,
)

_BRIDGE_TABLES = tuple(bridge.table for bridge in BRIDGES)


class SimulatedOutage(Exception):
    """The failure injected by a drill."""


class _FailingWarehouse(Warehouse):
    """A warehouse where writes to ``failing_tables`` fail and all other writes succeed."""

    def __init__(self, warehouse: Warehouse, failing_tables: Collection[str]):
        super().__init__(warehouse.spark, warehouse.folder)
        self._broken = failing_tables

    def write_folder(self, name: str, rows: DataFrame) -> str:
        if name in self._broken:
            raise SimulatedOutage(f"Cannot write {name}")
        return super().write_folder(name, rows)


class _ReadOnlyWarehouse(Warehouse):
    """A warehouse where starting a transaction always fails."""

    def draft(self) -> Transaction:
        raise SimulatedOutage("Cannot begin a load")


def _expect_outage(job: Callable[[], TableSetState]) -> None:
    try:
        job()
    except SimulatedOutage:
        return
    raise RuntimeError("The drill's outage did not interrupt the job")


def gold_publish_rollback(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fail a load after dimensions and movies are written, retry it, and return the visible row counts at each step."""
    warehouse = branch_warehouse(spark, folder, output)
    silver_df = open_silver(spark, folder).latest()
    states = {"before": open_warehouse(spark, warehouse.folder)}
    _expect_outage(
        lambda: load(_FailingWarehouse(warehouse, _BRIDGE_TABLES), silver_df)
    )
    states["after_failure"] = open_warehouse(spark, warehouse.folder)
    load(warehouse, silver_df)
    states["after_retry"] = open_warehouse(spark, warehouse.folder)
    return union_all(
        count_table_rows(state).selectExpr(f"'{step}' AS moment", "*")
        for step, state in states.items()
    )


def restart_drill(
    spark: SparkSession, lake_folder: str, warehouse_folder: str
) -> DataFrame:
    """Load a lake's raw snapshots into a new warehouse, failing the last day twice, and return table row counts.

    The first failure occurs after that day's silver snapshot is written, the second after its dimensions are
    merged. Each restart resumes from persisted state. The counts must match those of an uninterrupted run.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    warehouse.create()
    *earlier_days, _ = Lake(spark, lake_folder).raw.days()
    if earlier_days:
        catch_up(lake_folder, warehouse, through=earlier_days[-1])
    fails_after_silver = _ReadOnlyWarehouse(spark, warehouse_folder)
    fails_after_dimensions = _FailingWarehouse(
        warehouse, (FACT, DIM_MOVIES, *_BRIDGE_TABLES)
    )
    for failing_warehouse in (fails_after_silver, fails_after_dimensions):
        _expect_outage(lambda: catch_up(lake_folder, failing_warehouse))
    return count_table_rows(catch_up(lake_folder, Warehouse(spark, warehouse_folder)))
