"""Helpers for building test data and comparing results."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from reelhouse.model import LAYER_TABLES, WAREHOUSE_TABLES

DAY_1, DAY_2, DAY_3 = (dt.date(2024, 3, day) for day in (1, 2, 4))

_CODE_NAME_STRUCT = pa.struct({"code": pa.string(), "name": pa.string()})
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(20,2)": pa.decimal128(20, 2),
    "decimal(21,2)": pa.decimal128(21, 2),
    "array<string>": pa.list_(pa.string()),
    "array<struct<code: string, name: string>>": pa.list_(_CODE_NAME_STRUCT),
    "struct<code: string, name: string>": _CODE_NAME_STRUCT,
}


def write_extract(
    path: Path, table: str, records: Iterable[Mapping | Sequence]
) -> None:
    """Write records to Parquet with the schema of ``table``. Omitted columns are null; row ids auto-increment."""
    columns = {**LAYER_TABLES, **WAREHOUSE_TABLES}[table]
    record_dicts = [
        record if isinstance(record, Mapping) else dict(zip(columns, record))
        for record in records
    ]
    records_with_ids = [
        {"row_id": row_id, **record}
        for row_id, record in enumerate(record_dicts, start=1)
    ]
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records_with_ids, schema), path)


def write_extracts(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write each table as a Parquet file in ``folder`` and return the folder path."""
    for table, records in tables.items():
        write_extract(folder / f"{table}.parquet", table, records)
    return str(folder)


def write_delivery(
    inbox: Path, day: dt.date, file_id: int, text: str, time: str = "020000"
) -> str:
    """Write a CSV file to ``inbox`` and return the inbox path."""
    inbox.mkdir(parents=True, exist_ok=True)
    (inbox / f"delivered_at={day:%Y%m%d}T{time},file_id={file_id}.csv").write_bytes(
        text.encode()
    )
    return str(inbox)


def at(day: dt.date, hour: int = 0) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour))


def _row_sort_key(row: Sequence) -> list:
    def value_sort_key(value: object) -> tuple:
        if isinstance(value, (int, float, Decimal)):
            return 1, (
                round(float(f"{value:.6g}"), 9) if isinstance(value, float) else value
            )
        return (0, 0) if value is None else (2, str(value))

    return [value_sort_key(value) for value in row]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, selecting only ``columns`` if any are given."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def evaluate(
    spark: SparkSession, values: Sequence, expression: Column, sql_type: str = "string"
) -> list:
    """Evaluate ``expression`` on a ``value`` column built from ``values`` and return the results in order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
    return [result for (result,) in df.select(expression).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final executed plan."""
    return re.split(
        r"\+- == Initial Plan ==", df._jdf.queryExecution().executedPlan().toString()
    )[0]


def _capture_queries(spark: SparkSession, action: Callable[[], object]) -> tuple:
    """Run ``action`` and return the SQL status store and the execution ids of the queries it triggered."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    first_execution_id = status_store.executionsList().last().executionId() + 1
    action()
    listener_bus.waitUntilEmpty()
    return status_store, range(
        first_execution_id, status_store.executionsList().last().executionId() + 1
    )


def count_table_scans(
    spark: SparkSession, table: str, action: Callable[[], object]
) -> int:
    """Count the planned file scans of ``table`` in the queries run by ``action``, before any reuse."""
    status_store, execution_ids = _capture_queries(spark, action)
    plans = [
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    ]
    return sum(
        len(re.findall(rf"^Location: .*{table}", plan, re.MULTILINE)) for plan in plans
    )


def get_broadcast_row_counts(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Return the row count of each broadcast exchange in the queries run by ``action``."""
    status_store, execution_ids = _capture_queries(spark, action)
    plan_graphs = "\n".join(
        status_store.planGraph(execution_id).makeDotFile(
            status_store.executionMetrics(execution_id)
        )
        for execution_id in execution_ids
    )
    counts = re.findall(
        r"<b>BroadcastExchange</b>.*?number of output rows: ([^<\"]+)", plan_graphs
    )
    return [int(re.sub(r"\D", "", count)) for count in counts]


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run ``statement`` in DuckDB against the extracts in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in {**LAYER_TABLES, **WAREHOUSE_TABLES}:
            if Path(folder, f"{table}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
                )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing doubles with a tolerance of 1e-9 and other values exactly."""

    def values_match(actual_value: object, expected_value: object) -> bool:
        if isinstance(actual_value, float) and expected_value is not None:
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9
            )
        return actual_value == expected_value

    actual, expected = (
        sorted(map(tuple, records), key=_row_sort_key) for records in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(values_match, *pair))
    ]
    assert not mismatches, f"found {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, folder: str, statement: str) -> None:
    columns, expected = run_sql(folder, statement)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)
