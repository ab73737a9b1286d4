"""Helpers for reading Parquet tables with explicit schemas."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelhouse.model import LAYER_TABLES
from reelhouse.storage import Location

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format ``columns`` as a DDL schema string, such as ``id bigint, title string``."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


def with_finite_doubles(df: DataFrame, columns: Columns) -> DataFrame:
    """Replace NaN and infinite doubles with null. Spark sorts NaN and +Infinity above every finite number."""
    if "double" not in columns.values():
        return df
    return df.selectExpr(
        *[
            (
                f"IF(abs({name}) < double('Infinity'), {name}, NULL) AS {name}"
                if sql_type == "double"
                else name
            )
            for name, sql_type in columns.items()
        ]
    )


def read_parquet(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Columns,
    where: str | None = None,
    **options: str,
) -> DataFrame:
    """Read ``columns`` from ``paths``. Missing columns are null, and empty ``paths`` gives an empty DataFrame.

    Spark cannot push a filter through :func:`with_finite_doubles`, so ``where`` is also applied to the stored values
    to enable predicate pushdown. It must be a null-rejecting predicate.
    """
    if not paths:
        null_exprs = ", ".join(
            f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in columns.items()
        )
        return spark.sql(f"SELECT {null_exprs} LIMIT 0")
    df = spark.read.schema(to_ddl(columns)).options(**options).parquet(*paths)
    if where is None:
        return with_finite_doubles(df, columns)
    return with_finite_doubles(df.filter(where), columns).filter(where)


def read_if_present(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if the path does not exist."""
    return read_parquet(
        spark, [path] if Location(spark, path).exists() else [], columns
    )


def list_partition_days(spark: SparkSession, folder: str, column: str) -> list[dt.date]:
    """List the dates of the ``<column>=<day>`` partitions in ``folder``, in ascending order."""
    prefix = f"{column}="
    names = Location(spark, folder).children()
    return [
        dt.date.fromisoformat(name.removeprefix(prefix))
        for name in names
        if name.startswith(prefix)
    ]


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in a folder of extracts."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of ``LAYER_TABLES`` from a folder of extracts."""
    return read_parquet(spark, [table_path(folder, name)], LAYER_TABLES[name])
