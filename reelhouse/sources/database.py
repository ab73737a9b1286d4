"""Parallel reads and writes to a SQL database over JDBC."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.storage import is_single_process

SETTINGS_PREFIX = "spark.reelhouse.jdbc."
ENVIRONMENT_SETTINGS = {
    "url": "REELHOUSE_JDBC_URL",
    "user": "REELHOUSE_JDBC_USER",
    "password": "REELHOUSE_JDBC_PASSWORD",
}

_DEFAULT_OPTIONS = {
    "batchsize": "10000",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}


class Database:
    """Database client configured with Spark JDBC ``options``. ``numPartitions`` caps the connections per table."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self.spark = spark
        self._options = {**_DEFAULT_OPTIONS, **options}
        self._connections = int(self._options.pop("numPartitions", 8))

    @classmethod
    def configured(cls, spark: SparkSession, local_name: str = "reelhouse") -> Database:
        """Create a client from ``spark.reelhouse.jdbc.<option>`` settings or ``REELHOUSE_JDBC_*`` variables.

        Without a URL, a local session uses an in-memory database named ``local_name`` in Spark's bundled Derby.
        It needs no server but is only visible to this process, so a cluster must configure an external database.
        """
        options = {
            option: os.environ[env_var]
            for option, env_var in ENVIRONMENT_SETTINGS.items()
            if env_var in os.environ
        }
        for key, value in spark.conf.getAll.items():
            if key.startswith(SETTINGS_PREFIX):
                options[key.removeprefix(SETTINGS_PREFIX)] = value
        if "url" not in options:
            if not is_single_process(spark):
                raise RuntimeError(
                    f"Set {SETTINGS_PREFIX}url to a database that all executors can reach"
                )
            # Derby would otherwise leave a log file in the working directory.
            spark._jvm.System.setProperty(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )
            options["url"] = f"jdbc:derby:memory:{local_name};create=true"
        return cls(spark, options)

    def replace_table(self, name: str, rows: DataFrame) -> None:
        """Drop the table if it exists and recreate it with the schema and data of ``rows``."""
        # The writer's numPartitions option would coalesce, which also reduces the upstream stage's parallelism.
        self._write(name, rows.repartition(self._connections), "overwrite")

    def create_if_absent(
        self,
        name: str,
        template_df: DataFrame,
        index_columns: Sequence[str] = (),
        unique: bool = False,
    ) -> None:
        """Create an empty table with the schema of ``template_df`` and an optional index, if it does not exist."""
        with self._connection() as connection:
            if self._jdbc("JdbcUtils").tableExists(
                connection, self._jdbc_options(name)
            ):
                return
        self._write(name, template_df.limit(0), "errorifexists")
        if index_columns:
            index_type = "UNIQUE INDEX" if unique else "INDEX"
            self.execute(
                f"CREATE {index_type} {name}_keys ON {name} ({', '.join(map(self.quoted, index_columns))})"
            )

    def stage_rows(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Replace the contents of a staging table, indexed on ``keys``, with ``rows``.

        Each row gets a deterministic row number covered by a unique index, so a task retried after committing
        fails the write instead of inserting duplicates.
        """
        sorted_df = rows.repartition(self._connections, *keys).sortWithinPartitions(
            *keys
        )
        numbered_df = sorted_df.withColumn("row_no", F.monotonically_increasing_id())
        self.create_if_absent(name, numbered_df, [*keys, "row_no"], unique=True)
        self.execute(f"DELETE FROM {name}")
        self._write(name, numbered_df, "append")

    def execute(self, *statements: str) -> None:
        """Run ``statements`` in one transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def read_table(self, name: str, partition_column: str | None = None) -> DataFrame:
        """Read a table, in parallel over ranges of the integer ``partition_column`` if one is given."""
        if partition_column is None:
            return self._read(dbtable=name)
        quoted_column = self.quoted(partition_column)
        lower_bound, upper_bound = self._read(
            dbtable=f"(SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {name}) bounds"
        ).first()
        if lower_bound is None:
            return self._read(dbtable=name)
        num_partitions = max(1, min(self._connections, upper_bound - lower_bound))
        return self._read(
            dbtable=name,
            partitionColumn=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
        )

    def quoted(self, column: str) -> str:
        """Quote a column name using Spark's JDBC dialect for this database."""
        return self._dialect().quoteIdentifier(column)

    def _read(self, **options: object) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options, **options).load()

    def _write(self, name: str, rows: DataFrame, mode: str) -> None:
        rows.write.format("jdbc").options(**self._options, dbtable=name).mode(
            mode
        ).save()

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        """Open a connection on the driver, using the same connection factory as the executors."""
        connection = (
            self._dialect()
            .createConnectionFactory(self._jdbc_options("none"))
            .apply(-1)
        )
        try:
            yield connection
        finally:
            connection.close()

    def _dialect(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self._options["url"]
        )

    def _jdbc(self, class_name: str) -> Any:
        return getattr(
            self.spark._jvm,
            f"org.apache.spark.sql.execution.datasources.jdbc.{class_name}",
        )

    def _jdbc_options(self, table: str) -> Any:
        options = self.spark._jvm.PythonUtils.toScalaMap(
            {**self._options, "dbtable": table}
        )
        return self._jdbc("JdbcOptionsInWrite")(options)
