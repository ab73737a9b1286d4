"""The raw layer: unmodified source deliveries, stored as CSV snapshots partitioned by ingest date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import nested_literal, quoted
from reelhouse.functions.csv_text import as_field
from reelhouse.model import ARRIVAL_ORDER, SOURCE_FIELDS
from reelhouse.operators import csv_records
from reelhouse.operators.cleaning import deduplicate
from reelhouse.operators.joins import lookup_join
from reelhouse.parallel import run_concurrently
from reelhouse.sources.deliveries import (
    get_run_key_columns,
    with_run_partition_columns,
    with_run_identity,
)
from reelhouse.sources.tables import list_partition_days, read_parquet
from reelhouse.storage import Location, checkpoint

ROW_ID_COLUMN = "_row_id"
ROWS_PER_PART = 100_000
# Run headers up to this size are broadcast; larger ones are joined without a broadcast hint.
MAX_BROADCAST_HEADER_BYTES = 16 << 20

_RUN_PARTITION_COLUMNS = ["ingest_date", "run"]
_PARTITION_SCHEMA = "ingest_date date, run string, holds string"
_REPORT_SCHEMA = f"header array<string>, digest bigint, misfits {csv_records.MALFORMED_RECORDS_TYPE}, {_PARTITION_SCHEMA}"
# Schema of the run table. The columns from ``path`` onward describe the run's source files, if any.
_RUN_COLUMNS = {
    "ingest_date": "date",
    "run": "string",
    "header": "array<string>",
    "digest": "bigint",
    "registered_at": "timestamp",
    "path": "string",
    "bytes": "bigint",
    "modified_at": "timestamp",
    "listing": "bigint",
    "validated": "boolean",
}

# Options that let every value round-trip unchanged through Spark's CSV writer and reader.
_LOSSLESS_CSV_OPTIONS = {
    "multiLine": True,
    "quoteAll": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class RawLayer:
    """One CSV snapshot per run, under ``ingest_date=<day>/run=<time>[_<file>]/holds=rows``.

    A snapshot keeps its run's own columns in their order, followed by ``_row_id``, which records the row
    order. It is written in parts of bounded length, each with the header, so that Spark's multi-line reader
    can read it in parallel. Adding a run never touches another, and adding the same run again replaces it.

    A run counts once it is in the run table, ``_runs``. That table tells what the layer holds, under which
    headers and from which files, without a look at any snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._run_table = f"{folder}/_runs"

    def days(self) -> list[dt.date]:
        """List the ingest dates in ascending order, using only partition names. Raise if there are none."""
        days = list_partition_days(self.spark, self.folder, "ingest_date")
        if not days:
            raise FileNotFoundError(f"No raw day in {self.folder}")
        return days

    def runs(self, days: Sequence[dt.date] | None = None) -> DataFrame:
        """Return the latest run table entry for each run in ``days`` (default: all days)."""
        selected_days = [
            day
            for day in list_partition_days(self.spark, self._run_table, "ingest_date")
            if not days or day in days
        ]
        folders = _day_partition_paths(self._run_table, selected_days)
        entries_df = read_parquet(
            self.spark, folders, _RUN_COLUMNS, basePath=self._run_table
        )
        return deduplicate(
            entries_df, _RUN_PARTITION_COLUMNS, [-F.unix_micros("registered_at")]
        )

    def register(self, runs_df: DataFrame) -> None:
        """Append runs to the run table. Their snapshots must be fully written."""
        entries_df = runs_df.withColumn("registered_at", F.current_timestamp())
        available_columns = [
            name for name in _RUN_COLUMNS if name in entries_df.columns
        ]
        entries_df.select(*available_columns).write.mode("append").partitionBy(
            "ingest_date"
        ).parquet(self._run_table)

    def snapshots(self, days: Sequence[dt.date] | None = None) -> Snapshots:
        """Return the snapshots for ``days`` (default: all days). Raise if there are none."""
        days = days or self.days()
        snapshots = Snapshots(self.folder, self.runs(days))
        if not snapshots.fingerprints:
            raise FileNotFoundError(
                f"No CSV file in {self.folder} for {', '.join(map(str, days))}"
            )
        return snapshots

    def read(self, days: Sequence[dt.date] | None = None) -> DataFrame:
        """Read the rows for ``days`` (default: all days); see :meth:`Snapshots.rows`."""
        return self.snapshots(days).rows()

    def add_rows(self, df: DataFrame) -> None:
        """Write string-typed rows as snapshots and register their runs. Requires ``run_ts`` and ``row_id``."""
        source_columns = [name for name in df.columns if name not in ARRIVAL_ORDER]
        keyed_df = with_run_partition_columns(df)
        snapshots_df = keyed_df.selectExpr(
            *_RUN_PARTITION_COLUMNS,
            "'rows' AS holds",
            *map(quoted, source_columns),
            f"row_id AS {ROW_ID_COLUMN}",
        )
        writer = self._writer(snapshots_df, ROWS_PER_PART).options(
            header=True, **_LOSSLESS_CSV_OPTIONS
        )
        row_hash = F.expr(
            f"xxhash64(row_id, {', '.join(f'{quoted(name)}, {index}' for index, name in enumerate(source_columns))})"
        )
        runs_df = keyed_df.groupBy(*get_run_key_columns(df)).agg(
            F.bit_xor(row_hash).alias("digest"),
            nested_literal(source_columns).alias("header"),
        )
        _, runs_df = run_concurrently(
            self.spark, [lambda: writer.csv(self.folder), lambda: checkpoint(runs_df)]
        )
        self.register(with_run_partition_columns(runs_df))

    def write_records(
        self, chunks_df: DataFrame, runs: Iterable[tuple[dt.date, str]]
    ) -> DataFrame:
        """Write the validated chunks of ``runs`` byte for byte, and return each run's ``header`` and ``digest``.

        A single pass writes well-formed records to ``holds=rows`` and malformed ones to ``holds=report``. Only Spark's
        text writer can do this for any mix of headers, so the snapshot files are renamed to ``.csv`` afterwards.
        """
        header = F.array_join(
            F.transform(F.array_append("header", ROW_ID_COLUMN), as_field), ","
        )
        digest = F.xxhash64("header", "first_line", "numbered_text").alias("digest")
        stack_args = [F.lit("rows"), F.concat(header, "numbered_text")]
        stack_args += [
            F.lit("report"),
            F.to_json(F.struct("header", digest, "misfits")),
        ]
        parts_df = with_run_partition_columns(chunks_df).select(
            *_RUN_PARTITION_COLUMNS,
            F.stack(F.lit(2), *stack_args).alias("holds", "text"),
        )
        self._writer(parts_df, rows_per_file=1).text(self.folder)

        folders = [f"{self.folder}/ingest_date={day}/run={run}" for day, run in runs]
        # A compressed file may be empty once decompressed, in which case no partition is written.
        folders = [
            folder for folder in folders if Location(self.spark, folder).exists()
        ]
        snapshots = (Location(self.spark, f"{folder}/holds=rows") for folder in folders)
        run_concurrently(
            self.spark,
            [
                partial(snapshot.change_suffixes, ".txt", ".csv")
                for snapshot in snapshots
            ],
        )
        header_mismatch_error = "raise_error('The parts of the delivery ' || run || ' have different headers')"
        return (
            self._reports(folders)
            .groupBy(*_RUN_PARTITION_COLUMNS)
            .agg(
                F.expr(
                    f"IF(min(header) = max(header), min(header), {header_mismatch_error}) AS header"
                ),
                F.bit_xor("digest").alias("digest"),
            )
        )

    def malformed(self) -> DataFrame:
        """Return all quarantined records with their run, line number and rejection reason."""
        reports_df = with_run_identity(
            self._reports(_day_partition_paths(self.folder, self.days()))
        )
        return csv_records.set_aside(reports_df, ["run_ts", "file_id"])

    def _reports(self, folders: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(_REPORT_SCHEMA)
            .option("basePath", self.folder)
            .json(folders)
            .filter("holds = 'report'")
        )

    @staticmethod
    def _writer(df: DataFrame, rows_per_file: int) -> DataFrameWriter:
        writer = df.write.mode("overwrite").partitionBy(
            *_RUN_PARTITION_COLUMNS, "holds"
        )
        return writer.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=rows_per_file
        )


class Snapshots:
    """Selected runs of the raw layer at ``folder``, summarised per day in a single aggregation over ``runs_df``.

    A day's entry in ``fingerprints`` changes whenever a run is added or a run's content changes. Its entry in
    ``unknown_columns`` lists the header columns that are not in ``SOURCE_FIELDS``.
    """

    def __init__(self, folder: str, runs_df: DataFrame):
        self._folder = folder
        self._runs = runs_df.withColumn(
            "unknown", F.array_except("header", nested_literal(list(SOURCE_FIELDS)))
        )
        self._days = (
            self._runs.groupBy("ingest_date")
            .agg(
                F.expr("hex(bit_xor(xxhash64(run, digest))) AS fingerprint"),
                F.expr(
                    "sort_array(array_distinct(flatten(collect_set(unknown)))) AS unknown"
                ),
                F.expr("max(size(header)) AS width"),
                F.expr("sum(octet_length(to_json(header)) + 200) AS header_bytes"),
                F.expr("min(run) AS first_run"),
                F.expr("max(run) AS last_run"),
            )
            .collect()
        )
        self.fingerprints = {
            day.ingest_date: day.fingerprint for day in sorted(self._days)
        }
        self.unknown_columns = {day.ingest_date: day.unknown for day in self._days}

    def rows(self) -> DataFrame:
        """Read source fields as strings, empty strings as null, and other columns into the ``extra_fields`` map.

        All snapshots are read positionally in a single scan, and each run's header maps positions to column names.
        """
        positional_columns = [
            f"_{index}" for index in range(max(day.width for day in self._days) + 1)
        ]
        schema = ", ".join(
            [*(f"{name} string" for name in positional_columns), _PARTITION_SCHEMA]
        )
        reader = self._runs.sparkSession.read.schema(schema).options(
            basePath=self._folder, **_LOSSLESS_CSV_OPTIONS
        )
        # Run names sort chronologically, so a range filter prunes the partitions of a day's earlier runs.
        first_run = min(day.first_run for day in self._days)
        last_run = max(day.last_run for day in self._days)
        partition_filter = F.col("run").between(first_run, last_run) & (
            F.col("holds") == "rows"
        )
        records_df = reader.csv(
            _day_partition_paths(self._folder, self.fingerprints)
        ).filter(partition_filter)
        records_df = records_df.selectExpr(
            *_RUN_PARTITION_COLUMNS, f"array({', '.join(positional_columns)}) AS cells"
        )

        corrupt_record_error = (
            "raise_error('A record of the raw snapshot ' || run || ' is damaged')"
        )
        extra_fields_expr = (
            "transform_values(extra_places, (name, place) -> cells[place])"
        )
        is_header = F.expr(f"cells[row_id_place] <=> '{ROW_ID_COLUMN}'")
        return (
            lookup_join(records_df, self._places(), ["run"])
            .filter(~is_header)
            .selectExpr(
                *_RUN_PARTITION_COLUMNS,
                "run_ts",
                "file_id",
                f"coalesce(try_cast(cells[row_id_place] AS BIGINT), {corrupt_record_error}) AS row_id",
                f"IF(size(extra_places) > 0, {extra_fields_expr}, NULL) AS extra_fields",
                *[
                    f"get(cells, places[{index}]) AS {name}"
                    for index, name in enumerate(SOURCE_FIELDS)
                ],
            )
        )

    def _places(self) -> DataFrame:
        """Return each run's column positions. Duplicate header names resolve to the first occurrence."""

        def get_header_positions(names: Column | str) -> Column:
            return F.transform(
                names, lambda name: F.array_position("header", name).cast("int") - 1
            )

        positions_df = with_run_identity(
            self._runs.select(
                "run",
                get_header_positions(nested_literal(list(SOURCE_FIELDS))).alias(
                    "places"
                ),
                F.map_from_arrays("unknown", get_header_positions("unknown")).alias(
                    "extra_places"
                ),
                F.size("header").alias("row_id_place"),
            )
        )
        can_broadcast = (
            sum(day.header_bytes for day in self._days) <= MAX_BROADCAST_HEADER_BYTES
        )
        return F.broadcast(positions_df) if can_broadcast else positions_df


def _day_partition_paths(folder: str, days: Iterable[dt.date]) -> list[str]:
    return [f"{folder}/ingest_date={day}" for day in days]
