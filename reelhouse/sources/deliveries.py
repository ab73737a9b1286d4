"""Read CSV files delivered by suppliers. Each file is one *run*, identified by a timestamp and a file ID."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.readings import FIELD_TYPES, TEXT
from reelhouse.model import SOURCE_FIELDS
from reelhouse.operators import csv_records
from reelhouse.operators.cleaning import coerce
from reelhouse.sources.csv_files import CSV_FILES, list_files, read_chunks

# Timestamp format used in file and folder names, such as 20250130T021000.000000.
PATH_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]"
PATH_TIMESTAMP_PATTERN = r"\d{8}T\d{6}(?:\.\d{1,6})?"

LINES_PER_PART = 10**10


def _extract_path_value(name: str, pattern: str) -> Column:
    """Extract the value of the last ``name=value`` in a file's ``path``, or null if there is none."""
    return F.expr(
        rf"get(regexp_extract_all(path, r'\A.*(?<![A-Za-z]){name}=({pattern})'), 0)"
    )


def parse_path_timestamp(text: Column) -> Column:
    """Parse ``text`` in ``PATH_TIMESTAMP_FORMAT`` as a ``timestamp_ntz``."""
    return F.to_timestamp_ntz(text, F.lit(PATH_TIMESTAMP_FORMAT))


def format_path_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``PATH_TIMESTAMP_FORMAT``.

    Avoids ``date_format``, which would shift times that fall in a DST gap of the session time zone.
    """
    text = F.translate(timestamp.cast("string"), " -:", "T")
    return F.rpad(
        F.rpad(text, F.greatest(F.length(text), F.lit(16)), F.lit(".")), 22, "0"
    )


def get_run_key_columns(rows: DataFrame) -> list[str]:
    """Return the columns that identify a run in ``rows``: ``run_ts``, plus ``file_id`` if present."""
    return [name for name in ("run_ts", "file_id") if name in rows.columns]


def with_run_partition_columns(rows: DataFrame) -> DataFrame:
    """Add the ``ingest_date`` and ``run`` partition columns."""
    run_name = F.concat_ws(
        "_", format_path_timestamp(F.col("run_ts")), *get_run_key_columns(rows)[1:]
    )
    return rows.withColumns(
        {"ingest_date": F.col("run_ts").cast("date"), "run": run_name}
    )


def with_run_identity(rows: DataFrame) -> DataFrame:
    """Add ``run_ts`` and ``file_id``, parsed from the ``run`` name."""
    return rows.withColumns(
        {
            "run_ts": parse_path_timestamp(F.substring_index("run", "_", 1)),
            "file_id": F.expr(
                "IF(contains(run, '_'), bigint(substring_index(run, '_', -1)), NULL)"
            ),
        }
    )


@dataclass(frozen=True)
class Inbox:
    """The CSV files under ``folder`` whose name matches ``pattern``, each with a ``run_ts`` and a ``file_id``.

    A supplier can encode both anywhere in the path, as in ``delivered_at=20250130T021000/file_id=7.csv``.
    Otherwise the timestamp falls back to ``run_ts``, then to the file's modification time in UTC, and the
    file ID is a hash of the path. Files dated before ``since`` are ignored.

    A file may be split into parts labelled ``part=0``, ``part=1`` and so on, each with the same header. Their line
    numbers are offset by multiples of ``LINES_PER_PART`` to preserve ordering.
    """

    spark: SparkSession
    folder: str
    run_ts: dt.datetime | None = None
    since: dt.date | None = None
    pattern: str = CSV_FILES

    def runs(self) -> DataFrame:
        """Return one row per run from file metadata only. ``listing`` hashes every part's path, size and mtime."""
        files_df = list_files(self.spark, [self.folder], self.pattern).filter(
            self._is_recent()
        )
        return (
            with_run_partition_columns(files_df.withColumns(self._identity()))
            .groupBy("ingest_date", "run")
            .agg(
                F.collect_list("path").alias("paths"),
                F.min("path").alias("path"),
                F.sum("bytes").alias("bytes"),
                F.max("modified_at").alias("modified_at"),
                F.bit_xor(F.xxhash64("path", "bytes", "modified_at")).alias("listing"),
            )
        )

    def chunks(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read chunks from all files, or from the given ``paths`` listed by :meth:`runs`. No other file is opened."""
        line_offset = (
            F.zeroifnull(_extract_path_value("part", r"\d+").cast("long"))
            * LINES_PER_PART
        )
        file_filter = self._is_recent() if paths is None else F.col("path").isin(*paths)
        chunks_df = read_chunks(
            self.spark,
            [self.folder],
            {**self._identity(), "offset": line_offset},
            file_filter,
            self.pattern,
        )
        return chunks_df.withColumn("first_line", F.expr("offset + first_line")).drop(
            "offset"
        )

    def _identity(self) -> dict[str, Column]:
        modified_ts = F.expr(
            "timestampadd(MICROSECOND, unix_micros(modified_at), TIMESTAMP_NTZ '1970-01-01')"
        )
        fallback_ts = (
            modified_ts
            if self.run_ts is None
            else F.lit(self.run_ts.isoformat()).cast("timestamp_ntz")
        )
        return {
            "run_ts": F.coalesce(
                parse_path_timestamp(
                    _extract_path_value("delivered_at", PATH_TIMESTAMP_PATTERN)
                ),
                fallback_ts,
            ),
            "file_id": F.coalesce(
                _extract_path_value("file_id", r"-?\d+").cast("long"),
                F.expr("xxhash64(path) >>> 1"),
            ),
        }

    def _is_recent(self) -> Column:
        return (
            F.lit(True)
            if self.since is None
            else self._identity()["run_ts"].cast("date") >= self.since
        )


def scan_deliveries(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = tuple(SOURCE_FIELDS),
    pattern: str = CSV_FILES,
) -> DataFrame:
    """Read the well-formed records of all CSV files in ``folder`` as string columns, aligned by column name.

    Duplicates are kept. Missing values and columns absent from a file are null.
    """
    records_df = csv_records.records_from_chunks(
        Inbox(spark, folder, pattern=pattern).chunks(), columns
    )
    return csv_records.align_to_schema(records_df, columns, ["file_id"])


def scan_with_inferred_types(
    spark: SparkSession, folder: str, pattern: str = CSV_FILES
) -> DataFrame:
    """Read all CSV files in ``folder`` into one DataFrame, merging their schemas and inferring column types.

    Spark column names are case-insensitive, so a name that collides with an earlier one gets a ``_2`` suffix.
    """
    chunks_df = Inbox(spark, folder, pattern=pattern).chunks()
    columns = csv_records.infer_types(
        csv_records.records_from_chunks(chunks_df), "file_id", by=[]
    ).collect()
    output_names: dict[str, str] = {}
    for column in sorted(
        columns,
        key=lambda column: (column.place, -column.value_count, column.column_name),
    ):
        name = column.column_name
        while name.lower() in map(str.lower, output_names.values()):
            name += "_2"
        output_names[column.column_name] = name
    aligned_df = csv_records.align_to_schema(
        csv_records.records_from_chunks(chunks_df, list(output_names)),
        list(output_names.values()),
        [],
    )
    return coerce(
        aligned_df,
        {
            output_names[column.column_name]: FIELD_TYPES.get(
                column.inferred_type, TEXT
            )
            for column in columns
        },
    )
