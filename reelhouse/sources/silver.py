"""The silver layer: one typed, deduplicated Parquet snapshot of the catalogue per day."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.model import ARRIVAL_ORDER, SILVER_COLUMNS
from reelhouse.operators.cleaning import deduplicate
from reelhouse.sources.tables import list_partition_days, read_parquet
from reelhouse.storage import Location

MOVIE_SNAPSHOT_KEY = ["snapshot_date", "id"]


class SilverLayer:
    """Daily snapshots under ``snapshot_date=<day>``, or one unpartitioned table with a ``snapshot_date`` column.

    To avoid rewriting a partition for every micro-batch, a stream that is catching up appends to ``_arrivals``.
    Those rows are immediately visible to :meth:`read`, and :meth:`fold_arrivals` merges them into the snapshots in bulk.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._arrivals = f"{folder}/_arrivals"

    def days(self) -> list[dt.date]:
        """List the snapshot dates in ascending order. Only an unpartitioned table requires a scan."""
        partition_days = {
            *self._days_under(self.folder),
            *self._days_under(self._arrivals),
        }
        return sorted(
            partition_days
            or [
                day
                for (day,) in self.read().select("snapshot_date").distinct().collect()
            ]
        )

    def read(
        self, days: Sequence[dt.date] | None = None, where: str | None = None
    ) -> DataFrame:
        """Read the snapshots for ``days`` (default: all days) without listing files in other partitions.

        ``where`` must be a null-rejecting predicate, and is pushed down to the file scan.
        """
        stored_days = self._days_under(self.folder)
        pending_batches = self._waiting(days)
        if not stored_days and not pending_batches:
            if not Location(self.spark, self.folder).exists():
                raise FileNotFoundError(f"No silver layer at {self.folder}")
            df = read_parquet(self.spark, [self.folder], SILVER_COLUMNS, where)
            return df if days is None else df.filter(F.col("snapshot_date").isin(*days))
        up_to_date_days = [
            day
            for day in stored_days
            if day not in pending_batches and (days is None or day in days)
        ]
        up_to_date_df = self._snapshots(up_to_date_days, where)
        return (
            up_to_date_df.unionByName(
                self._with_arrivals(pending_batches).filter(where or "true")
            )
            if pending_batches
            else up_to_date_df
        )

    def latest(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.read(self.days()[-1:])

    def replace_days(
        self, df: DataFrame, days: Sequence[dt.date] = ()
    ) -> list[dt.date]:
        """Overwrite only the date partitions present in ``df``, discarding their metadata files.

        Write an empty snapshot for each of ``days`` that has no rows, and return those days.
        """
        previous_files = {day: self._files_of(day) for day in days}
        output_df = df.selectExpr(
            *[name for name in SILVER_COLUMNS if name in df.columns]
        )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("snapshot_date").parquet(self.folder)
        empty_days = [day for day in days if self._files_of(day) == previous_files[day]]
        for day in empty_days:
            output_df.drop("snapshot_date").limit(0).write.mode("overwrite").parquet(
                self._day_folder(day)
            )
        return empty_days

    def add_note(self, day: dt.date, metadata: Mapping[str, Any]) -> None:
        """Write the metadata file that marks a day's new snapshot as complete."""
        self._note_file(day).create_text(json.dumps(metadata))

    def note(self, day: dt.date) -> dict[str, Any]:
        """Return a day's snapshot metadata, which is empty until the snapshot is complete."""
        metadata_file = self._note_file(day)
        return json.loads(metadata_file.read_bytes()) if metadata_file.exists() else {}

    def noted_days(self) -> Iterator[tuple[dt.date, dict[str, Any]]]:
        """Yield ``(day, metadata)`` for each snapshot that has metadata, newest first."""
        return (
            (day, metadata)
            for day in reversed(self._days_under(self.folder))
            if (metadata := self.note(day))
        )

    def add_arrivals(self, df: DataFrame) -> None:
        """Append cleaned rows as a pending batch. Later deduplication keeps the first row per movie and day."""
        writer = df.withColumn("batch", F.lit(f"b{uuid.uuid4().hex}")).write.mode(
            "append"
        )
        writer.partitionBy("snapshot_date", "batch").parquet(self._arrivals)

    def fold_arrivals(self) -> list[dt.date]:
        """Merge pending batches into their snapshots, and return the rewritten days."""
        pending_batches = self._waiting()
        if pending_batches:
            metadata_by_day = {
                day: {"folded": [*self.note(day).get("folded", []), *batches]}
                for day, batches in pending_batches.items()
            }
            self.replace_days(
                self._with_arrivals(pending_batches), list(pending_batches)
            )
            for day, metadata in metadata_by_day.items():
                self.add_note(day, metadata)
        return list(pending_batches)

    def _waiting(
        self, days: Sequence[dt.date] | None = None
    ) -> dict[dt.date, list[str]]:
        """Return the batches not yet merged into a snapshot, keyed by day."""
        pending_batches = {}
        for day in self._days_under(self._arrivals):
            if days is None or day in days:
                batches = Location(self.spark, self._batch_folder(day, "")).children()
                pending_batches[day] = sorted(
                    set(batches).difference(self.note(day).get("folded", []))
                )
        return {day: batches for day, batches in pending_batches.items() if batches}

    def _with_arrivals(
        self, pending_batches: Mapping[dt.date, Sequence[str]]
    ) -> DataFrame:
        folders = [
            self._batch_folder(day, batch)
            for day, batches in pending_batches.items()
            for batch in batches
        ]
        arrivals_df = read_parquet(
            self.spark, folders, SILVER_COLUMNS, basePath=self._arrivals
        ).drop("batch")
        snapshots_df = self._snapshots(
            [day for day in self._days_under(self.folder) if day in pending_batches]
        )
        return deduplicate(
            snapshots_df.unionByName(arrivals_df), MOVIE_SNAPSHOT_KEY, ARRIVAL_ORDER
        )

    def _snapshots(
        self, days: Sequence[dt.date], where: str | None = None
    ) -> DataFrame:
        return read_parquet(
            self.spark,
            list(map(self._day_folder, days)),
            SILVER_COLUMNS,
            where,
            basePath=self.folder,
        )

    def _days_under(self, folder: str) -> list[dt.date]:
        return list_partition_days(self.spark, folder, "snapshot_date")

    def _files_of(self, day: dt.date) -> list[str]:
        return Location(self.spark, self._day_folder(day)).children()

    def _day_folder(self, day: dt.date) -> str:
        return f"{self.folder}/snapshot_date={day}"

    def _batch_folder(self, day: dt.date, batch: str) -> str:
        return f"{self._arrivals}/snapshot_date={day}/{batch}"

    def _note_file(self, day: dt.date) -> Location:
        return Location(self.spark, f"{self._day_folder(day)}/_note.json")


def get_arrival_order_columns(df: DataFrame) -> list[str]:
    """Return the ``ARRIVAL_ORDER`` columns present in ``df``."""
    return [name for name in ARRIVAL_ORDER if name in df.columns]


def _movies(silver_df: DataFrame) -> DataFrame:
    return silver_df.filter("id IS NOT NULL").withColumnRenamed("id", "movie_id")


def deduplicate_daily_movies(silver_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``movie_id``, ``snapshot_date`` and ``fields`` from the first row per movie and day.

    Movies are already unique within a snapshot, so map-side aggregation would not help. The single shuffle is by
    ``movie_id``, so downstream windows over a movie's days can reuse the partitioning.
    """
    key_columns = ["movie_id", "snapshot_date"]
    return deduplicate(
        _movies(silver_df).repartition("movie_id"),
        key_columns,
        get_arrival_order_columns(silver_df),
        [*key_columns, *fields],
    )


def get_latest_per_movie(silver_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``movie_id``, ``snapshot_date`` and ``fields`` from the latest snapshot containing each movie."""
    latest_first = [
        -F.unix_date("snapshot_date"),
        *get_arrival_order_columns(silver_df),
    ]
    return deduplicate(
        _movies(silver_df),
        ["movie_id"],
        latest_first,
        ["movie_id", "snapshot_date", *fields],
    )
