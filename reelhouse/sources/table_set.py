"""Atomic commits across multiple Parquet tables.

Data folders are immutable. A small versioned manifest lists the folders that make up each table, and
changes become visible to readers only when the next manifest is created. A failed writer leaves only
unreferenced folders, so no recovery is needed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.cleaning import deduplicate
from reelhouse.operators.joins import KeyFilter, all_rows, union_all
from reelhouse.operators.merge import upsert
from reelhouse.parallel import run_concurrently
from reelhouse.sources.tables import Columns, to_ddl, read_parquet
from reelhouse.storage import Location

# Each row records the date of the load that wrote it. It is null for rows imported from an external source.
LINEAGE_COLUMNS = {"loaded_on": "date"}

# Compaction merges a table's folders above this count, and rewrites the table at this update-to-base size ratio.
MAX_FOLDERS = 24
MAX_UPDATE_SHARE = 0.25


@dataclass(frozen=True)
class TableSetState:
    """An immutable snapshot of all tables at one version, unaffected by later commits.

    Rows in ``updates`` are upserted into those in ``folders`` on read, keyed on the table's first column.
    """

    spark: SparkSession
    schemas: Mapping[str, Columns]
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    updates: Mapping[str, list[str]] = field(default_factory=dict)
    version: int = 0
    notes: Mapping[str, Any] = field(default_factory=dict)

    def table(
        self,
        name: str,
        lineage: bool = False,
        narrow: KeyFilter = all_rows,
        where: str | None = None,
    ) -> DataFrame:
        """Read a table, including ``loaded_on`` if ``lineage`` is set. A table that was never written is empty.

        ``narrow`` filters keys at scan time, before updates are applied. ``where`` must be a null-rejecting
        predicate; it is pushed down to the file scan if the table has no updates.
        """
        if name not in self.schemas:
            raise FileNotFoundError(
                f"No table {name}, only: {', '.join(self.schemas) or 'none'}"
            )
        if not self.updates.get(name):
            return narrow(self.read(name, self.folders.get(name, []), lineage, where))
        key_columns = list(self.schemas[name])[:1]
        latest_updates_df = deduplicate(
            narrow(self.read(name, self.updates[name])),
            key_columns,
            [-F.unix_date("loaded_on")],
        )
        merged_df = upsert(
            narrow(self.read(name, self.folders[name])), latest_updates_df, key_columns
        ).filter(where or "true")
        return merged_df if lineage else merged_df.drop(*LINEAGE_COLUMNS)

    def read(
        self,
        name: str,
        folders: Sequence[str],
        lineage: bool = True,
        where: str | None = None,
    ) -> DataFrame:
        """Read the given data folders using the table's schema."""
        return read_parquet(
            self.spark,
            folders,
            {**self.schemas[name], **(LINEAGE_COLUMNS if lineage else {})},
            where,
        )

    def has_only_grown(self, previous_state: TableSetState, name: str) -> bool:
        """Return whether a table has had only appends since ``previous_state``; see :meth:`appended_since`."""
        folders_retained = set(previous_state.folders.get(name, [])) <= set(
            self.folders.get(name, [])
        )
        return folders_retained and self.updates.get(
            name, []
        ) == previous_state.updates.get(name, [])

    def appended_since(self, previous_state: TableSetState, name: str) -> DataFrame:
        """Read the rows added to an append-only table since ``previous_state``, including ``loaded_on``."""
        previous_folders = previous_state.folders.get(name, [])
        return self.read(
            name,
            [
                path
                for path in self.folders.get(name, [])
                if path not in previous_folders
            ],
        )

    def register_views(self, *names: str) -> None:
        """Register the named tables (default: all tables) as Spark SQL temporary views."""
        for name in names or self.schemas:
            self.table(name).createOrReplaceTempView(name)


class TableSet:
    """Versioned tables under ``folder``. If two writers start from the same version, the second commit fails."""

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, Columns]
    ):
        self.spark = spark
        self.folder = Location(spark, folder).absolute()
        self.schemas = schemas
        self._seen_version = 0

    def versions(self) -> list[int]:
        """List all committed versions in ascending order."""
        names = Location(self.spark, f"{self.folder}/_versions").children()
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def state(self, version: int | None = None) -> TableSetState:
        """Load the state at ``version`` (default: latest). All tables are empty before the first commit."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return TableSetState(self.spark, self.schemas)
        manifest = json.loads(self._manifest(version).read_bytes())
        folders, updates = (
            {
                name: [self._absolute(path) for path in table[section]]
                for name, table in manifest["tables"].items()
            }
            for section in ("folders", "updates")
        )
        return TableSetState(
            self.spark, self.schemas, folders, updates, version, manifest["notes"]
        )

    def draft(self) -> Transaction:
        """Begin a transaction based on the latest version."""
        return Transaction(self, self.state())

    def compact(
        self, max_folders: int = MAX_FOLDERS, max_update_share: float = MAX_UPDATE_SHARE
    ) -> TableSetState:
        """Compact tables to keep reads fast after many small loads. Rows are unchanged; a no-op is not committed."""
        txn = self.draft()
        run_concurrently(
            self.spark,
            [
                partial(txn.compact, name, max_folders, max_update_share)
                for name in self.schemas
            ],
        )
        return txn.base if txn.state() == txn.base else txn.publish()

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List the data folders not referenced by any of the last ``keep_versions`` versions.

        Deletion is left to a retention job, which must run while no load is in progress.
        """
        if keep_versions < 1:
            raise ValueError("The latest version must be kept")
        referenced_paths = set()
        for state in map(self.state, self.versions()[-keep_versions:]):
            referenced_paths.update(*state.folders.values(), *state.updates.values())
        table_paths = [f"{self.folder}/{name}" for name in self.schemas]
        existing_paths = [
            f"{table_path}/{child}"
            for table_path in table_paths
            for child in Location(self.spark, table_path).children()
        ]
        return [path for path in existing_paths if path not in referenced_paths]

    def write_folder(self, name: str, df: DataFrame) -> str:
        """Cast ``df`` to the schema of table ``name``, write it to a new uncommitted folder and return the path."""
        columns = {
            **self.schemas[name],
            **(LINEAGE_COLUMNS if "loaded_on" in df.columns else {}),
        }
        path = f"{self.folder}/{name}/{uuid.uuid4().hex}"
        cast_exprs = [
            f"CAST({column} AS {sql_type}) AS {column}"
            for column, sql_type in columns.items()
        ]
        df.selectExpr(*cast_exprs).write.parquet(path)
        return path

    def publish(self, state: TableSetState) -> None:
        """Commit ``state`` as the latest version. Internal paths are relative, so the table set can be relocated."""
        tables = {
            name: {
                "schema": to_ddl(columns),
                "folders": [
                    self._relative(path) for path in state.folders.get(name, [])
                ],
                "updates": [
                    self._relative(path) for path in state.updates.get(name, [])
                ],
            }
            for name, columns in self.schemas.items()
        }
        self._manifest(state.version).create_text(
            json.dumps({"tables": tables, "notes": state.notes}, indent=1)
        )

    def _latest_version(self) -> int:
        """Find the latest version. Manifests are listed once and then probed, as a stream adds one per micro-batch."""
        version = self._seen_version or max(self.versions(), default=0)
        while self._manifest(version + 1).exists():
            version += 1
        self._seen_version = version
        return version

    def _relative(self, path: str) -> str:
        return (
            "." + path.removeprefix(self.folder)
            if path.startswith(self.folder + "/")
            else path
        )

    def _absolute(self, path: str) -> str:
        return self.folder + path.removeprefix(".") if path.startswith("./") else path

    def _manifest(self, version: int) -> Location:
        return Location(self.spark, f"{self.folder}/_versions/{version:08d}.json")


class Transaction:
    """Uncommitted changes on top of ``base``, invisible to readers until :meth:`publish`.

    Different tables may be written from different threads.
    """

    def __init__(self, tables: TableSet, base: TableSetState):
        self.base = base
        self._tables = tables
        self._folders = dict(base.folders)
        self._updates = dict(base.updates)

    def state(self) -> TableSetState:
        """Return the state of the tables, including uncommitted changes."""
        return replace(
            self.base, folders=dict(self._folders), updates=dict(self._updates)
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Existing rows are rewritten only if the table still references external data."""
        if self._is_borrowed(name):
            self.replace(name, union_all([self.state().table(name, lineage=True), df]))
        else:
            self._folders[name] = [
                *self._folders.get(name, []),
                self._tables.write_folder(name, df),
            ]

    def update(self, name: str, df: DataFrame) -> None:
        """Upsert rows by key, writing only ``df``. Each row needs a later ``loaded_on`` than the row it replaces."""
        if self._folders.get(name):
            self._updates[name] = [
                *self._updates.get(name, []),
                self._tables.write_folder(name, df),
            ]
        else:
            self.append(name, df)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, which may be derived from the table itself."""
        self._folders[name], self._updates[name] = [
            self._tables.write_folder(name, df)
        ], []

    def adopt(self, source: TableSetState) -> None:
        """Shallow-clone the tables of ``source``. Its files must not change until :meth:`own` has copied them."""
        for target_paths, source_paths in (
            (self._folders, source.folders),
            (self._updates, source.updates),
        ):
            target_paths.update(source_paths)

    def own(self, name: str) -> None:
        """Copy a table into the table set's folder if it still references external data."""
        if self._is_borrowed(name):
            self.replace(name, self.state().table(name, lineage=True))

    def compact(self, name: str, max_folders: int, max_update_share: float) -> None:
        """Rewrite a table whose updates reach ``max_update_share``, or else merge its smallest folders if too many."""
        folders = self._folders.get(name, [])
        updates = self._updates.get(name, [])
        if updates and sum(map(self._size, updates)) >= max_update_share * sum(
            map(self._size, folders)
        ):
            self.replace(name, self.state().table(name, lineage=True))
            return
        for paths_by_table in (self._folders, self._updates):
            if len(paths_by_table.get(name, [])) > max_folders:
                sorted_paths = sorted(
                    paths_by_table[name], key=self._size, reverse=True
                )
                large_paths = sorted_paths[: max_folders // 2]
                small_paths = sorted_paths[max_folders // 2 :]
                paths_by_table[name] = [
                    *large_paths,
                    self._tables.write_folder(
                        name, self.base.read(name, small_paths).hint("rebalance")
                    ),
                ]

    def publish(self, **notes: Any) -> TableSetState:
        """Commit all changes atomically, merging ``notes`` into the metadata carried over from the base version."""
        state = replace(
            self.state(),
            version=self.base.version + 1,
            notes={**self.base.notes, **notes},
        )
        self._tables.publish(state)
        return state

    def _is_borrowed(self, name: str) -> bool:
        paths = [*self._folders.get(name, []), *self._updates.get(name, [])]
        return not all(path.startswith(f"{self._tables.folder}/") for path in paths)

    def _size(self, path: str) -> int:
        return Location(self.base.spark, path).size()
