"""Shared storage for intermediate results that survive executor loss, plus basic file system utilities.

Every path goes through Hadoop's file system API, so local folders, HDFS and object stores all work.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# By default, Parquet buffers multiple copies of 100 rows before its first size check.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": False,
}

_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="reelhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/reelhouse/{label}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's output folder: ``output`` if given, otherwise a new scratch folder."""
    return output or scratch_folder(spark, "output")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate their lineage. The checkpoint survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, label: str, huge_rows: bool = False) -> DataFrame:
    """Materialise ``rows`` like :func:`checkpoint`, but as Parquet.

    This enables column pruning downstream and gives Spark accurate size statistics for planning
    broadcast joins. Set ``huge_rows`` if individual rows are megabytes in size.
    """
    spark = rows.sparkSession
    folder = _staging_folder.get()
    path = (
        f"{folder}/{label}-{uuid.uuid4().hex}"
        if folder
        else scratch_folder(spark, label)
    )
    rows.write.options(**(_LARGE_ROW_PARQUET_OPTIONS if huge_rows else {})).parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """Redirect data staged within the block to a temporary folder, and delete that folder on exit."""
    folder = scratch_folder(spark, "staging")
    token = _staging_folder.set(folder)
    try:
        yield
    finally:
        _staging_folder.reset(token)
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


def releases_staging(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to checkpoint its result and delete its staged data. Spark cleans up the checkpoint itself."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with temporary_staging(spark):
            return checkpoint(job(spark, *args, **kwargs))

    return wrapper


def replace_table(
    rows: DataFrame, folder: str, name: str, *partition_by: str, **options: object
) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``folder`` with ``rows``, and read it back."""
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitions(
    rows: DataFrame, folder: str, name: str, *partition_by: str
) -> None:
    """Write ``rows`` to the Parquet table ``name`` using dynamic partition overwrite, keeping all other partitions."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(f"{folder}/{name}")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Location:
    """A file or folder on any Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files, self._path = _resolve_hadoop_path(spark, path)

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self._files.isDirectory(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Rename the files in this folder that end in ``old_suffix`` to end in ``new_suffix``."""
        path_class = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")
        for name in self.children():
            target_path = path_class(
                self._path, name.removesuffix(old_suffix) + new_suffix
            )
            if name.endswith(old_suffix) and not self._files.rename(
                path_class(self._path, name), target_path
            ):
                raise OSError(f"Cannot rename {name} in {self.absolute()}")

    def read_bytes(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. Raise ``FileExistsError`` if it exists."""
        _, temp_path = _resolve_hadoop_path(
            self._spark, f"{self._path.getParent().toString()}/.{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            self._files.delete(temp_path, False)
            raise FileExistsError(self.absolute())
