"""Shared storage utilities that use the same file systems and credentials as Spark."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.session import is_local

_SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


@dataclass(frozen=True)
class StoragePath:
    """A file or folder on any Hadoop-compatible file system."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> StoragePath:
        return type(self)(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
        filesystem, path = self._resolve()
        return filesystem.makeQualified(path).toString()

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def make_folder(self) -> None:
        filesystem, path = self._resolve()
        filesystem.mkdirs(path)

    def touch(self) -> None:
        """Write an empty file, setting its modification time from the storage system's clock."""
        self.write_text("")

    def write_text(self, text: str) -> None:
        filesystem, path = self._resolve()
        with closing(filesystem.create(path, True)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        filesystem, path = self._resolve()
        with closing(filesystem.open(path)) as stream:
            return stream.readAllBytes().decode()

    def size(self) -> int:
        """Return the total size of this file or folder in bytes, or 0 if it does not exist."""
        filesystem, path = self._resolve()
        return (
            filesystem.getContentSummary(path).getLength()
            if filesystem.exists(path)
            else 0
        )

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``. On hierarchical file systems this publishes a folder atomically."""
        filesystem, path = self._resolve()
        if target.exists() or not filesystem.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def matching(self, pattern: str) -> dict[str, float]:
        """Map each path under this folder that matches a glob to its modification time in seconds."""
        filesystem, path = (self / pattern)._resolve()
        statuses = filesystem.globStatus(path) or []
        return {
            status.getPath().toString(): status.getModificationTime() / 1000
            for status in statuses
        }

    def children(self, pattern: str = "*") -> list[StoragePath]:
        """List the direct children of this folder that match a glob, sorted by name."""
        filesystem, path = (self / pattern)._resolve()
        return [
            self / name
            for name in sorted(
                stat.getPath().getName() for stat in filesystem.globStatus(path) or []
            )
        ]

    def new_child(self, prefix: str) -> TempPath:
        """Return a unique temporary path in this folder."""
        return TempPath(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").uri)


class TempPath(StoragePath):
    """A path generated by this run, or a descendant of one. These are the only paths the run may delete."""

    def remove(self) -> None:
        filesystem, path = self._resolve()
        filesystem.delete(path, True)


@cache
def _get_local_temp_folder() -> str:
    """Return the local-mode fallback for the shared folder. It is deleted when the process exits."""
    folder = tempfile.mkdtemp(prefix="starloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_shared_folder(spark: SparkSession) -> StoragePath:
    """Return the working folder, which is accessible to all executors and survives executor loss."""
    folder = (
        spark.conf.get(_SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local(spark):
            raise ValueError(
                f"set {_SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        folder = _get_local_temp_folder()
    return StoragePath(spark, folder) / "starloom"


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for a job's output."""
    return get_shared_folder(spark).new_child(prefix).uri


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a row count metric, available as ``observation.get["rows"]`` after the next action."""
    observation = Observation()
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


class MaterializedTable(NamedTuple):
    rows: DataFrame
    size: int


def save(df: DataFrame, path: StoragePath) -> MaterializedTable:
    """Materialize ``df`` as Parquet at a new path and return the reloaded DataFrame with its row count."""
    observed_df, observation = observe_row_count(df)
    observed_df.write.parquet(path.uri)
    return MaterializedTable(
        path.spark.read.schema(df.schema).parquet(path.uri), observation.get["rows"]
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, as a placeholder for a table not yet written."""
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .filter(F.lit(False))
        .select(*(F.lit(None).cast(c.dataType).alias(c.name) for c in columns))
    )


class Scratch:
    """Intermediate tables in the shared folder. They truncate lineage and survive executor loss.

    When used as a context manager, it deletes its tables on exit. Otherwise they are retained so that
    results can be read later.
    """

    def __init__(self, spark: SparkSession, prefix: str = "scratch"):
        self.spark = spark
        self.folder = get_shared_folder(spark).new_child(prefix)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        self.folder.remove()

    def save(self, df: DataFrame) -> MaterializedTable:
        return save(df, self.folder.new_child("table"))
