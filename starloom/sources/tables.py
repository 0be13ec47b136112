"""Readers for folders of Parquet tables, where table NAME is the file or folder ``NAME.parquet``.

Warehouses and their exports both use this layout. Tables are read with their declared
schema to avoid the cost of schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.commits import CommitLog
from starloom.functions.times import utc_day
from starloom.operators.calendar import build_calendar
from starloom.schema import DIM_TIME, EVENT_DATE, Table
from starloom.session import get_parallelism, default_settings, get_listing_settings
from starloom.storage import StoragePath

# By default a file stream ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def table_path(spark: SparkSession, folder: str, table: Table) -> StoragePath:
    return StoragePath(spark, folder) / f"{table.name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` from a Parquet path, followed by any partition columns."""
    with default_settings(spark, get_listing_settings(spark)):
        return spark.read.schema(schema).parquet(path)


def read_committed(path: StoragePath, schema: StructType) -> DataFrame:
    """Read a consistent Parquet snapshot, in which an in-progress or interrupted commit is never partially visible."""
    return CommitLog(path).read(lambda: read_parquet(path.spark, path.uri, schema))


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table's declared columns, falling back to the standard calendar for a missing ``dim_time``."""
    path = table_path(spark, folder, table)
    if table is DIM_TIME and not path.exists():
        return build_calendar(spark)
    df = read_committed(path, table.schema)
    return df if df.columns == table.columns else df.select(*table.columns)


def read_by_day(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read an event table with ``event_date``. If it is date-partitioned, filters on that column prune partitions."""
    df = read_committed(table_path(spark, folder, table), table.schema)
    event_date = (
        F.col(EVENT_DATE).cast("date")
        if EVENT_DATE in df.columns
        else utc_day(F.col("event_timestamp"))
    )
    return df.withColumn(EVENT_DATE, event_date)


def stream_table(
    spark: SparkSession,
    folder: str,
    table: Table,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream an append-only table, by default reading up to 1 GiB per core per trigger."""
    limit = max_bytes_per_trigger or get_parallelism(spark) << 30
    # A file stream accepts a single-file table only if its path is written as a glob.
    pattern = StoragePath(spark, folder) / f"{{{table.name}.parquet}}"
    reader = spark.readStream.options(
        maxBytesPerTrigger=limit,
        maxFileAge=UNLIMITED_FILE_AGE,
        recursiveFileLookup=True,
    )
    return reader.schema(table.schema).parquet(pattern.uri)
