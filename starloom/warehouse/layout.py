"""Parquet writes with schema enforcement, plus date partitioning and clustering for event tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starloom.functions.times import utc_day
from starloom.operators.cleaning import conform_to_schema
from starloom.operators.sizing import fits_one_task
from starloom.schema import EVENT_DATE, Table
from starloom.session import PARQUET_SETTINGS, default_settings
from starloom.sources.tables import table_path
from starloom.storage import StoragePath, observe_row_count

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
LATEST_DELIVERY = "latest"
# Even a small batch touches many date partitions, and opening their files dominates the write time.
_WRITERS_FOR_SMALL_INPUT = 8


class WriteResult(NamedTuple):
    """The row count and event dates of a write. ``None`` in ``days`` represents the null partition."""

    rows: int
    days: frozenset[date | None] = frozenset()


class WriterAllocation(NamedTuple):
    """Task allocation for a clustered write: about one per date in ``whole_days``, plus ``ranges`` for the rest."""

    ranges: int
    whole_days: Collection[date | None] = ()


def enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table schema. A null in a required column fails the job on evaluation."""
    if missing_cols := [name for name in table.columns if name not in df.columns]:
        raise ValueError(f"rows for {table.name} lack {', '.join(missing_cols)}")
    typed_df = conform_to_schema(df, table.schema)
    for name in table.required:
        typed_df = typed_df.withColumn(
            name,
            F.coalesce(name, F.raise_error(f"{table.name}.{name} must not be null")),
        )
    return typed_df


def event_date_in(days: Collection[date | None]) -> Column:
    """Return a null-safe predicate that checks whether ``event_date`` is in ``days``."""
    matches_date = F.col(EVENT_DATE).isin([day for day in days if day is not None])
    return (
        matches_date | F.isnull(EVENT_DATE)
        if None in days
        else matches_date & F.isnotnull(EVENT_DATE)
    )


def collect_distinct_days(df: DataFrame) -> frozenset[date | None]:
    return frozenset(day for (day,) in df.select(EVENT_DATE).distinct().collect())


def day_folder(day: date | None) -> str:
    return f"{EVENT_DATE}={day or NULL_PARTITION}"


def list_partition_days(table_root: StoragePath) -> list[date | None]:
    """List the dates that have a partition directory under ``table_root``."""
    values = (
        folder.name.partition("=")[2]
        for folder in table_root.children(f"{EVENT_DATE}=*")
    )
    return [
        None if value == NULL_PARTITION else date.fromisoformat(value)
        for value in values
    ]


def _write(df: DataFrame, path: str, mode: str, *partition_cols: str) -> None:
    with default_settings(df.sparkSession, PARQUET_SETTINGS):
        df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(
            *partition_cols
        ).parquet(path)


def _repartition_for_write(
    df: DataFrame, cluster_cols: Sequence[str], writers: WriterAllocation | None
) -> DataFrame:
    """Repartition so that large date partitions get many write tasks and small ones get one.

    With ``cluster_cols``, each date's tasks get disjoint key ranges. The source partition ID is the
    last range key, so even identical rows can be split across tasks.
    """
    is_small = fits_one_task(df)
    if not cluster_cols:
        return (
            df.repartition(_WRITERS_FOR_SMALL_INPUT, EVENT_DATE)
            if is_small
            else df.hint("rebalance", EVENT_DATE)
        )
    if writers and writers.whole_days:
        is_whole_day = event_date_in(writers.whole_days)
        whole_days_df = df.filter(is_whole_day).repartitionByRange(
            len(writers.whole_days), EVENT_DATE
        )
        return whole_days_df.union(
            _repartition_for_write(
                df.filter(~is_whole_day), cluster_cols, WriterAllocation(writers.ranges)
            )
        )
    num_partitions_arg = (
        [max(writers.ranges, 1)]
        if writers
        else [_WRITERS_FOR_SMALL_INPUT] if is_small else []
    )
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.repartitionByRange(
        *num_partitions_arg, EVENT_DATE, *cluster_cols, "_origin"
    ).drop("_origin")


def write_by_day(
    df: DataFrame,
    path: str,
    cluster_cols: Sequence[str] = (),
    mode: str = "error",
    writers: WriterAllocation | None = None,
    within: Sequence[str] = (),
) -> WriteResult:
    """Write ``df`` partitioned by ``event_date`` and sorted by ``cluster_cols``.

    ``event_date`` defaults to the UTC date of ``event_timestamp``. Mode ``overwrite`` replaces only the
    partitions present in ``df``. ``writers`` sets the task allocation, and ``within`` lists subpartition columns.
    """
    if EVENT_DATE not in df.columns:
        df = df.withColumn(EVENT_DATE, utc_day(F.col("event_timestamp")))
    observation = Observation()
    sorted_df = (
        _repartition_for_write(df, cluster_cols, writers)
        .observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.collect_set(F.struct(EVENT_DATE)).alias("days"),
        )
        .sortWithinPartitions(EVENT_DATE, *cluster_cols)
    )
    _write(sorted_df, path, mode, EVENT_DATE, *within)
    return WriteResult(
        observation.get["rows"], frozenset(day for (day,) in observation.get["days"])
    )


def write_table(
    df: DataFrame, folder: str, table: Table, mode: str = "error"
) -> WriteResult:
    """Write a table under ``folder`` using its declared layout. A failed write leaves the table unchanged.

    Mode ``overwrite`` replaces the partitions present in ``df`` once they are fully written.
    """
    if mode == "overwrite" and not table.partition:
        raise ValueError(f"{table.name} can only be appended to")
    return write_rows(df, table_path(df.sparkSession, folder, table).uri, table, mode)


def write_rows(
    df: DataFrame,
    path: str,
    table: Table,
    mode: str = "error",
    writers: WriterAllocation | None = None,
) -> WriteResult:
    """Write ``df`` to an arbitrary path using the table's schema and layout."""
    validated_df = enforce_schema(df, table)
    if table.clustering:
        return write_by_day(validated_df, path, table.clustering, mode, writers)
    observed_df, observation = observe_row_count(validated_df)
    if table.partition:
        _write(
            observed_df.withColumn(table.partition.name, F.lit(LATEST_DELIVERY)),
            path,
            mode,
            table.partition.name,
        )
    else:
        _write(observed_df, path, mode)
    return WriteResult(observation.get["rows"])
