"""A star schema stored as Parquet tables under one location."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.commits import WHOLE_TABLE, CommitLog
from starloom.operators.calendar import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    build_calendar,
)
from starloom.operators.cleaning import conform_to_schema
from starloom.operators.joins import anti_join_existing
from starloom.schema import (
    DIM_TIME,
    DIMENSIONS,
    EVENT_DATE,
    EXPIRED_EVENTS,
    FACTS,
    FAILED_RUNS,
    LOADED_TABLES,
    QUARANTINE,
    STAGING,
    STAR_SCHEMA,
    Table,
)
from starloom.sources.tables import read_by_day, read_table, table_path
from starloom.storage import TempPath, StoragePath, empty_dataframe, get_shared_folder
from starloom.warehouse.layout import (
    LATEST_DELIVERY,
    WriterAllocation,
    WriteResult,
    day_folder,
    write_rows,
    write_table,
)
from starloom.warehouse.lock import check_locks_held, exclusive
from starloom.warehouse.namespaces import publish

_INHERITED_TABLES = (DIM_TIME, *LOADED_TABLES)


@dataclass(frozen=True)
class Warehouse:
    """Read and write the warehouse tables under ``location``.

    If ``base`` points to another directory of tables, this is a shallow copy of it: dimensions and
    facts inherit the base's rows, and all writes go to ``location``. Loads are append-only, so the
    shallow copy behaves like a full copy without duplicating any data.
    """

    spark: SparkSession
    location: str
    base: str | None = None
    _own_folder: TempPath | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if (
            self.base
            and len(
                {
                    StoragePath(self.spark, uri).qualified()
                    for uri in (self.base, self.location)
                }
            )
            == 1
        ):
            raise ValueError("a copy needs a location other than its base")

    @classmethod
    def create(cls, spark: SparkSession, location: str) -> Warehouse:
        """Create the seven tables and populate the calendar, preserving any existing data."""
        warehouse = cls(spark, location)
        for table in STAR_SCHEMA:
            warehouse.path(table).make_folder()
        warehouse.extend_calendar()
        return warehouse

    @classmethod
    def temporary(cls, spark: SparkSession, base: str | None = None) -> Warehouse:
        """Return a warehouse at a new path in the shared folder. Only temporary warehouses delete replaced files."""
        folder = get_shared_folder(spark).new_child("warehouse")
        return cls(spark, folder.uri, base, folder)

    @classmethod
    def copy_of(cls, spark: SparkSession, base: str) -> Warehouse:
        """Return a shallow copy of ``base`` in the shared folder, for jobs that must not modify ``base``."""
        return cls.temporary(spark, base)

    @property
    def folder(self) -> StoragePath:
        return self._own_folder or StoragePath(self.spark, self.location)

    def path(self, table: Table) -> StoragePath:
        return self.folder / f"{table.name}.parquet"

    def commits(self, table: Table) -> CommitLog:
        return CommitLog(self.path(table), partial(publish, self.folder, table))

    @contextmanager
    def lock(self, timeout: float = float("inf")) -> Iterator[None]:
        """Acquire an exclusive write lock, within and across processes, and complete commits interrupted by a crash.

        The warehouse must already exist.
        """
        if not (self.base or self.path(DIM_TIME).exists()):
            raise FileNotFoundError(f"no warehouse has been created at {self.location}")
        with exclusive(self.folder / "_lock", timeout):
            for table in (*STAR_SCHEMA, QUARANTINE, EXPIRED_EVENTS, FAILED_RUNS):
                self.commits(table).finish()
            yield

    def _folders(self, table: Table) -> list[str]:
        inherited = [self.base] if self.base and table in _INHERITED_TABLES else []
        return (
            inherited
            if inherited and not self.path(table).exists()
            else [*inherited, self.location]
        )

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table. Later writes are not visible in the result."""
        return reduce(
            DataFrame.unionByName,
            (read_table(self.spark, folder, table) for folder in self._folders(table)),
        )

    def added(self, table: Table) -> DataFrame:
        """Return only the rows stored under ``location``, excluding any inherited from ``base``."""
        if not self.path(table).exists():
            return empty_dataframe(self.spark, table.schema)
        return read_table(self.spark, self.location, table)

    def facts_by_day(self) -> DataFrame:
        """Return the fact table with ``event_date``. Filtering on that column enables partition pruning."""
        return reduce(
            DataFrame.unionByName,
            (read_by_day(self.spark, folder, FACTS) for folder in self._folders(FACTS)),
        )

    def facts_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the facts in ``[start, end)``, scanning only the matching date partitions."""
        if start.tzinfo is None or end.tzinfo is None:
            raise ValueError("the ends of a time range need a time zone")
        start_date, end_date = (
            ts.astimezone(timezone.utc).date()
            for ts in (start, end - timedelta.resolution)
        )
        facts_df = (
            self.facts_by_day()
            .filter(F.col(EVENT_DATE).between(start_date, end_date))
            .drop(EVENT_DATE)
        )
        return facts_df.filter(
            (F.col("event_timestamp") >= start) & (F.col("event_timestamp") < end)
        )

    def loaded_ids(self) -> DataFrame:
        """Return the ``event_id`` of every stored or expired fact."""
        ids_df = self.read(FACTS).select("event_id")
        for folder in filter(None, (self.base, self.location)):
            if table_path(self.spark, folder, EXPIRED_EVENTS).exists():
                ids_df = ids_df.union(read_table(self.spark, folder, EXPIRED_EVENTS))
        return ids_df

    def lookup_tables(
        self, loaded_ids_df: DataFrame | None = None
    ) -> dict[Table, DataFrame]:
        """Return the lookups used to build new facts: the five dimensions and the loaded event IDs.

        The ``FACTS`` entry is ``loaded_ids_df`` if given, otherwise all loaded IDs.
        """
        dimensions = (DIM_TIME, *(dimension.table for dimension in DIMENSIONS))
        ids_df = self.loaded_ids() if loaded_ids_df is None else loaded_ids_df
        return {table: self.read(table) for table in dimensions} | {FACTS: ids_df}

    def sizes(self) -> DataFrame:
        """Return current row counts (``table_name, total_rows``) for the fact and dimension tables that loads append to."""
        counts = (
            self.read(table).agg(F.lit(table.name), F.count("*"))
            for table in LOADED_TABLES
        )
        return reduce(DataFrame.union, counts).toDF("table_name", "total_rows")

    def _commit(
        self,
        table: Table,
        df: DataFrame,
        replaced_partitions: Collection[str],
        writers: WriterAllocation | None,
    ) -> WriteResult:
        def write(path: str) -> WriteResult:
            result = write_rows(df, path, table, writers=writers)
            check_locks_held()
            return result

        check_locks_held()
        return self.commits(table).commit(write, replaced_partitions)

    def append(self, table: Table, df: DataFrame) -> WriteResult:
        """Atomically append rows to a table."""
        return self._commit(table, df, (), None)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partition_dates: Collection[date | None] = (),
        writers: WriterAllocation | None = None,
    ) -> WriteResult:
        """Atomically overwrite a whole dimension, or the given date partitions of the fact table, with ``df``."""
        if self.base:
            raise ValueError(
                "a shallow copy can only grow, because its first rows belong to its base"
            )
        return self._commit(
            table,
            df,
            (
                list(map(day_folder, partition_dates))
                if table.partition
                else [WHOLE_TABLE]
            ),
            writers,
        )

    def replace_staging(self, staged_df: DataFrame) -> int:
        """Overwrite the staging table and return the row count. An empty or failed write leaves the table unchanged."""
        check_locks_held()
        row_count = write_table(staged_df, self.location, STAGING, "overwrite").rows
        if row_count:
            publish(
                self.folder, STAGING, [f"{STAGING.partition.name}={LATEST_DELIVERY}"]
            )
        return row_count

    def not_quarantined(self, rejected_df: DataFrame) -> DataFrame:
        """Return rejected rows (staged rows with a ``verdict``) not yet quarantined, so replays are idempotent."""
        conformed_df = conform_to_schema(rejected_df, QUARANTINE.schema)
        if not self.path(QUARANTINE).exists():
            return conformed_df
        # Prefilter the quarantine by key hash so only potential duplicates are compared.
        key_hash = F.xxhash64("id", "issue_date")
        hashes_df = conformed_df.select(key_hash.alias("_hint")).distinct()
        return conformed_df.exceptAll(
            self.read(QUARANTINE).join(
                hashes_df, key_hash == hashes_df["_hint"], "left_semi"
            )
        )

    def extend_calendar(
        self, start_date: date = CALENDAR_START_DATE, end_date: date = CALENDAR_END_DATE
    ) -> int:
        """Append missing calendar dates from ``start_date`` to ``end_date`` and return the number added."""
        missing_df = anti_join_existing(
            build_calendar(self.spark, start_date, end_date),
            self.read(DIM_TIME),
            ["time_sk"],
        )
        return 0 if missing_df.isEmpty() else self.append(DIM_TIME, missing_df).rows
