"""Idempotent Parquet sinks for micro-batches. Replaying a batch after a failure has no additional effect."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.times import utc_day
from starloom.operators.joins import prefilter_by_keys
from starloom.schema import EVENT_DATE
from starloom.session import PARQUET_SETTINGS, default_settings, get_listing_settings
from starloom.sources.tables import read_parquet
from starloom.storage import TempPath, StoragePath, empty_dataframe
from starloom.warehouse.layout import day_folder, collect_distinct_days, write_by_day

_SUCCESS_MARKER = "/_SUCCESS"
FIRST_SEEN = "first_seen"


def _read_days(
    folder: StoragePath, schema: StructType | str, days: Collection[date | None]
) -> DataFrame:
    """Read the given date partitions without listing the rest of the table."""
    spark = folder.spark
    paths = [path.uri for day in days if (path := folder / day_folder(day)).exists()]
    with default_settings(spark, get_listing_settings(spark)):
        reader = spark.read.schema(schema).option("basePath", folder.uri)
        return reader.parquet(*paths) if paths else empty_dataframe(spark, schema)


class BatchLog:
    """A write-once log with one Parquet dataset per micro-batch. Incomplete writes are never read."""

    def __init__(self, folder: StoragePath, schema: str):
        self.folder = folder
        self.schema = schema

    def _entries(self, batch_id: int | None) -> list[str]:
        markers = self.folder.matching(
            f"batch-{'*' if batch_id is None else batch_id}/*{_SUCCESS_MARKER}"
        )
        return [marker.removesuffix(_SUCCESS_MARKER) for marker in markers]

    def has(self, batch_id: int) -> bool:
        return bool(self._entries(batch_id))

    def record(
        self, batch_id: int, build_df: Callable[[], DataFrame]
    ) -> TempPath | None:
        """Write ``build_df()`` as the batch's entry and return its path, or return ``None`` if it already has one."""
        if self.has(batch_id):
            return None
        entry_path = (self.folder / f"batch-{batch_id}").new_child("attempt")
        with default_settings(self.folder.spark, PARQUET_SETTINGS):
            build_df().write.parquet(entry_path.uri)
        return entry_path

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all batches if ``batch_id`` is ``None``."""
        spark = self.folder.spark
        paths = self._entries(batch_id)
        with default_settings(spark, get_listing_settings(spark)):
            return (
                spark.read.schema(self.schema).parquet(*paths)
                if paths
                else empty_dataframe(spark, self.schema)
            )


class DeduplicationStore:
    """The distinct facts seen in a stream, partitioned by the UTC date of ``event_timestamp``.

    Duplicates share a date, so a micro-batch is compared only with the partitions it touches.
    Within those partitions, only rows that may match one of its event IDs are shuffled.
    """

    def __init__(self, folder: StoragePath, schema: StructType):
        self.folder = folder
        self._columns = schema.names
        self._schema = (
            StructType(list(schema)).add(EVENT_DATE, "date").add(FIRST_SEEN, "long")
        )

    def read(self, days: Collection[date | None]) -> DataFrame:
        """Read the given date partitions, including ``event_date`` and each row's ``first_seen`` batch ID."""
        return _read_days(self.folder, self._schema, days)

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the batch's distinct rows that were not seen in an earlier batch."""
        dated_df = batch_df.withColumn(EVENT_DATE, utc_day(F.col("event_timestamp")))
        days = collect_distinct_days(dated_df)
        seen_df = prefilter_by_keys(
            self.read(days).filter(F.col(FIRST_SEEN) < batch_id), batch_df, ["event_id"]
        )
        combined_df = dated_df.withColumn(FIRST_SEEN, F.lit(batch_id)).unionByName(
            seen_df
        )
        deduped_df = combined_df.groupBy(*self._columns, EVENT_DATE).agg(
            F.min(FIRST_SEEN).alias(FIRST_SEEN)
        )
        write_by_day(
            deduped_df.filter(F.col(FIRST_SEEN) == batch_id),
            self.folder.uri,
            mode="overwrite",
            within=[FIRST_SEEN],
        )
        return self.read(days).filter(F.col(FIRST_SEEN) == batch_id)


class DayTable:
    """A plain Parquet table partitioned by the UTC date of its first key column.

    A micro-batch overwrites only the partitions it changes. Their new contents go to a write-ahead
    log first, so an interruption at any point causes neither data loss nor double counting.
    """

    def __init__(self, folder: StoragePath, schema: str, keys: Sequence[str]):
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self._pending = BatchLog(folder / "_pending", f"{schema}, {EVENT_DATE} date")
        self._last_entry: TempPath | None = None

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return empty_dataframe(self.folder.spark, self.schema)
        return read_parquet(
            self.folder.spark, self.folder.uri, self._pending.schema
        ).drop(EVENT_DATE)

    def merge(
        self,
        updates_df: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with ``combine(existing_df, updates_df)``; both inputs have ``event_date``."""

        def build_merged_partitions() -> DataFrame:
            dated_df = updates_df.withColumn(EVENT_DATE, utc_day(F.col(self.keys[0])))
            return combine(
                _read_days(
                    self.folder, self._pending.schema, collect_distinct_days(dated_df)
                ),
                dated_df,
            )

        # A new batch starts only after the previous one commits, so the previous log entry is safe to delete.
        if self._last_entry:
            self._last_entry.remove()
        self._last_entry = self._pending.record(batch_id, build_merged_partitions)
        write_by_day(
            self._pending.read(batch_id), self.folder.uri, self.keys, "overwrite"
        )

    def add(self, counts_df: DataFrame, batch_id: int) -> None:
        """Upsert ``counts_df``, adding to the existing counts where keys match."""

        def sum_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            sum_exprs = (
                F.sum(name).alias(name)
                for name in counts_df.columns
                if name not in self.keys
            )
            return (
                existing_df.unionByName(updates_df)
                .groupBy(EVENT_DATE, *self.keys)
                .agg(*sum_exprs)
            )

        self.merge(counts_df, batch_id, sum_counts)
