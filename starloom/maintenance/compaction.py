"""Compaction that reclusters date partitions after multiple loads have added files with overlapping key ranges."""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.schema import EVENT_DATE, FACTS
from starloom.warehouse.layout import (
    WriterAllocation,
    day_folder,
    collect_distinct_days,
    event_date_in,
)
from starloom.warehouse.store import Warehouse

TARGET_FILE_BYTES = 256 << 20
# Spark puts the same UUID in the name of every file from a single write.
_DATE_AND_WRITE_ID_PATTERN = (
    rf"{EVENT_DATE}=([^/]*)/(?:[^/]*part-\d+-([\da-f-]{{36}}))?[^/]*$"
)


def count_partition_files(warehouse: Warehouse) -> DataFrame:
    """Return ``event_date, files, writes``: file and distinct write counts per partition, without opening any files."""
    reader = warehouse.spark.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    files = warehouse.commits(FACTS).read(
        lambda: reader.load(warehouse.path(FACTS).uri)
    )
    day, write_id = (
        F.regexp_extract("path", _DATE_AND_WRITE_ID_PATTERN, group) for group in (1, 2)
    )
    files_by_day = files.groupBy(day.try_cast("date").alias(EVENT_DATE))
    return files_by_day.agg(
        F.count("*").alias("files"), F.count_distinct(write_id).alias("writes")
    )


def compact_partitions(
    warehouse: Warehouse,
    days: Collection[date | None] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> frozenset[date | None]:
    """Rewrite ``days`` as files of about ``file_bytes`` with disjoint key ranges, and return the days that had facts.

    Defaults to all partitions with files from multiple writes. Other partitions are not touched. The rewrite is
    atomic across partitions, so an interrupted compaction is safe to rerun.
    """
    with warehouse.lock():
        days = (
            collect_distinct_days(count_partition_files(warehouse).filter("writes > 1"))
            if days is None
            else days
        )
        partition_sizes = {
            day: (warehouse.path(FACTS) / day_folder(day)).size() for day in days
        }
        if not any(partition_sizes.values()):
            return frozenset()
        # Files never span date partitions, so sorting many small partitions in one task would only use more memory.
        small_days = [
            day for day, size in partition_sizes.items() if size <= file_bytes
        ]
        num_ranges = math.ceil(
            sum(size for size in partition_sizes.values() if size > file_bytes)
            / file_bytes
        )
        facts = warehouse.facts_by_day().filter(event_date_in(days))
        return warehouse.replace(
            FACTS, facts, days, WriterAllocation(num_ranges, small_days)
        ).days
