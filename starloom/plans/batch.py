"""Load a single batch: clean it, stage it, insert new dimension members and append the facts.

Loads are idempotent: each step inserts only missing rows, and dimension members are written before the
facts that reference them. Rerunning a failed load completes it, and replaying a batch inserts nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.facts import (
    BatchProfile,
    fails_strict_load,
    new_facts,
    get_restaged_ids,
)
from starloom.operators.sizing import fits_broadcast, fits_one_task, is_larger
from starloom.plans.steps import (
    LENIENT,
    LoadOptions,
    MalformedTimestampError,
    append_in_order,
    find_members_to_insert,
    plan_members,
    step,
)
from starloom.schema import FACTS, LOADED_TABLES, QUARANTINE, STAGING, Dimension
from starloom.session import LOOKUP_SETTINGS, default_settings, meanwhile
from starloom.sources.documents import small_arrow_batches
from starloom.sources.landing import read_json_batches
from starloom.sources.tables import read_parquet
from starloom.storage import Scratch
from starloom.warehouse.layout import WriteResult
from starloom.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# Rewriting records partitioned by batch costs about as much as this many full scans.
_MAX_SCANS = 8
# Rewriting also helps if cleaning batches in their original layout would use less than this fraction of the cores.
_MIN_TASK_UTILIZATION = 0.5
# Each row group is read by one task, so keep them small to let all cores read a rewritten batch in parallel.
_SCRATCH_ROW_GROUP_BYTES = 2 << 20


@dataclass
class LoadReport:
    """Load metrics: records ``read``, rows ``written`` per table, and the event ``days`` with new facts."""

    read: int = 0
    written: dict[str, int] = field(
        default_factory=lambda: {
            table.name: 0 for table in (STAGING, *LOADED_TABLES, QUARANTINE)
        }
    )
    days: frozenset[date | None] = frozenset()


def load_dimension(
    warehouse: Warehouse,
    staged: DataFrame,
    dimension: Dimension,
    options: LoadOptions = LENIENT,
) -> int:
    """Append staged members that are not yet in the dimension and return the number of rows inserted."""
    return warehouse.append(
        dimension.table, find_members_to_insert(warehouse, staged, dimension, options)
    ).rows


def load_facts(
    warehouse: Warehouse,
    staged: DataFrame,
    options: LoadOptions = LENIENT,
    profile: BatchProfile | None = None,
    loaded_ids: DataFrame | None = None,
) -> WriteResult:
    """Append staged events that are not yet in the fact table, looking up keys in the current dimensions.

    Pass ``loaded_ids`` to avoid scanning the fact table. It must contain only ids that are already
    loaded, including all of those that also appear in ``staged``.
    """
    if options.strict and (
        invalid_row := staged.filter(fails_strict_load())
        .select("id", "issue_date")
        .first()
    ):
        raise MalformedTimestampError(
            f"event {invalid_row.id} has the malformed time {invalid_row.issue_date!r}"
        )
    tables = warehouse.lookup_tables(loaded_ids)
    # Materialize the facts first, because range partitioning reads its input twice.
    with Scratch(warehouse.spark) as scratch:
        with default_settings(warehouse.spark, LOOKUP_SETTINGS):
            facts = scratch.save(
                new_facts(
                    staged, tables, unique_keys=options.unique_keys, profile=profile
                )
            )
        return warehouse.append(FACTS, facts.rows) if facts.size else WriteResult(0)


def _find_loaded_ids(
    warehouse: Warehouse, profile: BatchProfile, scratch: Scratch
) -> DataFrame:
    """Return previously loaded ids, including at least all those that reappear in the batch.

    For a large history, the matches are materialized so Spark knows their size and can avoid
    shuffling the batch when they are small enough to broadcast.
    """
    loaded_ids = warehouse.loaded_ids()
    if fits_broadcast(loaded_ids) or not is_larger(loaded_ids, profile.ids.keys):
        return loaded_ids
    return scratch.save(get_restaged_ids(loaded_ids, profile.ids)).rows


def _load_star(
    warehouse: Warehouse, staged: DataFrame, options: LoadOptions, report: LoadReport
) -> LoadReport:
    spark = warehouse.spark
    profile = BatchProfile(staged)
    with Scratch(spark) as scratch, meanwhile(
        spark, lambda: _find_loaded_ids(warehouse, profile, scratch)
    ) as ids_future:
        append_in_order(
            warehouse,
            plan_members(warehouse, staged, profile, scratch, options),
            report.written,
        )
        with step(FACTS.name, report.written):
            report.written[FACTS.name], report.days = load_facts(
                warehouse, staged, options, profile, ids_future.result()
            )
    log.info("loaded %s: %s", warehouse.location, report.written)
    return report


def load_staged(
    warehouse: Warehouse,
    staged: DataFrame | None = None,
    options: LoadOptions = LENIENT,
) -> LoadReport:
    """Load already cleaned rows. Defaults to the staging table, for example to resume after a failure."""
    with warehouse.lock():
        return _load_star(
            warehouse,
            warehouse.read(STAGING) if staged is None else staged,
            options,
            LoadReport(),
        )


def stage_batch(
    warehouse: Warehouse, records: DataFrame, options: LoadOptions = LENIENT
) -> int:
    """Overwrite the staging table with the cleaned records and return the row count. An empty batch is a no-op."""
    # This write triggers the decoding of records read from JSON files.
    with step(STAGING.name), small_arrow_batches(warehouse.spark):
        return warehouse.replace_staging(options.clean(records))


def load_batch(
    warehouse: Warehouse, records: DataFrame, options: LoadOptions = LENIENT
) -> LoadReport:
    """Load feed records as one batch. An empty batch is a no-op.

    The warehouse lock serializes concurrent loads, from the staging overwrite through the last fact append.
    """
    report = LoadReport()
    with warehouse.lock():
        report.read = report.written[STAGING.name] = stage_batch(
            warehouse, records, options
        )
        return (
            _load_star(warehouse, warehouse.read(STAGING), options, report)
            if report.read
            else report
        )


def _measure_batch_parallelism(records: DataFrame, batch: str) -> tuple[int, float]:
    """Return the batch count and the average parallelism of reading batches one by one in their current layout."""
    partition_counts = records.groupBy(batch, F.spark_partition_id()).agg(
        F.count("*").alias("_rows")
    )
    batch_stats = partition_counts.groupBy(batch).agg(
        F.sum("_rows").alias("_all"), F.max("_rows").alias("_most")
    )
    num_batches, parallelism = batch_stats.agg(
        F.count("*"), F.sum("_all") / F.sum("_most")
    ).first()
    return num_batches, parallelism or float("inf")


def iter_batches(
    records: DataFrame, batch: str, scratch: Scratch
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each batch id in the ``batch`` column with its records, in ascending order.

    With many batches, records are first written to ``scratch`` partitioned by batch, avoiding a full scan per batch.
    The same applies to large batches concentrated in a few input partitions, as when data is stored in arrival order.
    """
    batch_ids, (num_batches, parallelism) = records.select(
        batch
    ).distinct(), _measure_batch_parallelism(records, batch)
    has_low_parallelism = (
        parallelism
        < _MIN_TASK_UTILIZATION * scratch.spark.sparkContext.defaultParallelism
    )
    if num_batches > _MAX_SCANS or (
        num_batches > 1 and has_low_parallelism and not fits_one_task(records)
    ):
        path = scratch.folder.new_child("batches").uri
        output_df = (
            records.hint("rebalance", batch) if num_batches > _MAX_SCANS else records
        )
        output_df.write.option(
            "parquet.block.size", _SCRATCH_ROW_GROUP_BYTES
        ).partitionBy(batch).parquet(path)
        records = read_parquet(scratch.spark, path, records.schema).select(
            *records.columns
        )
    for (batch_id,) in batch_ids.orderBy(batch).toLocalIterator():
        yield batch_id, records.filter(F.col(batch) == batch_id)


def load_json_folder(
    warehouse: Warehouse, folder: str, options: LoadOptions = LENIENT
) -> LoadReport:
    """Load all JSON files in a folder as one batch, regardless of how records are split across files."""
    return load_batch(
        warehouse,
        read_json_batches(warehouse.spark, folder, options.json_keys),
        options,
    )
