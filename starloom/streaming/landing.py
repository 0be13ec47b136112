"""Streaming ingestion and archiving of files in a landing directory."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.backlog import apply_backlog, plan_backlog
from starloom.plans.steps import LENIENT, LoadOptions
from starloom.schema import DIMENSIONS, FACTS, FEED_RECORD_SCHEMA, LOADED_TABLES
from starloom.sources.documents import BAD_PAYLOAD, small_arrow_batches, parse_document
from starloom.sources.landing import (
    find_empty_documents,
    move_documents,
    read_documents,
    stream_documents,
)
from starloom.storage import Scratch, StoragePath
from starloom.streaming.runner import start_foreach_batch
from starloom.streaming.sinks import BatchLog
from starloom.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_ARCHIVE, _REJECTED = "archive", "rejected"
_JOURNAL_SCHEMA = "batch string, refused boolean, records bigint, " + ", ".join(
    f"{t.name} bigint" for t in LOADED_TABLES
)
_RECORDS_SCHEMA = "file string, " + ", ".join(
    f"{name} string" for name in FEED_RECORD_SCHEMA.names
)


def _stream_parsed_files(
    spark: SparkSession, landing: str, json_keys: Mapping[str, str] | None, **options
) -> DataFrame:
    documents_df = stream_documents(spark, landing, **options)
    parsed_df = documents_df.select(
        "file", parse_document(F.col("body"), json_keys).alias("document")
    )
    return parsed_df.select("file", "document.*")


def get_load_journal(spark: SparkSession, checkpoint: str) -> BatchLog:
    """Return the log of each landed batch's record count, ``refused`` flag and rows inserted per table."""
    return BatchLog(StoragePath(spark, checkpoint) / "journal", _JOURNAL_SCHEMA)


def get_unreadable_files_log(spark: SparkSession, checkpoint: str) -> BatchLog:
    """Return the log of files skipped because they are not JSON arrays of events."""
    return BatchLog(StoragePath(spark, checkpoint) / "unreadable", "file string")


def get_row_counts_log(spark: SparkSession, checkpoint: str, moment: str) -> BatchLog:
    """Return the log of table row counts ``before`` or ``after`` each load, tagged with the load's last ``batch``."""
    schema = "table_name string, total_rows bigint, batch string"
    return BatchLog(StoragePath(spark, checkpoint) / f"sizes-{moment}", schema)


def _archive_or_reject_files(
    files_df: DataFrame, landing: str, archive: str, rejected: str
) -> None:
    is_unreadable = F.col("outcome") == BAD_PAYLOAD
    move_documents(files_df.filter(~is_unreadable), landing, archive)
    move_documents(files_df.filter(is_unreadable), landing, rejected)
    if (
        empty_files_df := find_empty_documents(files_df.sparkSession, landing)
    ) is not None:
        move_documents(empty_files_df, landing, rejected)


def load_landed_batches(
    warehouse: Warehouse,
    landing: str,
    checkpoint: str,
    options: LoadOptions = LENIENT,
    every: str | None = None,
    archive: str | None = None,
    rejected: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that loads batches into the warehouse as they land.

    A batch is a JSON file directly in ``landing``, or a directory of JSON files that is moved there
    once complete. Pending batches are processed in name order, so the result does not depend on
    how far behind the stream is.

    If set, ``archive`` and ``rejected`` must be directories on the same file system as ``landing``. A file moves to
    ``archive`` once all its facts are stored, or to ``rejected`` if it is unreadable or has zero bytes. Files must
    therefore be fully written before they get their final name. Interrupted loads and moves resume on restart.
    """
    if (archive is None) != (rejected is None):
        raise ValueError(
            "moving files needs both an archive and a folder for rejected ones"
        )
    spark = warehouse.spark
    for folder in filter(None, (archive, rejected)):
        StoragePath(spark, folder).make_folder()
    before_log, after_log = (
        get_row_counts_log(spark, checkpoint, moment) for moment in ("before", "after")
    )

    def load_files(files_df: DataFrame, batch_id: int) -> None:
        unreadable_df = files_df.filter(F.col("outcome") == BAD_PAYLOAD).select("file")
        if example := unreadable_df.first():
            log.warning("passing over unreadable files, among them %s", example.file)
            get_unreadable_files_log(spark, checkpoint).record(
                batch_id, lambda: unreadable_df
            )
        batch_name = F.substring_index("file", "/", 1).alias("batch")
        last_batch = F.lit(files_df.agg(F.max(batch_name)).first()[0]).cast("string")
        with warehouse.lock(), Scratch(spark) as scratch:
            # Log the row counts and the plan before writing, because a retry plans only the remaining work.
            before_log.record(
                batch_id, lambda: warehouse.sizes().withColumn("batch", last_batch)
            )
            plan = plan_backlog(
                warehouse,
                files_df.select(batch_name, F.inline("records")),
                "batch",
                scratch,
                options,
            )
            get_load_journal(spark, checkpoint).record(batch_id, plan.summary)
            apply_backlog(warehouse, plan)
            after_log.record(
                batch_id, lambda: warehouse.sizes().withColumn("batch", last_batch)
            )

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        if not after_log.has(batch_id):
            load_files(files_df, batch_id)
        if archive:
            _archive_or_reject_files(files_df, landing, archive, rejected)

    files_df = _stream_parsed_files(
        spark, landing, options.json_keys, ignoreMissingFiles=archive is not None
    )
    with small_arrow_batches(spark):
        return start_foreach_batch(
            files_df, process_batch, StoragePath(spark, checkpoint), every
        )


def compute_inserts_per_load(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return ``batch, table_name, inserted, total_rows`` per load and table, counting inserts across all attempts."""
    before_df, after_df = (
        get_row_counts_log(spark, checkpoint, moment).read()
        for moment in ("before", "after")
    )
    counts_df = after_df.join(
        before_df.withColumnRenamed("total_rows", "earlier"), ["batch", "table_name"]
    )
    return counts_df.select(
        "batch",
        "table_name",
        (F.col("total_rows") - F.col("earlier")).alias("inserted"),
        "total_rows",
    )


def list_moved_files(spark: SparkSession, archive: str, rejected: str) -> DataFrame:
    """List each archived or rejected ``file`` with its ``folder`` and ``size_bytes``."""
    archived_df, rejected_df = (
        read_documents(spark, path).select(
            "file", F.lit(name).alias("folder"), "size_bytes"
        )
        for name, path in ((_ARCHIVE, archive), (_REJECTED, rejected))
    )
    if (empty_files_df := find_empty_documents(spark, rejected)) is not None:
        rejected_df = rejected_df.union(
            empty_files_df.select("file", F.lit(_REJECTED), F.lit(0))
        )
    return archived_df.union(rejected_df)


def list_loaded_files(
    spark: SparkSession, checkpoint: str, archive: str, rejected: str
) -> DataFrame:
    """Return ``list_moved_files`` with ``records``, ``new_members`` and ``new_facts`` for single-file batches."""
    new_members = sum(F.col(dimension.name) for dimension in DIMENSIONS)
    journal_df = (
        get_load_journal(spark, checkpoint)
        .read()
        .select("batch", "records", new_members, FACTS.name)
    )
    counts_df = journal_df.toDF("file", "records", "new_members", "new_facts")
    return (
        list_moved_files(spark, archive, rejected)
        .join(counts_df, "file", "left")
        .fillna(0)
    )


def get_archived_records_log(spark: SparkSession, target: str) -> BatchLog:
    """Return the log of archived records, each with its source ``file``."""
    return BatchLog(StoragePath(spark, target) / "records", _RECORDS_SCHEMA)


def archive_files(
    spark: SparkSession,
    landing: str,
    target: str,
    json_keys: Mapping[str, str] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Store the records of landed files, then move the files to ``archive`` or, if unreadable, ``rejected``.

    Both directories are under ``target``, which must be on the same file system as ``landing``. File
    names are preserved and must not be reused. Interrupted moves resume on restart. Files must be
    fully written before they get their final name, so zero-byte files are also rejected.
    """
    target_path = StoragePath(spark, target)
    for name in (_ARCHIVE, _REJECTED):
        (target_path / name).make_folder()

    def archive_batch(files_df: DataFrame, batch_id: int) -> None:
        get_archived_records_log(spark, target).record(
            batch_id, lambda: files_df.select("file", F.inline("records"))
        )
        _archive_or_reject_files(
            files_df,
            landing,
            (target_path / _ARCHIVE).uri,
            (target_path / _REJECTED).uri,
        )

    # A retried micro-batch still lists files that its first attempt already moved.
    files_df = _stream_parsed_files(spark, landing, json_keys, ignoreMissingFiles=True)
    with small_arrow_batches(spark):
        return start_foreach_batch(
            files_df, archive_batch, target_path / "_checkpoint", every
        )


def build_archive_inventory(spark: SparkSession, target: str) -> DataFrame:
    """List each moved ``file`` with its ``folder``, number of stored ``records`` and ``size_bytes``."""
    moved_df = list_moved_files(
        spark,
        *((StoragePath(spark, target) / name).uri for name in (_ARCHIVE, _REJECTED)),
    )
    files_df = moved_df.join(
        get_archived_records_log(spark, target).read().groupBy("file").count(),
        "file",
        "left",
    )
    return files_df.select(
        "file", "folder", F.coalesce("count", F.lit(0)).alias("records"), "size_bytes"
    )
