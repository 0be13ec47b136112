"""Load jobs that read from a folder of tables. Each job runs against its own copy of the warehouse in that folder."""

import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.facts import filter_loadable_events
from starloom.operators.joins import skew_aware_join
from starloom.plans.backlog import get_latest_batch, load_backlog
from starloom.plans.batch import (
    iter_batches,
    load_batch,
    load_dimension,
    load_facts,
    load_staged,
    stage_batch,
)
from starloom.plans.failures import failed_runs
from starloom.plans.feed import load_feed
from starloom.plans.steps import (
    LENIENT,
    STRICT,
    LoadError,
    LoadOptions,
    MalformedTimestampError,
    find_rows_to_quarantine,
)
from starloom.schema import (
    BANNER,
    CONTENT,
    FACTS,
    FEED_RESPONSES,
    LOADED_TABLES,
    LOCATION,
    QUARANTINE,
    RAW_EVENTS,
    STAGING,
    USER,
    Dimension,
    Table,
)
from starloom.session import run_concurrently
from starloom.sources.feed import ingest_feed, replay
from starloom.sources.landing import read_checked_batches
from starloom.sources.tables import read_table
from starloom.storage import Scratch, StoragePath, new_output_path
from starloom.warehouse import catalog
from starloom.warehouse.store import Warehouse


def _load_and_read_dimension(
    spark: SparkSession, folder: str, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.copy_of(spark, folder)
    load_dimension(warehouse, read_table(spark, folder, STAGING), dimension)
    return warehouse.read(dimension.table)


def _count_table_rows(
    warehouse: Warehouse, tables: Sequence[Table]
) -> Mapping[str, int]:
    def count_rows(table: Table) -> int:
        return (
            warehouse.added(table) if table is STAGING else warehouse.read(table)
        ).count()

    return dict(
        zip(
            (table.name for table in tables),
            run_concurrently(warehouse.spark, count_rows, tables),
        )
    )


def run_feed_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feed load once for every recorded response, and report each run."""
    return load_feed(
        Warehouse.copy_of(spark, folder),
        read_table(spark, folder, FEED_RESPONSES),
        transport=replay,
    )


def log_failed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feed load for every recorded response, and list the failed runs with their causes and lost events."""
    warehouse = Warehouse.copy_of(spark, folder)
    load_feed(warehouse, read_table(spark, folder, FEED_RESPONSES), transport=replay)
    detail_cols = ("status", "cause", "bad_value", "lost_events")
    return failed_runs(warehouse).select(
        "response_id", "fetched_at", "http_status", *detail_cols
    )


def load_event_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load all raw records as one batch, and return the appended facts."""
    warehouse = Warehouse.copy_of(spark, folder)
    load_batch(warehouse, read_table(spark, folder, RAW_EVENTS))
    return warehouse.added(FACTS)


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Load all raw records as one batch, and report the number of rows written to each table."""
    report = load_batch(
        Warehouse.copy_of(spark, folder), read_table(spark, folder, RAW_EVENTS)
    )
    return spark.createDataFrame(
        list(report.written.items()), "table_name string, written bigint"
    )


def initial_load_from_json(spark: SparkSession, folder: str) -> DataFrame:
    """Land valid feed responses as JSON files, load them into a new warehouse, and return its facts."""
    landing_path = new_output_path(spark, "landing")
    ingest_feed(read_table(spark, folder, FEED_RESPONSES), landing_path, replay)
    warehouse = Warehouse.create(spark, new_output_path(spark, "warehouse"))
    load_batch(warehouse, read_checked_batches(spark, landing_path))
    return warehouse.read(FACTS)


def load_batches_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all raw batches, and return the appended facts, each with the batch that loaded it."""
    records = read_table(spark, folder, RAW_EVENTS)
    with Scratch(spark) as scratch:
        plan = load_backlog(
            Warehouse.copy_of(spark, folder), records, "batch_id", scratch
        )
        return Scratch(spark, "appended").save(plan.inserts[FACTS].rows).rows


def publish_loads_to_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Register a warehouse in the catalog once, load raw batches in order, and report SQL row counts after each."""
    namespace = f"starloom_{uuid.uuid4().hex}"
    report_path = new_output_path(spark, "visible")
    warehouse = Warehouse.create(spark, new_output_path(spark, "warehouse"))
    records = read_table(spark, folder, RAW_EVENTS)
    catalog.import_tables(warehouse, folder)
    catalog.declare(warehouse, namespace)
    StoragePath(spark, report_path).make_folder()
    with Scratch(spark) as scratch:
        for batch_id, batch_records in iter_batches(records, "batch_id", scratch):
            load_batch(warehouse, batch_records)
            row_counts = catalog.visible_rows(spark, namespace).withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            )
            row_counts.write.mode("append").parquet(report_path)
    schema = "batch_id bigint, table_name string, event_date date, visible_rows bigint, distinct_keys bigint"
    return spark.read.schema(schema).parquet(report_path)


def transform_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged batch into dimensions and facts, and return the full fact table."""
    warehouse = Warehouse.copy_of(spark, folder)
    load_staged(warehouse, read_table(spark, folder, STAGING))
    return warehouse.read(FACTS)


def load_with_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged batch deduplicated by key, and return its facts with the attributes of new dimension members."""
    warehouse = Warehouse.copy_of(spark, folder)
    staged = read_table(spark, folder, STAGING)
    load_staged(warehouse, staged, LoadOptions(unique_keys=True))
    # Join on the staged natural keys, because a new member's surrogate key may collide with an existing one.
    loaded = filter_loadable_events(
        staged, read_table(spark, folder, FACTS), unique_keys=True
    )
    event_attributes = loaded.select(F.col("id").alias("event_id"), "ip", "url")
    locations = warehouse.added(LOCATION.table).select(
        F.col("ip_address").alias("ip"), "country", "city"
    )
    pages = warehouse.added(CONTENT.table).select("url", "sentiment")
    for members, join_key in ((pages, "url"), (locations, "ip")):
        event_attributes = skew_aware_join(
            event_attributes, members, [join_key], "left", like=staged
        )
    return (
        warehouse.added(FACTS)
        .join(event_attributes, "event_id")
        .select(*FACTS.columns, "country", "city", "sentiment")
    )


def resume_failed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged batch in strict mode, resume in lenient mode, and report both attempts."""
    warehouse_path = new_output_path(spark, "warehouse")
    staged = read_table(spark, folder, STAGING)
    report = []
    for attempt, options in enumerate((STRICT, LENIENT), 1):
        warehouse = Warehouse(spark, warehouse_path, base=folder)
        try:
            written, failed_step = load_staged(warehouse, staged, options).written, None
        except LoadError as error:
            if not isinstance(error.__cause__, MalformedTimestampError):
                raise
            written, failed_step = error.written, error.step
        for name, total in _count_table_rows(warehouse, LOADED_TABLES).items():
            report.append(
                (
                    attempt,
                    name,
                    "failed" if name == failed_step else "ok",
                    written[name],
                    total,
                )
            )
    schema = "attempt int, table_name string, status string, inserted bigint, total_rows bigint"
    return spark.createDataFrame(report, schema)


def replay_loaded_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load all raw records twice to simulate a duplicate trigger, and report the row counts for each run."""
    warehouse = Warehouse.copy_of(spark, folder)
    records = read_table(spark, folder, RAW_EVENTS)
    report = []
    for run in (1, 2):
        written = load_batch(warehouse, records).written
        for name, total in _count_table_rows(
            warehouse, (STAGING, *LOADED_TABLES)
        ).items():
            report.append((run, name, written[name], total))
    return spark.createDataFrame(
        report, "run int, table_name string, written bigint, total_rows bigint"
    )


def run_overlapping_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Trigger a load of the latest raw batch while the earlier ones are still loading, and return the appended facts.

    The two loads share one staging table and many events. The warehouse lock serializes them,
    so neither reads the other's staged rows and no event is inserted by both.
    """
    warehouse = Warehouse.copy_of(spark, folder)
    records = read_table(spark, folder, RAW_EVENTS)
    is_latest = F.col("batch_id") == records.agg(F.max("batch_id")).scalar()
    with ThreadPoolExecutor(max_workers=1) as pool:
        earlier_load = pool.submit(
            inheritable_thread_target(spark)(load_batch),
            warehouse,
            records.filter(~is_latest),
        )
        while not (earlier_load.done() or warehouse.path(STAGING).exists()):
            wait([earlier_load], timeout=0.05)
        load_batch(warehouse, records.filter(is_latest))
        earlier_load.result()
    return warehouse.added(FACTS)


def overwrite_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite staging with the latest raw batch, then try to stage an empty batch, and return the staging table."""
    warehouse = Warehouse.copy_of(spark, folder)
    records = read_table(spark, folder, RAW_EVENTS)
    warehouse.append(STAGING, read_table(spark, folder, STAGING))
    for batch in (get_latest_batch(records, "batch_id"), records.filter(F.lit(False))):
        stage_batch(warehouse, batch)
    return warehouse.read(STAGING)


def load_dim_user(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new staged users into the user dimension, and return the dimension."""
    return _load_and_read_dimension(spark, folder, USER)


def load_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new staged IP addresses into the location dimension, and return the dimension."""
    return _load_and_read_dimension(spark, folder, LOCATION)


def load_dim_banner(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new staged (name, size) pairs into the banner dimension, and return the dimension."""
    return _load_and_read_dimension(spark, folder, BANNER)


def load_dim_content(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new staged pages into the content dimension, and return the dimension."""
    return _load_and_read_dimension(spark, folder, CONTENT)


def load_fact_events(spark: SparkSession, folder: str) -> DataFrame:
    """Append new staged events without loading the dimensions first, and return the appended facts."""
    warehouse = Warehouse.copy_of(spark, folder)
    staged = read_table(spark, folder, STAGING)
    warehouse.append(QUARANTINE, find_rows_to_quarantine(warehouse, staged))
    load_facts(warehouse, staged)
    return warehouse.added(FACTS)
