"""Jobs that run repairs and build derived tables from a folder of input tables.

Each job leaves the input folder unchanged and writes to ``target``, which defaults to a new path in the shared folder.
Jobs without a ``target`` parameter run on a copy, as a dry run of what the CLI does to a warehouse in place.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.maintenance import repairs
from starloom.maintenance.compaction import compact_partitions, count_partition_files
from starloom.maintenance.corrections import correct_facts, with_actions
from starloom.maintenance.export import denormalize_events
from starloom.maintenance.history import build_scd2_history
from starloom.maintenance.recovery import recover_quarantined
from starloom.maintenance.retention import PERSONAL_DIMENSIONS, expire_before
from starloom.maintenance.summary import refresh_summary
from starloom.operators.cleaning import clean_events
from starloom.operators.joins import anti_join_existing
from starloom.plans.backlog import plan_backlog
from starloom.plans.batch import load_staged
from starloom.plans.steps import LENIENT
from starloom.schema import (
    CONTENT,
    DAILY_SUMMARY,
    DIM_BANNER,
    DIM_CONTENT,
    DIM_TIME,
    EVENT_DATE,
    FACTS,
    LOADED_TABLES,
    LOCATION,
    RAW_EVENTS,
    STAGING,
    Dimension,
    Table,
)
from starloom.session import run_concurrently
from starloom.sources.tables import read_parquet, read_table
from starloom.storage import Scratch, StoragePath, new_output_path, save
from starloom.warehouse.catalog import import_tables
from starloom.warehouse.layout import event_date_in, write_by_day, write_table
from starloom.warehouse.store import Warehouse

RETENTION_START_DATE = date(2025, 6, 1)


def _copy_warehouse(spark: SparkSession, folder: str, *tables: Table) -> Warehouse:
    """Create a temporary warehouse with copies of ``tables``, for jobs that rewrite them."""
    warehouse = Warehouse.temporary(spark)
    warehouse.append(DIM_TIME, read_table(spark, folder, DIM_TIME))
    for table in tables:
        warehouse.path(table).make_folder()
    import_tables(warehouse, folder, tables)
    return warehouse


def _write_annotated_table(
    annotated: DataFrame, target: str, table: Table
) -> DataFrame:
    """Write a table from rows with audit columns, and return those rows materialized to avoid recomputation."""
    materialized = Scratch(annotated.sparkSession, "changes").save(annotated).rows
    write_table(materialized, target, table)
    return materialized


def _write_history(
    spark: SparkSession, folder: str, dimension: Dimension, target: str | None
) -> DataFrame:
    history = build_scd2_history(
        clean_events(read_table(spark, folder, RAW_EVENTS)), dimension
    )
    return save(
        history, StoragePath(spark, target or new_output_path(spark, "history"))
    ).rows


def repair_duplicate_facts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write a deduplicated fact table with one row per event."""
    target = target or new_output_path(spark, "repaired")
    facts = read_table(spark, folder, FACTS)
    duplicates = (
        Scratch(spark, "repeated").save(repairs.find_duplicate_events(facts)).rows
    )
    write_table(repairs.deduplicate_facts(facts, duplicates), target, FACTS)
    return (
        read_table(spark, target, FACTS)
        .join(duplicates, "event_id", "left")
        .fillna(0, "removed_rows")
    )


def repair_dimensions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write location and content dimensions with one row per member, to prevent join fan-out during loads."""
    target = target or new_output_path(spark, "repaired")

    def repair_dimension(dimension: Dimension) -> DataFrame:
        members = repairs.deduplicate_members(
            read_table(spark, folder, dimension.table), dimension
        )
        key_aliases = {
            dimension.natural_key[0]: "natural_key",
            dimension.surrogate_key: "surrogate_key",
        }
        written = _write_annotated_table(members, target, dimension.table)
        return written.withColumnsRenamed(key_aliases).withColumn(
            "dimension", F.lit(dimension.name)
        )

    locations, pages = run_concurrently(spark, repair_dimension, (LOCATION, CONTENT))
    combined = locations.unionByName(pages, allowMissingColumns=True)
    attributes = [*LOCATION.attributes, *CONTENT.attributes]
    return combined.select(
        "dimension", "natural_key", "surrogate_key", *attributes, "removed_rows"
    )


def backfill_time_keys(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write a calendar covering all facts, and facts with backfilled time keys. Returns each day with its backfill count.

    Without a backfill, ``time_sk`` stays null for facts whose date was missing from the calendar at load time.
    """
    target = target or new_output_path(spark, "backfilled")
    facts = read_table(spark, folder, FACTS)
    write_table(
        repairs.extend_calendar(read_table(spark, folder, DIM_TIME), facts),
        target,
        DIM_TIME,
    )
    calendar = read_table(spark, target, DIM_TIME)
    keyed_facts = repairs.fill_time_keys(facts, calendar)
    write_table(keyed_facts, target, FACTS)
    backfill_counts = keyed_facts.filter("backfilled").groupBy("time_sk").count()
    return (
        calendar.join(backfill_counts, "time_sk", "left")
        .fillna(0, "count")
        .withColumnRenamed("count", "backfilled_rows")
    )


def rekey_banners(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write banners and facts with collision-free keys, plus the key mapping. Returns the outcome for each fact."""
    target = target or new_output_path(spark, "rekeyed")
    banner_keys = repairs.banner_key_mapping(read_table(spark, folder, DIM_BANNER))
    mapping = save(
        banner_keys, StoragePath(spark, target) / "banner_key_mapping.parquet"
    ).rows
    rekeyed_banners = mapping.select(
        F.col("new_banner_sk").alias("banner_sk"), "banner_name", "banner_size"
    ).distinct()
    write_table(rekeyed_banners, target, DIM_BANNER)
    facts = repairs.rekey_facts(read_table(spark, folder, FACTS), mapping)
    write_table(facts, target, FACTS)
    return facts.select(
        "event_id",
        "old_banner_sk",
        "state",
        "banner_name",
        "banner_size",
        "new_banner_sk",
    )


def upsert_content_attributes(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest attributes of staged pages into the content dimension and write the result."""
    merged = repairs.upsert_members(
        read_table(spark, folder, STAGING),
        read_table(spark, folder, DIM_CONTENT),
        CONTENT,
    )
    return _write_annotated_table(
        merged, target or new_output_path(spark, "merged"), DIM_CONTENT
    )


def track_location_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 location history for every address in the raw events."""
    return _write_history(spark, folder, LOCATION, target)


def track_content_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of sentiment, entities and category for every page in the raw events."""
    return _write_history(spark, folder, CONTENT, target)


def recover_quarantined_events(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load the staged batch, reprocess quarantined events with recoverable timestamps, and return the recovered facts."""
    warehouse = Warehouse(
        spark, target or new_output_path(spark, "warehouse"), base=folder
    )
    load_staged(warehouse, read_table(spark, folder, STAGING))
    initial_facts = warehouse.added(FACTS)
    recover_quarantined(warehouse)
    return anti_join_existing(warehouse.added(FACTS), initial_facts, ["event_id"])


def refresh_daily_summary(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build the daily summary, load the staged batch, and incrementally refresh the affected days."""
    warehouse = Warehouse(
        spark, target or new_output_path(spark, "warehouse"), base=folder
    )
    refresh_summary(warehouse)
    affected_days = load_staged(warehouse, read_table(spark, folder, STAGING)).days
    refresh_summary(warehouse, affected_days)
    return warehouse.added(DAILY_SUMMARY).withColumn(
        "refreshed", event_date_in(affected_days)
    )


def export_wide_events(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export the facts joined to all five dimensions, partitioned by day."""
    target = target or new_output_path(spark, "export")
    wide = denormalize_events(
        {
            table: read_table(spark, folder, table)
            for table in (DIM_TIME, *LOADED_TABLES)
        }
    )
    write_by_day(wide, target)
    return read_parquet(spark, target, wide.schema).select(*wide.columns)


def compact_fact_days(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the facts, append each raw batch, compact partitions with multiple writes, and return per-partition stats."""
    warehouse = _copy_warehouse(spark, folder, FACTS)
    with Scratch(spark) as scratch:
        raw_events = read_table(spark, folder, RAW_EVENTS)
        backlog = plan_backlog(
            Warehouse.copy_of(spark, folder), raw_events, "batch_id", scratch
        )
        new_facts = backlog.inserts[FACTS].rows
        for (batch_id,) in (
            new_facts.select("batch_id")
            .distinct()
            .orderBy("batch_id")
            .toLocalIterator()
        ):
            warehouse.append(FACTS, new_facts.filter(F.col("batch_id") == batch_id))
    files_before = (
        Scratch(spark, "days")
        .save(
            count_partition_files(warehouse).withColumnRenamed("files", "files_before")
        )
        .rows
    )
    is_compacted = event_date_in(compact_partitions(warehouse)).alias("compacted")

    files_after = count_partition_files(warehouse).select(
        EVENT_DATE, F.col("files").alias("files_after")
    )
    count_exprs = F.count("*").alias("fact_rows"), F.count_distinct("event_id").alias(
        "events"
    )
    stats_dfs = (
        files_before,
        files_after,
        warehouse.facts_by_day().groupBy(EVENT_DATE).agg(*count_exprs),
    )
    # Undated facts have a null date. Structs with null fields compare equal, so a struct key makes the join null-safe.
    keyed_dfs = (
        df.withColumn("day", F.struct(EVENT_DATE)).drop(EVENT_DATE) for df in stats_dfs
    )
    partition_stats = reduce(
        lambda left, right: left.join(right, "day"), keyed_dfs
    ).select("day.*", "*")
    return partition_stats.select(
        EVENT_DATE,
        "writes",
        is_compacted,
        "fact_rows",
        "events",
        "files_before",
        "files_after",
    )


def apply_event_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the facts, apply corrections from the raw events, and return each fact with its ``action``."""
    warehouse = _copy_warehouse(spark, folder, FACTS)
    changed = correct_facts(
        warehouse,
        LENIENT.clean(read_table(spark, folder, RAW_EVENTS), ["batch_id"]),
        "batch_id",
    )
    return with_actions(warehouse.read(FACTS), changed)


def expire_old_events(
    spark: SparkSession, folder: str, cutoff_date: date = RETENTION_START_DATE
) -> DataFrame:
    """Expire facts before ``cutoff_date`` and the users and addresses left orphaned. Returns row counts per key."""
    tables = (FACTS, *(dimension.table for dimension in PERSONAL_DIMENSIONS))
    warehouse = _copy_warehouse(spark, folder, *tables)
    expire_before(warehouse, cutoff_date)

    def compare_row_counts(table: Table) -> DataFrame:
        group_columns = F.lit(table.name).alias("table_name"), F.col(
            table.columns[0]
        ).alias("key_value")
        original = read_table(spark, folder, table).select(
            *group_columns, F.lit(False).alias("kept")
        )
        combined = original.union(
            warehouse.read(table).select(*group_columns, F.lit(True))
        )
        num_kept = F.count_if("kept")
        num_removed = F.count_if(~F.col("kept")) - num_kept
        return combined.groupBy("table_name", "key_value").agg(
            num_removed.alias("removed_rows"), num_kept.alias("kept_rows")
        )

    return reduce(DataFrame.union, map(compare_row_counts, tables))
