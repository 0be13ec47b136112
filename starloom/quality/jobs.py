"""Profiling and audit jobs that read from a folder of tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.quality import audits, completeness, id_summary, profiles
from starloom.schema import (
    BANNER,
    CONTENT,
    DIM_LOCATION,
    DIM_TIME,
    DIMENSIONS,
    FACTS,
    FEED_RESPONSES,
    LOCATION,
    QUARANTINE,
    RAW_EVENTS,
    STAGING,
)
from starloom.sources.tables import read_table
from starloom.storage import new_output_path
from starloom.warehouse.store import Warehouse


def profile_raw_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute data quality metrics for every feed field in every raw batch."""
    return profiles.profile_fields(read_table(spark, folder, RAW_EVENTS))


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the JSON keys and value types the feed sent each day, compared with the declared schema."""
    return profiles.detect_schema_drift(read_table(spark, folder, FEED_RESPONSES))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Report event arrival lag and the past event dates that each batch affects."""
    return profiles.measure_arrival_lag(read_table(spark, folder, RAW_EVENTS))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys among the feed's users, IP addresses, pages and banners, using approximate counts."""
    return profiles.find_heavy_hitters(read_table(spark, folder, RAW_EVENTS))


def screen_staged_events(spark: SparkSession, folder: str) -> DataFrame:
    """Classify staged events as new or already loaded, and quarantine the rows that cannot be loaded."""
    classified = completeness.classify_staged_rows(
        read_table(spark, folder, STAGING), read_table(spark, folder, FACTS)
    )
    warehouse = Warehouse.copy_of(spark, folder)
    rejected = classified.filter(
        F.col("verdict").isin(*completeness.UNLOADABLE_VERDICTS)
    )
    warehouse.append(QUARANTINE, warehouse.not_quarantined(rejected))
    return classified.select("id", "event", "issue_date", "verdict", "copies")


def reconcile_feed_with_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw events with the fact table to find events that are not loaded or have changed."""
    return completeness.reconcile(
        read_table(spark, folder, RAW_EVENTS), read_table(spark, folder, FACTS)
    )


def find_lost_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """List the event id ranges missing from both facts and staging, which can indicate missed loads."""
    loaded_ids = read_table(spark, folder, FACTS).select(F.col("event_id").alias("id"))
    return completeness.find_id_gaps(
        loaded_ids.unionByName(read_table(spark, folder, STAGING).select("id"))
    )


def approx_loaded_id_check(spark: SparkSession, folder: str) -> DataFrame:
    """Use a Bloom filter of loaded ids to identify staged events that are definitely new."""
    path = new_output_path(spark, "id-summary")
    id_summary.write_id_bloom_filter(read_table(spark, folder, FACTS), path)
    return id_summary.probe_id_bloom_filter(
        read_table(spark, folder, STAGING).select(F.col("id").alias("event_id")), path
    )


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check the fact table's five foreign keys against their dimensions."""
    tables = (DIM_TIME, *(dimension.table for dimension in DIMENSIONS))
    dimensions_by_key = {
        table.columns[0]: read_table(spark, folder, table) for table in tables
    }
    return audits.check_foreign_keys(
        read_table(spark, folder, FACTS), dimensions_by_key
    )


def audit_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate surrogate keys in the dimensions, and report the cause of each."""
    facts = read_table(spark, folder, FACTS)
    results = (
        audits.find_duplicate_surrogate_keys(
            read_table(spark, folder, dimension.table), facts, dimension
        )
        for dimension in (LOCATION, BANNER, CONTENT)
    )
    return reduce(DataFrame.unionByName, results)


def audit_duplicate_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate events in the fact table, and report whether their rows differ."""
    return audits.find_duplicate_facts(read_table(spark, folder, FACTS))


def audit_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find existing IP addresses and pages whose staged attributes differ from the stored ones."""
    staged = read_table(spark, folder, STAGING)
    results = (
        audits.detect_attribute_drift(
            staged, read_table(spark, folder, dimension.table), dimension
        )
        for dimension in (LOCATION, CONTENT)
    )
    return reduce(DataFrame.unionByName, results)


def location_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored place names that the alias mappings did not normalize, and suggest the most common spelling."""
    return audits.find_spelling_variants(read_table(spark, folder, DIM_LOCATION))
