"""Storage jobs that read a directory of tables. Each writes a new warehouse in the shared directory."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schema import EVENT_DATE, FACTS
from starloom.sources.tables import read_table
from starloom.storage import new_output_path
from starloom.warehouse import catalog
from starloom.warehouse.store import Warehouse

RANGE_START = datetime(2025, 7, 7, 12, tzinfo=timezone.utc)
RANGE_END = datetime(2025, 7, 14, 6, tzinfo=timezone.utc)


def _store_facts(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse(spark, new_output_path(spark, "warehouse"))
    warehouse.append(FACTS, read_table(spark, folder, FACTS))
    return warehouse


def create_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Create a warehouse and its namespace, import the existing data, and return the column metadata."""
    namespace = f"starloom_{uuid.uuid4().hex}"
    warehouse = Warehouse.create(spark, new_output_path(spark, "warehouse"))
    catalog.import_tables(warehouse, folder)
    catalog.declare(warehouse, namespace)
    return catalog.describe_tables(spark, namespace)


def write_fact_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Write facts partitioned by date and clustered by user, content and banner, then return partition statistics."""
    by_date = _store_facts(spark, folder).facts_by_day().groupBy(EVENT_DATE)
    return by_date.agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("event_id").alias("events"),
        F.min("event_timestamp").alias("first_timestamp"),
        F.max("event_timestamp").alias("last_timestamp"),
        F.min("user_sk").alias("min_user_sk"),
        F.max("user_sk").alias("max_user_sk"),
    )


def scan_fact_range(
    spark: SparkSession,
    folder: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Write facts partitioned by date, then read selected columns for a time range using partition pruning."""
    facts_df = _store_facts(spark, folder).facts_between(start, end)
    return facts_df.select(
        "event_id",
        "event_timestamp",
        "user_sk",
        "banner_sk",
        "event_name",
        "unit_value",
    )
