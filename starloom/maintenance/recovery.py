"""Reprocess quarantined events whose timestamps are unambiguous but not in the feed's format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import format_event_time, parse_iso_time
from starloom.operators.cleaning import conform_to_schema
from starloom.plans.batch import LoadReport, load_staged
from starloom.plans.steps import LENIENT, LoadOptions
from starloom.schema import QUARANTINE, STAGING
from starloom.warehouse.store import Warehouse


def normalize_iso_times(df: DataFrame) -> DataFrame:
    """Convert ISO 8601 ``issue_date`` values to the feed's format, dropping all other rows."""
    normalized = df.withColumn(
        "issue_date", format_event_time(parse_iso_time(F.col("issue_date")))
    )
    return normalized.filter(F.isnotnull("issue_date"))


def recover_quarantined(
    warehouse: Warehouse, options: LoadOptions = LENIENT
) -> LoadReport:
    """Load recoverable quarantined events, leaving them in the quarantine table as an audit trail. Idempotent."""
    return load_staged(
        warehouse,
        normalize_iso_times(
            conform_to_schema(warehouse.added(QUARANTINE), STAGING.schema)
        ),
        options,
    )
