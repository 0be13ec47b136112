"""Persistent log of failed feed runs, including their causes and source responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import to_long
from starloom.functions.times import is_malformed_time
from starloom.operators.joins import anti_join_existing
from starloom.schema import FAILED_RUNS
from starloom.sources.documents import BAD_PAYLOAD
from starloom.sources.feed import FETCH_ERROR
from starloom.warehouse.store import Warehouse

TRANSFORM_ERROR = "transform_error"
_STAGES = {FETCH_ERROR: "fetch", BAD_PAYLOAD: "parse", TRANSFORM_ERROR: "load facts"}
_RUN_KEYS = ["response_id", "fetched_at"]


def _has_malformed_event_time(record: Column) -> Column:
    return to_long(record["id"]).isNotNull() & is_malformed_time(record["issue_date"])


def log_failures(warehouse: Warehouse, runs: DataFrame) -> int:
    """Append runs with a failure ``status`` that are not already logged, and return the number of rows written."""
    is_rejected = F.col("status") == TRANSFORM_ERROR
    bad_record = F.get(F.filter("records", _has_malformed_event_time), 0)
    error_message = F.format_string(
        "event %s has the malformed time '%s'",
        bad_record["id"],
        bad_record["issue_date"],
    )
    event_ids = F.array_distinct(
        F.array_compact(F.transform("records", lambda record: to_long(record["id"])))
    )
    failed = runs.filter(F.col("status").isin(*_STAGES)).withColumns(
        {
            "stage": F.create_map(
                *(F.lit(text) for pair in _STAGES.items() for text in pair)
            )[F.col("status")],
            "cause": F.when(is_rejected, "bad_timestamp").otherwise(F.col("cause")),
            "error": F.when(is_rejected, error_message).otherwise(F.col("error")),
            "bad_value": bad_record["issue_date"],
            "event_ids": event_ids,
        }
    )
    new_failures = failed.join(warehouse.added(FAILED_RUNS), _RUN_KEYS, "left_anti")
    return (
        0
        if new_failures.isEmpty()
        else warehouse.append(FAILED_RUNS, new_failures).rows
    )


def failed_runs(warehouse: Warehouse) -> DataFrame:
    """Return the failure log. For each rejected batch, ``lost_events`` counts its event ids that are still not loaded."""
    logged = warehouse.added(FAILED_RUNS)
    received_ids = logged.select(*_RUN_KEYS, F.explode("event_ids").alias("event_id"))
    lost_counts = (
        anti_join_existing(received_ids, warehouse.loaded_ids(), ["event_id"])
        .groupBy(*_RUN_KEYS)
        .count()
    )
    lost_events = F.when(
        F.col("status") == TRANSFORM_ERROR, F.coalesce("count", F.lit(0))
    )
    return logged.join(lost_counts, _RUN_KEYS, "left").select(
        *FAILED_RUNS.columns, lost_events.alias("lost_events")
    )
