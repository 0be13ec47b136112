"""Incrementally refresh the daily summary table, including past days affected by late-arriving events."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import events, sum_finite, users
from starloom.schema import DAILY_SUMMARY, EVENT_DATE
from starloom.warehouse.layout import event_date_in, write_table
from starloom.warehouse.store import Warehouse


def build_daily_summary(facts: DataFrame) -> DataFrame:
    """Deduplicate facts, then aggregate events, users and total value by ``event_date``, event name and unit."""
    grouped = facts.distinct().groupBy(EVENT_DATE, "event_name", "unit_name")
    return grouped.agg(
        events(), users(), sum_finite(F.col("unit_value")).alias("total_value")
    )


def refresh_summary(
    warehouse: Warehouse, days: Collection[date | None] | None = None
) -> None:
    """Recompute the daily summary for ``days`` (e.g. from a load report), or for all days by default.

    Only the matching fact partitions are read, and only their summary rows are overwritten.
    """
    facts = warehouse.facts_by_day()
    filtered_facts = facts if days is None else facts.filter(event_date_in(days))
    write_table(
        build_daily_summary(filtered_facts),
        warehouse.location,
        DAILY_SUMMARY,
        "overwrite",
    )
