"""Apply the retention policy to facts and to personal data referenced only by expired facts."""

from __future__ import annotations

from datetime import date

from starloom.operators.joins import anti_join_existing, skew_aware_join
from starloom.schema import EXPIRED_EVENTS, FACTS, LOCATION, USER
from starloom.storage import empty_dataframe
from starloom.warehouse.layout import event_date_in, list_partition_days
from starloom.warehouse.store import Warehouse

PERSONAL_DIMENSIONS = (USER, LOCATION)


def expire_before(warehouse: Warehouse, cutoff_date: date) -> list[date]:
    """Delete fact partitions before ``cutoff_date`` (UTC), then orphaned users and locations. Return the expired days.

    Undated facts and all other partitions are left untouched. Expired event ids are recorded first so that later
    loads cannot reinsert them. The operation is idempotent, and an interrupted run can be completed by rerunning it.
    """
    with warehouse.lock():
        days = sorted(
            day
            for day in list_partition_days(warehouse.path(FACTS))
            if day and day < cutoff_date
        )
        if days:
            ids = (
                warehouse.facts_by_day()
                .filter(event_date_in(days))
                .select("event_id")
                .distinct()
            )
            warehouse.append(
                EXPIRED_EVENTS,
                anti_join_existing(ids, warehouse.added(EXPIRED_EVENTS), ["event_id"]),
            )
            warehouse.replace(
                FACTS, empty_dataframe(warehouse.spark, FACTS.schema), days
            )
        facts = warehouse.read(FACTS)
        for dimension in PERSONAL_DIMENSIONS:
            key, members = dimension.surrogate_key, warehouse.read(dimension.table)
            warehouse.replace(
                dimension.table,
                skew_aware_join(
                    members, facts.select(key).distinct(), [key], "left_semi"
                ),
            )
    return days
