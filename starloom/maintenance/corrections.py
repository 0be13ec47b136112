"""Apply corrections from the feed to stored facts, which regular loads never update."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import is_malformed_time, parse_event_time, utc_day
from starloom.operators.calendar import with_time_key
from starloom.operators.joins import skew_aware_join
from starloom.operators.picking import deduplicate_by_key, replicate_rows
from starloom.schema import DIM_TIME, EVENT_DATE, FACTS
from starloom.storage import Scratch
from starloom.warehouse.layout import collect_distinct_days, event_date_in
from starloom.warehouse.store import Warehouse

_REPORTED_COLUMNS = (
    "event_timestamp",
    "event_name",
    "element_id",
    "unit_value",
    "unit_name",
)
_CORRECTED_COLUMNS = (*_REPORTED_COLUMNS, "time_sk")


def get_latest_corrections(
    staged: DataFrame, calendar: DataFrame, batch_column: str | None = None
) -> DataFrame:
    """Return ``event_id, correction`` from each event's latest batch, ordered by the integer ``batch_column``.

    Rows with a malformed timestamp are ignored. Ties within a batch go to the row that sorts first, with nulls last.
    """
    valid = staged.filter(F.isnotnull("id") & ~is_malformed_time(F.col("issue_date")))
    renamed = valid.withColumnsRenamed({"id": "event_id", "event": "event_name"})
    parsed = renamed.withColumn(
        "event_timestamp", parse_event_time(F.col("issue_date"))
    )
    batch_age = F.bitwise_not(batch_column) if batch_column else F.lit(0)
    latest = deduplicate_by_key(
        parsed.select("event_id", batch_age.alias("age"), *_REPORTED_COLUMNS),
        ["event_id"],
    )
    return with_time_key(latest, calendar).select(
        "event_id", F.struct(*_CORRECTED_COLUMNS).alias("correction")
    )


def _apply_corrections(facts: DataFrame, corrections: DataFrame, how: str) -> DataFrame:
    """Apply corrections to the facts and add an ``action`` column. ``event_date`` keeps the original partition date."""
    old_values = F.struct(*_CORRECTED_COLUMNS)
    new_values = F.coalesce("correction", F.struct(*_CORRECTED_COLUMNS))
    is_same_day = utc_day(new_values["event_timestamp"]).eqNullSafe(F.col(EVENT_DATE))
    action = (
        F.when(~is_same_day, "moved")
        .when(new_values != old_values, "updated")
        .otherwise("unchanged")
    )
    joined = skew_aware_join(facts, corrections, ["event_id"], how)
    return joined.withColumns(
        {name: new_values[name] for name in _CORRECTED_COLUMNS} | {"action": action}
    )


def correct_facts(
    warehouse: Warehouse, staged: DataFrame, batch_column: str | None = None
) -> DataFrame:
    """Update all stored rows of each staged event with its latest time, name, element and measure.

    Keys other than ``time_sk`` are preserved. Only partitions that gain, lose or change a row are rewritten, atomically.
    Returns the changed facts, with ``action`` set to ``moved`` (to another day) or ``updated``. Idempotent.
    """
    spark = warehouse.spark
    with warehouse.lock(), Scratch(spark) as scratch:
        facts = warehouse.facts_by_day()
        corrections = scratch.save(
            get_latest_corrections(staged, warehouse.read(DIM_TIME), batch_column)
        )
        changed, num_changed = Scratch(spark, "corrections").save(
            _apply_corrections(facts, corrections.rows, "inner").filter(
                F.col("action") != "unchanged"
            )
        )
        if num_changed:
            old_and_new_days = F.explode(
                F.array(EVENT_DATE, utc_day(F.col("event_timestamp")))
            )
            affected_days = collect_distinct_days(
                changed.select(old_and_new_days.alias(EVENT_DATE))
            )
            effective_corrections = changed.select("event_id", "correction").distinct()
            rewritten = scratch.save(
                _apply_corrections(
                    facts.filter(event_date_in(affected_days)),
                    effective_corrections,
                    "left",
                ).select(*FACTS.columns)
            )
            warehouse.replace(FACTS, rewritten.rows, affected_days)
        return changed.select(*FACTS.columns, "action")


def with_actions(facts: DataFrame, changed: DataFrame) -> DataFrame:
    """Add the ``action`` from ``correct_facts`` to corrected facts. Rows that are now identical may have differed before."""
    changed_ids = changed.select("event_id").distinct()
    affected, unaffected = (
        skew_aware_join(facts, changed_ids, ["event_id"], how)
        for how in ("left_semi", "left_anti")
    )
    count_exprs = (
        F.count_if(F.col("action") == name).alias(name)
        for name in ("stored", "moved", "updated")
    )
    action_counts = (
        affected.withColumn("action", F.lit("stored"))
        .unionByName(changed)
        .groupBy(*FACTS.columns)
        .agg(*count_exprs)
    )
    copy_index = F.col("copy")
    num_moved = F.col("moved")
    action = (
        F.when(copy_index < num_moved, "moved")
        .when(copy_index < num_moved + F.col("updated"), "updated")
        .otherwise("unchanged")
    )
    labelled = replicate_rows(action_counts, "stored").select(
        *FACTS.columns, action.alias("action")
    )
    return labelled.unionByName(unaffected.withColumn("action", F.lit("unchanged")))
