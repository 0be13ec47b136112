"""Completeness checks that compare incoming events with the warehouse to find new, changed and missing events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.numbers import to_double, to_long
from starloom.functions.times import is_malformed_time, parse_event_time
from starloom.operators.facts import get_existing_ids
from starloom.operators.joins import skew_aware_join

UNLOADABLE_VERDICTS = ("no_id", "bad_timestamp")

_COMPARED_COLUMNS = ("event_name", "element_id", "event_timestamp", "unit_value")
_BLOCK_BITS = 16


def classify_staged_rows(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Add each staged row's expected load outcome (``verdict``) and the number of rows with its id (``copies``).

    The verdict is the first of ``no_id``, ``already_loaded``, ``bad_timestamp`` and ``new`` that applies.
    """
    id_counts = (
        staged.filter(F.isnotnull("id")).groupBy("id").agg(F.count("*").alias("copies"))
    )
    loaded_ids = (
        get_existing_ids(facts, staged)
        .distinct()
        .join(id_counts, "id", "left_semi")
        .withColumn("loaded", F.lit(True))
    )
    verdict = (
        F.when(F.isnull("id"), "no_id")
        .when(F.col("loaded"), "already_loaded")
        .when(is_malformed_time(F.col("issue_date")), "bad_timestamp")
        .otherwise("new")
    )
    enriched = skew_aware_join(
        staged, id_counts.join(loaded_ids, "id", "left"), ["id"], "left"
    )
    return enriched.select(
        *staged.columns,
        verdict.alias("verdict"),
        F.coalesce("copies", F.lit(0)).alias("copies"),
    )


def reconcile(records: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the delivery count, stored row count and ``state`` for each event id in the raw records.

    The state is ``not_loaded``, ``same`` if every delivery matches a stored row on name, element,
    timestamp and amount, or otherwise ``changed`` (a correction that an insert-only load ignores).
    """
    incoming = records.select(
        to_long(F.col("id")).alias("event_id"),
        F.col("event").alias("event_name"),
        "element_id",
        parse_event_time(F.col("issue_date")).alias("event_timestamp"),
        to_double(F.col("amount")).alias("unit_value"),
        "batch_id",
        F.lit(False).alias("stored"),
    ).filter(F.isnotnull("event_id"))
    existing = skew_aware_join(
        facts, incoming.select("event_id").distinct(), ["event_id"], "left_semi"
    )
    combined = incoming.unionByName(
        existing.select("event_id", *_COMPARED_COLUMNS, F.lit(True).alias("stored")),
        True,
    )
    versions = combined.groupBy("event_id", *_COMPARED_COLUMNS).agg(
        F.count_if(~F.col("stored")).alias("deliveries"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.count_if("stored").alias("stored_rows"),
    )
    state = (
        F.when(F.max("stored_rows") == 0, "not_loaded")
        .when(F.min("stored_rows") > 0, "same")
        .otherwise("changed")
    )
    return versions.groupBy("event_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
        F.sum("stored_rows").alias("stored_rows"),
        state.alias("state"),
    )


def find_id_gaps(ids: DataFrame) -> DataFrame:
    """Return ``gap_start, gap_end`` for each range of integers missing between two values of the ``id`` column.

    To avoid a global sort, gaps are found within blocks of 65,536 integers, then between the blocks
    in each group of 65,536 blocks, and so on for four levels. No window partition exceeds 65,536 rows.
    """
    id_ranges = (
        ids.select("id")
        .dropna()
        .distinct()
        .select(F.col("id").alias("low"), F.col("id").alias("high"))
    )
    gaps = []
    for shift in range(_BLOCK_BITS, 65, _BLOCK_BITS):
        # Shift in two steps, because a single shift by 64 bits is a no-op.
        bucketed = id_ranges.withColumn(
            "block", F.shiftrightunsigned(F.shiftrightunsigned("low", shift - 1), 1)
        )
        expected_id = F.lag("high").over(Window.partitionBy("block").orderBy("low")) + 1
        ordered = bucketed.repartition("block").withColumn("gap_start", expected_id)
        after_gap = ordered.filter(F.col("gap_start") < F.col("low"))
        gaps.append(after_gap.select("gap_start", (F.col("low") - 1).alias("gap_end")))
        id_ranges = ordered.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return reduce(DataFrame.unionByName, gaps)
