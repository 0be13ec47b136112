"""Skew-aware operators over each key's events in time order.

A single key may account for a large share of events, so no window spans all of a key's events. Time is
bucketed into slots, and each window covers either one slot's events or one summary row per slot. Slots
that are still skewed, for example by a bot or a stuck clock, are split into equally sized chunks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.times import to_micros, micros_between, time_bucket
from starloom.operators.joins import find_hot_keys, is_hot_key
from starloom.storage import Scratch, empty_dataframe

SLOT = "_slot"
_CHUNK = "_piece"
_HOUR = timedelta(hours=1)


def with_time_slot(events: DataFrame, duration: timedelta) -> DataFrame:
    """Add a time slot column to timestamped events.

    The column is non-nullable. Otherwise, joining on it would add a null filter to only one side,
    preventing the two sides from reusing the same shuffle.
    """
    return events.withColumn(
        SLOT, F.coalesce(time_bucket(F.col("event_timestamp"), duration), F.lit(0))
    )


def _split_hot_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], like: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return unskewed groups as chunk 0, and hot groups range-partitioned into chunks by ``order_by``.

    The chunks are materialized because range boundaries are sampled and must be the same for every consumer.
    """
    unsplit = df.withColumn(_CHUNK, F.lit(0))
    if not (hot_hashes := find_hot_keys(like, group_cols)):
        return unsplit, empty_dataframe(df.sparkSession, unsplit.schema)
    partitioned = df.filter(is_hot_key(group_cols, hot_hashes)).repartitionByRange(
        *group_cols, *order_by
    )
    hot_chunks = (
        Scratch(df.sparkSession, "pieces")
        .save(partitioned.withColumn(_CHUNK, F.spark_partition_id()))
        .rows
    )
    return unsplit.filter(~is_hot_key(group_cols, hot_hashes)), hot_chunks


def with_previous_marker(
    events: DataFrame,
    keys: Sequence[str],
    marker: Column,
    lookback: timedelta,
    ties: Sequence[str],
) -> DataFrame:
    """Deduplicate events and add ``previous``, the key's latest preceding ``marker`` within ``lookback``.

    This is an as-of self-join. ``marker`` must be a struct that starts with ``event_timestamp`` and sorts
    in row order. Rows with a null marker can receive a match but never provide one. ``ties`` orders rows with
    equal timestamps. Each slot and chunk is seeded with the preceding marker in a row with a null timestamp.
    """
    group_cols = [*keys, SLOT]
    order_by = ["event_timestamp", *ties]
    max_marker = F.max("_marker")
    slotted = with_time_slot(events.distinct(), lookback).withColumn("_marker", marker)
    next_slots = slotted.filter(F.isnotnull("_marker")).groupBy(
        *keys, (F.col(SLOT) + 1).alias(SLOT)
    )
    seeded = slotted.unionByName(
        next_slots.agg(max_marker.alias("_marker")), allowMissingColumns=True
    )
    unskewed, hot_chunks = _split_hot_groups(
        seeded, group_cols, order_by, like=with_time_slot(events, lookback)
    )
    preceding_chunks = (
        Window.partitionBy(*group_cols)
        .orderBy(_CHUNK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_seeds = hot_chunks.groupBy(*group_cols, _CHUNK).agg(
        F.max(max_marker).over(preceding_chunks).alias("_marker")
    )
    timeline = unskewed.unionByName(hot_chunks).unionByName(
        chunk_seeds, allowMissingColumns=True
    )
    chunk_window = Window.partitionBy(*group_cols, _CHUNK).orderBy(*order_by)
    previous_marker = F.last("_marker", ignorenulls=True).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    in_lookback = micros_between(
        F.col("previous.event_timestamp"), F.col("event_timestamp")
    ) <= to_micros(lookback)
    return (
        timeline.withColumn("previous", previous_marker)
        .filter(F.isnotnull("event_timestamp"))
        .withColumn("previous", F.when(in_lookback, F.col("previous")))
    )


def aggregate_slot_spans(events: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Aggregate ``session_start, session_end, events`` per key and slot.

    Slots have duration ``gap``, so all of a key's events in one slot belong to the same session.
    """
    return (
        with_time_slot(events, gap)
        .groupBy(key, SLOT)
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            F.count("*").alias("events"),
        )
    )


def number_sessions(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add a 1-based ``session_no`` to possibly overlapping spans. Inactivity over ``gap`` starts a new session."""
    key_window = Window.partitionBy(key).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = micros_between(
        max_previous_end, F.col("session_start")
    ) <= to_micros(gap)
    flagged = spans.withColumn("_opens", F.when(is_same_session, 0).otherwise(1))
    return flagged.withColumn("session_no", F.sum("_opens").over(key_window)).drop(
        "_opens"
    )


def compute_rolling_counts(
    events: DataFrame, key: str, lookback: timedelta
) -> DataFrame:
    """Count ``events`` per key in the trailing ``lookback`` window at each ``event_timestamp``, bounds included.

    Each event contributes +1 when it occurs and -1 when it expires, so the count is a running sum.
    Each slot and chunk is seeded with the preceding total in a row with a null timestamp.
    """
    event_time = F.col("event_timestamp")
    delta_sum = F.sum("_change")
    expiry = F.timestamp_micros(F.unix_micros(event_time) + to_micros(lookback) + 1)
    delta_expr = F.stack(F.lit(2), event_time, F.lit(1), expiry, F.lit(-1)).alias(
        "event_timestamp", "_change"
    )
    has_event = (F.max("_change") > 0).alias("_occupied")
    deltas = events.select(key, delta_expr)
    net_deltas = deltas.groupBy(key, event_time).agg(
        delta_sum.alias("_change"), has_event
    )
    slotted = with_time_slot(net_deltas, _HOUR)
    unskewed, hot_chunks = _split_hot_groups(
        slotted, [key, SLOT], ["event_timestamp"], like=with_time_slot(deltas, _HOUR)
    )
    chunks = unskewed.unionByName(hot_chunks)
    preceding_chunks = (
        Window.partitionBy(key)
        .orderBy(SLOT, _CHUNK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_seeds = chunks.groupBy(key, SLOT, _CHUNK).agg(
        F.sum(delta_sum).over(preceding_chunks).alias("_change")
    )
    running_count = delta_sum.over(
        Window.partitionBy(key, SLOT, _CHUNK).orderBy(event_time)
    )
    counts = chunks.unionByName(chunk_seeds, allowMissingColumns=True).withColumn(
        "events", running_count
    )
    return counts.filter(F.col("_occupied")).select(key, "event_timestamp", "events")


def build_validity_periods(
    states: DataFrame, key: str, state_col: str, *, like: DataFrame | None = None
) -> DataFrame:
    """Collapse consecutive equal states into SCD Type 2 periods: ``version, valid_from, valid_to``.

    Expects one state per key and timestamp. Changes are detected within each slot. A window over slot
    summaries then determines whether each slot's first row is a change, how many changes precede it and
    when the next occurs. ``like`` is a cheaper DataFrame to profile for skewed slots.
    """
    profile_df = with_time_slot(states if like is None else like, _HOUR)
    unskewed, hot_chunks = _split_hot_groups(
        with_time_slot(states, _HOUR), [key, SLOT], ["event_timestamp"], profile_df
    )
    window = Window.partitionBy(key, SLOT).orderBy("event_timestamp")
    changes = (
        unskewed.unionByName(hot_chunks)
        .withColumn(SLOT, F.struct(SLOT, _CHUNK))
        .withColumn(
            "_same",
            (F.row_number().over(window) > 1)
            & F.lag(state_col).over(window).eqNullSafe(F.col(state_col)),
        )
        .filter(~F.col("_same"))
        .withColumns(
            {
                "_place": F.row_number().over(window) - 1,
                "_until": F.lead("event_timestamp").over(window),
            }
        )
    )
    summaries = changes.groupBy(key, SLOT).agg(
        F.min_by(state_col, "_place").alias("_first_state"),
        F.max_by(state_col, "_place").alias("_last_state"),
        F.min("event_timestamp").alias("_first_seen"),
        F.min("_until").alias("_first_change"),
        F.max("_place").alias("_changes"),
    )
    asc_window, desc_window = (
        Window.partitionBy(key).orderBy(order) for order in (F.asc(SLOT), F.desc(SLOT))
    )
    previous_state = F.lag("_last_state").over(asc_window)
    is_unchanged = (F.row_number().over(asc_window) > 1) & previous_state.eqNullSafe(
        F.col("_first_state")
    )
    first_start = F.when(F.col("_opens"), F.col("_first_seen")).otherwise(
        F.col("_first_change")
    )
    slot_context = summaries.withColumn("_opens", ~is_unchanged).select(
        key,
        SLOT,
        "_opens",
        (
            F.sum(F.col("_changes") + F.col("_opens").cast("int")).over(asc_window)
            - F.col("_changes")
        ).alias("_version"),
        F.min(first_start)
        .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_next_start"),
    )
    return (
        changes.join(slot_context, [key, SLOT])
        .filter(F.col("_opens") | (F.col("_place") > 0))
        .select(
            key,
            (F.col("_version") + F.col("_place")).alias("version"),
            state_col,
            F.col("event_timestamp").alias("valid_from"),
            F.coalesce("_until", "_next_start").alias("valid_to"),
        )
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add a global running total of an integer column, including the current row. ``order_by`` must have no ties.

    Rows are range-partitioned and only the partition totals are collected to the driver. The partitions
    are materialized because their boundaries are sampled.
    """
    chunks = scratch.save(
        df.repartitionByRange(*order_by).withColumn(_CHUNK, F.spark_partition_id())
    ).rows
    totals = dict(chunks.groupBy(_CHUNK).sum(value_col).collect())
    offsets = np.cumsum(
        [0, *(totals.get(chunk_id, 0) for chunk_id in range(max(totals, default=0)))]
    )
    chunk_running_total = F.sum(value_col).over(
        Window.partitionBy(_CHUNK).orderBy(*order_by)
    )
    return chunks.withColumn(
        output_col, F.get(F.lit(offsets), _CHUNK) + chunk_running_total
    ).drop(_CHUNK)
