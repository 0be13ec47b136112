"""Incremental user sessionization over a stream of facts.

Spark's session windows either need a watermark, which drops late events, or emit every session on every
trigger. Here sessions are stored per UTC day, so a micro-batch reads and rewrites only the partitions it
touches, regardless of session length. Sessions that cross midnight are merged on read.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.times import shift_timestamp, utc_day
from starloom.operators.timeline import number_sessions, aggregate_slot_spans
from starloom.reports.journeys import SESSION_GAP
from starloom.schema import EVENT_DATE
from starloom.storage import StoragePath
from starloom.streaming.runner import start_foreach_batch
from starloom.streaming.sinks import DayTable, DeduplicationStore

_SPAN_COLUMNS = ["session_start", "session_end", "events"]


def _get_daily_sessions_table(spark: SparkSession, target: str) -> DayTable:
    schema = (
        "user_sk bigint, session_start timestamp, session_end timestamp, events bigint"
    )
    return DayTable(StoragePath(spark, target), schema, ["session_start", "user_sk"])


def _merge_spans(spans_df: DataFrame, key: str, gap: timedelta) -> DataFrame:
    by_session = number_sessions(spans_df, key, gap).groupBy(key, "session_no")
    sessions_df = by_session.agg(
        F.min("session_start"), F.max("session_end"), F.sum("events")
    )
    return sessions_df.drop("session_no").toDF(key, *_SPAN_COLUMNS)


def read_current_sessions(
    spark: SparkSession, target: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return ``user_sk, session_start, session_end, events`` for all sessions so far, including open ones."""
    daily_df = _get_daily_sessions_table(spark, target).read()
    near_midnight = utc_day(shift_timestamp(F.col("session_start"), -gap)) != utc_day(
        shift_timestamp(F.col("session_end"), gap)
    )
    return daily_df.filter(~near_midnight).unionByName(
        _merge_spans(daily_df.filter(near_midnight), "user_sk", gap)
    )


def track_sessions(
    facts_df: DataFrame,
    target: str,
    gap: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the sessions under ``target``. Facts are deduplicated; a late fact may merge two sessions."""
    table = _get_daily_sessions_table(facts_df.sparkSession, target)
    dedup_store = DeduplicationStore(table.folder / "_seen", facts_df.schema)
    user_day = F.struct("user_sk", EVENT_DATE)

    def merge_sessions(existing_df: DataFrame, spans_df: DataFrame) -> DataFrame:
        return _merge_spans(
            existing_df.unionByName(spans_df).withColumn("visit", user_day),
            "visit",
            gap,
        ).select("visit.*", *_SPAN_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans_df = aggregate_slot_spans(
            dedup_store.add(batch_df, batch_id).withColumn("visit", user_day),
            "visit",
            gap,
        )
        table.merge(
            spans_df.select("visit.user_sk", *_SPAN_COLUMNS), batch_id, merge_sessions
        )

    valid_df = facts_df.filter(F.isnotnull("user_sk") & F.isnotnull("event_timestamp"))
    return start_foreach_batch(
        valid_df, process_batch, table.folder / "_checkpoint", every
    )
