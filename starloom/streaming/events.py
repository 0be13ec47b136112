"""Streaming queries that deduplicate events and join clicks to their preceding impressions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.measures import is_event
from starloom.functions.times import (
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket,
    utc_day,
)
from starloom.operators.facts import exclude_loaded
from starloom.operators.joins import prefilter_by_keys, with_salt
from starloom.operators.skew import get_key_profile
from starloom.reports.journeys import ATTRIBUTION_WINDOW
from starloom.schema import EVENT_DATE
from starloom.storage import StoragePath
from starloom.streaming.runner import start_foreach_batch, deduplicate_stream
from starloom.streaming.sinks import FIRST_SEEN, BatchLog, DeduplicationStore
from starloom.warehouse.layout import collect_distinct_days

_USER_BANNER_KEYS = ["user_sk", "banner_sk"]


def new_events(spark: SparkSession, target: str) -> BatchLog:
    """Return the output log of ``append_new_events``."""
    schema = "event_id bigint, event string, user_guid string, url string, issue_date string, unit_value double"
    return BatchLog(StoragePath(spark, target), schema)


def append_new_events(
    staged_df: DataFrame,
    facts_df: DataFrame,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate a stream of staged events by ID and append those not already in ``facts_df`` to ``target``."""
    sink = new_events(staged_df.sparkSession, target)
    events_df = staged_df.filter(F.isnotnull("id")).select(
        "id", "event", "user_guid", "url", "issue_date", "unit_value"
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.record(
            batch_id,
            lambda: exclude_loaded(batch_df, facts_df).withColumnRenamed(
                "id", "event_id"
            ),
        )

    return start_foreach_batch(
        deduplicate_stream(events_df, ["id"]),
        append_batch,
        sink.folder / "_checkpoint",
        trigger_interval,
    )


def click_matches(spark: SparkSession, target: str) -> BatchLog:
    """Return the output log of ``match_clicks``."""
    event_fields = (
        f"{side}_id bigint, {side}_timestamp timestamp"
        for side in ("click", "impression")
    )
    return BatchLog(
        StoragePath(spark, target),
        ", ".join(["user_sk bigint, banner_sk bigint", *event_fields]),
    )


def _select_join_side(events_df: DataFrame, event_name: str) -> DataFrame:
    renames = {
        "event_id": f"{event_name}_id",
        "event_timestamp": f"{event_name}_timestamp",
    }
    return (
        events_df.filter(is_event(event_name))
        .select(*_USER_BANNER_KEYS, *renames)
        .withColumnsRenamed(renames)
    )


def join_clicks_to_impressions(
    click_source_df: DataFrame, impression_source_df: DataFrame, window: timedelta
) -> DataFrame:
    """Join each click to the impressions for the same user and banner that occurred up to ``window`` earlier.

    The join key includes a time bucket, and each click is matched against its own bucket and the previous one.
    Keys with skewed clicks are salted by row hash and their impressions replicated, and vice versa.
    """
    join_keys = [*_USER_BANNER_KEYS, "slot"]
    click_bucket = time_bucket(F.col("click_timestamp"), window)
    clicks_df = _select_join_side(click_source_df, "click").withColumn(
        "slot", F.explode(F.array(click_bucket, click_bucket - 1))
    )
    impressions_df = _select_join_side(impression_source_df, "impression").withColumn(
        "slot", time_bucket(F.col("impression_timestamp"), window)
    )
    click_profile = get_key_profile(clicks_df, join_keys)
    impression_profile = get_key_profile(impressions_df, join_keys)
    clicks_df, impressions_df = with_salt(
        clicks_df,
        impressions_df,
        click_profile,
        "click_salt",
        F.xxhash64(*clicks_df.columns),
    )
    impressions_df, clicks_df = with_salt(
        impressions_df,
        clicks_df,
        impression_profile,
        "shown_salt",
        F.xxhash64(*impressions_df.columns),
    )
    in_window = micros_between(
        F.col("impression_timestamp"), F.col("click_timestamp")
    ).between(0, to_micros(window))
    salt_columns = ["click_salt", "shown_salt"]
    return (
        clicks_df.join(impressions_df, [*join_keys, *salt_columns])
        .filter(in_window)
        .drop("slot", *salt_columns)
    )


def match_clicks(
    facts_df: DataFrame,
    target: str,
    window: timedelta = ATTRIBUTION_WINDOW,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each pair from ``join_clicks_to_impressions`` once, when both events have arrived, however late.

    Each micro-batch reads only the date partitions within ``window`` of its new events.
    """
    sink = click_matches(facts_df.sparkSession, target)
    columns = [*_USER_BANNER_KEYS, "event_name", "event_id", "event_timestamp"]
    events_df = facts_df.filter(is_event("click", "impression")).select(*columns)
    dedup_store = DeduplicationStore(sink.folder / "_seen", events_df.schema)
    date_range = F.sequence(
        *(
            utc_day(shift_timestamp(F.col("event_timestamp"), offset))
            for offset in (-window, window)
        )
    )

    def find_new_matches(batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_df = dedup_store.add(batch_df, batch_id)
        days = collect_distinct_days(
            new_df.select(F.explode(date_range).alias(EVENT_DATE))
        )
        candidates_df = prefilter_by_keys(
            dedup_store.read(days), new_df, _USER_BANNER_KEYS
        )
        previous_df = candidates_df.filter(F.col(FIRST_SEEN) < batch_id)
        return join_clicks_to_impressions(new_df, candidates_df, window).union(
            join_clicks_to_impressions(previous_df, new_df, window)
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.record(batch_id, lambda: find_new_matches(batch_df, batch_id))

    return start_foreach_batch(
        events_df.dropna(), append_batch, sink.folder / "_checkpoint", trigger_interval
    )
