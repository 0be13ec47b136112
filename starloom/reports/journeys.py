"""User journey reports: sessions, funnels, click attribution, click bursts and page transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import (
    ENGAGEMENT_EVENTS,
    clicks,
    dwell_seconds,
    events,
    is_event,
    sum_counts,
    users,
)
from starloom.functions.times import micros_between
from starloom.operators.graph import page_rank
from starloom.operators.joins import skew_aware_join
from starloom.operators.timeline import (
    SLOT,
    number_sessions,
    aggregate_slot_spans,
    compute_rolling_counts,
    with_previous_marker,
    with_time_slot,
)
from starloom.storage import Scratch

# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)
# Maximum lookback when attributing a click to an impression.
ATTRIBUTION_WINDOW = timedelta(minutes=30)

_USER_BANNER_KEYS = ["user_sk", "banner_sk"]


def sessions(facts: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per user session, with its start, end, events, clicks, distinct pages and dwell time."""
    valid_events = facts.filter(F.isnotnull("user_sk") & F.isnotnull("event_timestamp"))
    session_numbers = number_sessions(
        aggregate_slot_spans(valid_events, "user_sk", gap), "user_sk", gap
    ).select("user_sk", SLOT, "session_no")
    sessionized = skew_aware_join(
        with_time_slot(valid_events, gap), session_numbers, ["user_sk", SLOT]
    ).distinct()
    return sessionized.groupBy("user_sk", "session_no").agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        events(),
        clicks(),
        F.count_distinct("content_sk").alias("pages"),
        dwell_seconds(),
    )


def compute_funnel(facts: DataFrame) -> DataFrame:
    """Count users per banner at each funnel stage: impression, engagement (hover, scroll or dwell), then click."""
    event_time = F.col("event_timestamp")
    valid_events = facts.dropna(subset=[*_USER_BANNER_KEYS, "event_timestamp"])
    first_impressions = (
        valid_events.filter(is_event("impression"))
        .groupBy(*_USER_BANNER_KEYS)
        .agg(F.min(event_time).alias("saw_at"))
    )
    viewers = (
        skew_aware_join(valid_events, first_impressions, _USER_BANNER_KEYS)
        .filter(event_time >= F.col("saw_at"))
        .groupBy(*_USER_BANNER_KEYS)
        .agg(
            F.min(F.when(is_event(*ENGAGEMENT_EVENTS), event_time)).alias("engaged_at"),
            F.max(F.when(is_event("click"), event_time)).alias("last_click_at"),
        )
    )
    counts = viewers.groupBy("banner_sk").agg(
        F.count("*").alias("saw_users"),
        F.count("engaged_at").alias("engaged_users"),
        F.count_if(F.col("last_click_at") >= F.col("engaged_at")).alias(
            "clicked_users"
        ),
    )
    return counts.withColumn(
        "completion_rate", F.col("clicked_users") / F.col("saw_users")
    )


def attribute_clicks(
    facts: DataFrame, lookback: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return each click with the user's latest impression of that banner within ``lookback``, or nulls if none."""
    is_click = F.col("is_click")
    banner_events = facts.filter(is_event("impression", "click"))
    candidates = banner_events.select(
        "event_id",
        "event_timestamp",
        *_USER_BANNER_KEYS,
        is_event("click").alias("is_click"),
    )
    can_match = (
        F.isnotnull("user_sk")
        & F.isnotnull("banner_sk")
        & F.isnotnull("event_timestamp")
    )
    impression_marker = F.when(~is_click, F.struct("event_timestamp", "event_id"))
    seconds_to_click = (
        micros_between(F.col("previous.event_timestamp"), F.col("event_timestamp"))
        / 1e6
    )
    matched = with_previous_marker(
        candidates.filter(can_match),
        _USER_BANNER_KEYS,
        impression_marker,
        lookback,
        ties=["is_click", "event_id"],
    )
    return (
        matched.unionByName(
            candidates.filter(~can_match).distinct(), allowMissingColumns=True
        )
        .filter(is_click)
        .select(
            F.col("event_id").alias("click_id"),
            F.col("event_timestamp").alias("click_timestamp"),
            *_USER_BANNER_KEYS,
            F.col("previous.event_id").alias("impression_id"),
            F.col("previous.event_timestamp").alias("impression_timestamp"),
            seconds_to_click.alias("seconds_to_click"),
        )
    )


def detect_click_bursts(
    facts: DataFrame,
    locations: DataFrame,
    window_duration: timedelta = timedelta(seconds=60),
    min_clicks: int = 10,
) -> DataFrame:
    """Find IP addresses with at least ``min_clicks`` in a rolling window, with their peak and when it first occurred."""
    click_events = facts.filter(
        is_event("click") & F.isnotnull("location_sk") & F.isnotnull("event_timestamp")
    ).distinct()
    peaks = (
        compute_rolling_counts(click_events, "location_sk", window_duration)
        .filter(F.col("events") >= min_clicks)
        .groupBy("location_sk")
        .agg(
            F.max("events").alias("peak_clicks"),
            F.min(F.struct(-F.col("events"), "event_timestamp"))[
                "event_timestamp"
            ].alias("peak_at"),
        )
    )
    activity = click_events.groupBy("location_sk").agg(
        F.count("*").alias("clicks"), users()
    )
    addresses = locations.groupBy("location_sk").agg(
        F.min("ip_address").alias("ip_address")
    )
    flagged = peaks.join(activity, "location_sk").join(addresses, "location_sk", "left")
    return flagged.select(
        "location_sk", "ip_address", "clicks", "users", "peak_clicks", "peak_at"
    )


def count_page_transitions(facts: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count page transitions between a user's consecutive events within ``gap``, as ``source, target, moves``.

    Events that are not transitions get a null source, so every visited page appears as a target.
    """
    order_cols = ["event_timestamp", "event_id", "content_sk"]
    page_events = facts.select("user_sk", *order_cols).dropna()
    source_page = F.nullif(F.col("previous.content_sk"), F.col("content_sk"))
    return (
        with_previous_marker(
            page_events, ["user_sk"], F.struct(*order_cols), gap, ties=order_cols[1:]
        )
        .groupBy(source_page.alias("source"), F.col("content_sk").alias("target"))
        .agg(F.count("*").alias("moves"))
    )


def compute_page_centrality(
    facts: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each visited page's incoming and outgoing transition counts and transition-weighted PageRank ``score``."""
    spark = facts.sparkSession
    with Scratch(spark) as scratch:
        counts = scratch.save(count_page_transitions(facts, gap)).rows
        transitions = counts.filter(F.isnotnull("source"))
        incoming_count = F.when(F.isnotnull("source"), F.col("moves"))
        incoming = counts.select(
            F.col("target").alias("node"), incoming_count.alias("moves_in")
        )
        outgoing = transitions.select(
            F.col("source").alias("node"), F.col("moves").alias("moves_out")
        )
        combined = incoming.unionByName(outgoing, allowMissingColumns=True)
        pages = scratch.save(
            combined.groupBy("node").agg(*sum_counts("moves_in", "moves_out"))
        ).rows
        edges = skew_aware_join(
            transitions,
            pages.select(F.col("node").alias("source"), "moves_out"),
            ["source"],
        )
        weighted_edges = edges.withColumn("share", F.col("moves") / F.col("moves_out"))
        ranked = pages.join(
            page_rank(pages.select("node"), weighted_edges, scratch), "node"
        )
        return (
            Scratch(spark, "page-ranks")
            .save(ranked.withColumnRenamed("node", "content_sk"))
            .rows
        )
