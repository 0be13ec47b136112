"""Streaming jobs over a folder of tables. Each processes all available data in a table, then returns its output.

Output and state are stored under ``target``, which defaults to a new path in the shared folder. Rerunning
a job with the same target reads only the files appended since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.schema import DIM_CONTENT, FACTS, STAGING
from starloom.sources.tables import read_table, stream_table
from starloom.storage import new_output_path
from starloom.streaming import activity, events, sessions


def stream_new_events(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Emit each staged event exactly once, excluding those already in the fact table."""
    target = target or new_output_path(spark, "new-events")
    staged_df = stream_table(spark, folder, STAGING)
    facts_df = read_table(spark, folder, FACTS)
    events.append_new_events(staged_df, facts_df, target)
    return events.new_events(spark, target).read()


def stream_click_matches(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Match streaming clicks to impressions within the attribution window."""
    target = target or new_output_path(spark, "click-matches")
    events.match_clicks(stream_table(spark, folder, FACTS), target)
    return events.click_matches(spark, target).read()


def stream_banner_hourly(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Update hourly impression, click and dwell time totals per banner as facts are appended."""
    target = target or new_output_path(spark, "banner-hours")
    activity.track_banner_hours(stream_table(spark, folder, FACTS), target)
    return activity.banner_hours(spark, target).read()


def stream_category_activity(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Aggregate activity per top-level category in sliding windows."""
    target = target or new_output_path(spark, "category-windows")
    facts_df = stream_table(spark, folder, FACTS)
    content_df = read_table(spark, folder, DIM_CONTENT)
    activity.track_categories(facts_df, content_df, target)
    return activity.category_windows(spark, target).read()


def stream_user_sessions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Update user sessions as facts arrive, merging sessions when a late event closes the gap between them."""
    target = target or new_output_path(spark, "sessions")
    sessions.track_sessions(stream_table(spark, folder, FACTS), target)
    return sessions.read_current_sessions(spark, target)
