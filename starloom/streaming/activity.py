"""Time-windowed activity aggregates, updated incrementally from a stream of facts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.measures import (
    clicks,
    dwell_seconds,
    events,
    impressions,
    sum_counts,
)
from starloom.functions.times import time_bucket_start, time_bucket
from starloom.operators.dimensions import with_attributes
from starloom.schema import CONTENT
from starloom.storage import StoragePath
from starloom.streaming.runner import start, start_foreach_batch
from starloom.streaming.sinks import DayTable, DeduplicationStore

_HOUR = timedelta(hours=1)
_QUARTER_HOUR = timedelta(minutes=15)


def banner_hours(spark: SparkSession, target: str) -> DayTable:
    """Return the output table of ``track_banner_hours``."""
    schema = "hour_start timestamp, banner_sk long, events long, impressions long, clicks long, dwell_seconds double"
    return DayTable(StoragePath(spark, target), schema, ["hour_start", "banner_sk"])


def track_banner_hours(
    facts_df: DataFrame, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain totals per UTC hour and banner. Identical facts are deduplicated; late facts update their event hour."""
    table = banner_hours(facts_df.sparkSession, target)
    hour_start = time_bucket_start(
        time_bucket(F.col("event_timestamp"), _HOUR), _HOUR
    ).alias("hour_start")
    dedup_store = DeduplicationStore(table.folder / "_seen", facts_df.schema)

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_groups = dedup_store.add(batch_df, batch_id).groupBy(
            hour_start, "banner_sk"
        )
        table.add(
            hourly_groups.agg(events(), impressions(), clicks(), dwell_seconds()),
            batch_id,
        )

    return start_foreach_batch(
        facts_df.filter(F.isnotnull("event_timestamp")),
        aggregate_batch,
        table.folder / "_checkpoint",
        trigger_interval,
    )


def category_windows(spark: SparkSession, target: str) -> DayTable:
    """Return the output table of ``track_categories``."""
    schema = (
        "window_start timestamp, category_l1 string, fact_rows bigint, clicks bigint"
    )
    return DayTable(StoragePath(spark, target), schema, ["window_start", "category_l1"])


def track_categories(
    facts_df: DataFrame,
    content_df: DataFrame,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts per top-level category in one-hour windows that slide every 15 minutes.

    Counts are additive, so the table is the only state. Facts are pre-aggregated into 15-minute buckets,
    and only those aggregates are exploded into the four overlapping windows.
    """
    table = category_windows(facts_df.sparkSession, target)

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        bucket_counts_df = (
            with_attributes(batch_df, content_df, CONTENT, ["category_l1"])
            .groupBy(
                time_bucket(F.col("event_timestamp"), _QUARTER_HOUR).alias("quarter"),
                "category_l1",
            )
            .agg(F.count("*").alias("fact_rows"), clicks())
        )
        start_buckets = F.sequence(
            F.col("quarter") - (_HOUR // _QUARTER_HOUR - 1), "quarter"
        )
        window_counts_df = (
            bucket_counts_df.withColumn("opening", F.explode(start_buckets))
            .groupBy(
                time_bucket_start(F.col("opening"), _QUARTER_HOUR).alias(
                    "window_start"
                ),
                "category_l1",
            )
            .agg(*sum_counts("fact_rows", "clicks"))
        )
        table.add(window_counts_df, batch_id)

    valid_df = facts_df.filter(F.isnotnull("event_timestamp")).select(
        "event_timestamp", "content_sk", "event_name"
    )
    return start(
        valid_df.writeStream.foreachBatch(aggregate_batch),
        table.folder / "_checkpoint",
        trigger_interval,
    )
