"""Polling the live feed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.timeline import with_running_total
from starloom.plans.feed import RUN_REPORT_SCHEMA, PlannedRuns, plan_runs
from starloom.plans.steps import STRICT, LoadOptions
from starloom.schema import FACTS
from starloom.sources.documents import small_arrow_batches
from starloom.sources.feed import (
    RESPONSE_SCHEMA,
    Transport,
    build_feed_requests,
    fetch,
    http_get,
)
from starloom.storage import Scratch, StoragePath
from starloom.streaming.runner import start
from starloom.streaming.sinks import BatchLog
from starloom.warehouse.store import Warehouse


def make_request_factory(
    spark: SparkSession, urls: Sequence[str]
) -> Callable[[int], DataFrame]:
    """Return a factory for ``poll_feed`` that builds requests for the same URLs on every poll, with new response IDs."""
    return lambda poll_id: build_feed_requests(
        spark, urls, first_id=poll_id * len(urls) + 1
    )


def get_responses_log(spark: SparkSession, checkpoint: str) -> BatchLog:
    """Return the log of all feed responses."""
    return BatchLog(
        StoragePath(spark, checkpoint) / "responses", RESPONSE_SCHEMA.toDDL()
    )


def get_poll_reports_log(spark: SparkSession, checkpoint: str) -> BatchLog:
    """Return the log of each loaded response's status, counts and cumulative ``total_facts``."""
    return BatchLog(
        StoragePath(spark, checkpoint) / "reports",
        f"{RUN_REPORT_SCHEMA}, total_facts bigint",
    )


def poll_feed(
    warehouse: Warehouse,
    request_factory: Callable[[int], DataFrame],
    checkpoint: str,
    options: LoadOptions = STRICT,
    transport: Transport = http_get,
    every: str | None = "1 minute",
) -> StreamingQuery:
    """On each trigger, fetch ``request_factory(poll_id)`` and load the responses. Poll IDs count up from 0.

    Responses are logged before they are loaded. An interrupted poll resumes from that log
    instead of refetching, so events that the feed serves only once are not lost.
    """
    spark = warehouse.spark
    responses_log = get_responses_log(spark, checkpoint)
    reports_log = get_poll_reports_log(spark, checkpoint)
    plans_log = BatchLog(StoragePath(spark, checkpoint) / "plans", reports_log.schema)

    def build_report(plan: PlannedRuns, scratch: Scratch) -> DataFrame:
        report_df = with_running_total(
            plan.report(), ["fetched_at", "response_id"], "new_facts", "added", scratch
        )
        return report_df.withColumn(
            "total_facts", F.col("added") + warehouse.read(FACTS).count()
        )

    def run_poll(tick_df: DataFrame, poll_id: int) -> None:
        with small_arrow_batches(spark):
            responses_log.record(
                poll_id, lambda: fetch(request_factory(poll_id), transport)
            )
        with warehouse.lock(), Scratch(spark) as scratch:
            plan = plan_runs(warehouse, responses_log.read(poll_id), scratch, options)
            # Log the report before writing, because a retry plans only the remaining work.
            plans_log.record(poll_id, lambda: build_report(plan, scratch))
            plan.apply(warehouse)
        reports_log.record(poll_id, lambda: plans_log.read(poll_id))

    ticks_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start(
        ticks_df.writeStream.foreachBatch(run_poll),
        StoragePath(spark, checkpoint),
        every,
    )
