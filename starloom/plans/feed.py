"""The main job: fetch the feed and load each response as a separate run."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.backlog import BacklogPlan, apply_backlog, plan_backlog
from starloom.plans.failures import TRANSFORM_ERROR, log_failures
from starloom.plans.steps import STRICT, LoadOptions, step
from starloom.schema import (
    DIM_BANNER,
    DIM_CONTENT,
    DIM_LOCATION,
    DIM_USER,
    FACTS,
    FAILED_RUNS,
)
from starloom.sources.documents import OK, small_arrow_batches, parse_document
from starloom.sources.feed import Transport, fetch, http_get, with_outcome
from starloom.storage import Scratch
from starloom.warehouse.store import Warehouse

_REPORTED_COUNTS = {
    "staged": "fetched",
    DIM_USER.name: "new_users",
    DIM_LOCATION.name: "new_locations",
    DIM_BANNER.name: "new_banners",
    DIM_CONTENT.name: "new_contents",
    FACTS.name: "new_facts",
}
RUN_REPORT_SCHEMA = "response_id bigint, status string, " + ", ".join(
    f"{name} bigint" for name in _REPORTED_COUNTS.values()
)


@dataclass(frozen=True)
class PlannedRuns:
    """The load plan for a set of feed responses. Readable only while its scratch storage exists."""

    runs: DataFrame
    backlog: BacklogPlan

    def _with_status(self, run_results: DataFrame) -> DataFrame:
        status = F.when(F.col("outcome") != OK, F.col("outcome")).when(
            F.col("refused"), TRANSFORM_ERROR
        )
        return self.runs.join(run_results, "run", "left").withColumn(
            "status", status.otherwise("loaded")
        )

    def report(self) -> DataFrame:
        """Return one row per response with its fetch time, ``status``, ``fetched`` record count and insert counts.

        The status is ``loaded`` or the reason the run stopped. ``fetch_error``, ``bad_payload`` and ``empty`` load
        nothing. ``transform_error`` (a malformed timestamp in strict mode) inserts dimension members but no facts.
        """
        counts = (
            F.coalesce(column, F.lit(0)).alias(alias)
            for column, alias in _REPORTED_COUNTS.items()
        )
        summary = self.backlog.summary().withColumnRenamed("records", "staged")
        return self._with_status(summary).select(
            "response_id", "fetched_at", "status", *counts
        )

    def apply(self, warehouse: Warehouse) -> None:
        """Log failed runs and load the rest. The caller must hold the warehouse lock from planning through this call."""
        with step(FAILED_RUNS.name):
            log_failures(
                warehouse,
                self._with_status(
                    self.backlog.refused.withColumn("refused", F.lit(True))
                ),
            )
        apply_backlog(warehouse, self.backlog)


def plan_runs(
    warehouse: Warehouse, responses: DataFrame, scratch: Scratch, options: LoadOptions
) -> PlannedRuns:
    """Plan feed responses as sequential runs, ordered by ``fetched_at`` and then ``response_id``."""
    parsed = with_outcome(
        responses, partial(parse_document, json_keys=options.json_keys)
    )
    with small_arrow_batches(warehouse.spark):
        runs = scratch.save(
            parsed.withColumn("run", F.struct("fetched_at", "response_id"))
        ).rows
    return PlannedRuns(
        runs,
        plan_backlog(
            warehouse, runs.select("run", F.inline("records")), "run", scratch, options
        ),
    )


def load_feed(
    warehouse: Warehouse,
    requests: DataFrame,
    options: LoadOptions = STRICT,
    transport: Transport = http_get,
) -> DataFrame:
    """Send every request, load the responses, log failures, and return a report with one row per run."""
    with Scratch(warehouse.spark) as scratch:
        with step("fetch"), small_arrow_batches(warehouse.spark):
            responses = scratch.save(fetch(requests, transport)).rows
        with warehouse.lock():
            plan = plan_runs(warehouse, responses, scratch, options)
            plan.apply(warehouse)
        return (
            Scratch(warehouse.spark, "load-report")
            .save(plan.report().drop("fetched_at"))
            .rows
        )
