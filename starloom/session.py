"""SparkSession helpers: session creation, temporary settings on a caller's session and concurrent actions."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping on time filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Allow shuffled hash joins on dimensions with small partitions, to avoid sorting all events by a string key per lookup.
LOOKUP_SETTINGS = {"spark.sql.join.preferSortMergeJoin": "false"}

# Lower bound on parallelism, since a cluster with dynamic allocation starts with very few executors.
_MIN_CLUSTER_CORES = 200

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # One load generates more classes than the default codegen cache holds, and the next load reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active default_settings contexts using each default, keyed by session ID and config key.
_default_settings_refcounts: Counter[tuple[str, str]] = Counter()
_default_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the UTC time zone. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("starloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings that are not already set on the session.

    Contexts may overlap across threads. A setting is unset when the last context using it exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _default_settings_lock:
        for key, value in settings.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                _default_settings_refcounts.setdefault((session_id, key), 0)
        refs = [
            (session_id, key)
            for key in settings
            if (session_id, key) in _default_settings_refcounts
        ]
        _default_settings_refcounts.update(refs)
    try:
        yield
    finally:
        with _default_settings_lock:
            _default_settings_refcounts.subtract(refs)
            for unused_ref in (
                ref for ref in refs if not _default_settings_refcounts[ref]
            ):
                del _default_settings_refcounts[unused_ref]
                spark.conf.unset(unused_ref[1])


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of concurrent tasks to plan for."""
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism if is_local(spark) else max(parallelism, _MIN_CLUSTER_CORES)


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit file listing to one task per core instead of one per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        )
    }


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently, so that short ones do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(
    spark: SparkSession, action: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run a Spark action in a background thread, yield its future and wait for it to finish on exit."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        yield pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
