"""Transform staged rows into fact rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import is_malformed_time, parse_event_time
from starloom.operators.calendar import with_time_key
from starloom.operators.dimensions import join_key_columns, with_dimension_key
from starloom.operators.joins import (
    anti_join_existing,
    find_matching_keys,
    prefilter_by_keys,
)
from starloom.operators.picking import select_earliest_new_rows, deduplicate_by_key
from starloom.operators.sizing import fits_broadcast, fits_one_task
from starloom.operators.skew import KeyProfile, profile_keys, get_key_profile
from starloom.schema import (
    BANNER,
    CONTENT,
    DIM_TIME,
    DIMENSIONS,
    FACTS,
    LOCATION,
    USER,
    Table,
)


class BatchProfile:
    """Profiles of all join keys in a staged batch, computed together, lazily and at most once."""

    def __init__(self, staged: DataFrame, batch: str | None = None):
        batch_key = {batch: F.col(batch)} if batch else {"batch": F.lit(0)}
        keys = [
            {"id": F.col("id")},
            batch_key,
            *(join_key_columns(dimension.staged_key) for dimension in DIMENSIONS),
        ]
        self.ids, self.batches, *dimension_profiles = profile_keys(staged, keys)
        self.members = dict(zip(DIMENSIONS, dimension_profiles))

    def is_one_large_batch(self) -> bool:
        """Return whether all rows belong to one batch. Inputs small enough to broadcast return False without a scan."""
        batch_ids = self.batches.keys
        return not fits_broadcast(batch_ids) and batch_ids.distinct().count() == 1


def fails_strict_load() -> Column:
    """Return a predicate matching staged rows with a non-null id and a malformed timestamp."""
    return F.col("id").isNotNull() & is_malformed_time(F.col("issue_date"))


def _get_ids_in_range(facts: DataFrame, staged: KeyProfile) -> DataFrame:
    """Return the ``id`` of each existing fact in the staged id range, allowing file skipping via Parquet statistics.

    All date partitions are searched because an id may be redelivered with a different timestamp.
    """
    ids = facts.select(F.col("event_id").alias("id"))
    if fits_one_task(facts):
        return ids
    return ids.filter(
        F.col("id").between(
            F.lit(staged.measures().lowest), F.lit(staged.measures().highest)
        )
    )


def get_existing_ids(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Return a superset of the fact ids in ``staged`` as ``id``, with few false positives for a large fact table."""
    id_profile = get_key_profile(staged, ["id"])
    return prefilter_by_keys(_get_ids_in_range(facts, id_profile), id_profile, ["id"])


def get_restaged_ids(facts: DataFrame, staged: KeyProfile) -> DataFrame:
    """Return the distinct ``event_id`` values of existing facts that are staged again. May include false positives."""
    return find_matching_keys(_get_ids_in_range(facts, staged), staged).toDF("event_id")


def exclude_loaded(
    staged: DataFrame, facts: DataFrame, like: KeyProfile | None = None
) -> DataFrame:
    """Return the staged rows with a non-null id that is not already in the fact table."""
    ids = like or get_key_profile(staged, ["id"])
    return anti_join_existing(
        staged.filter(F.col("id").isNotNull()),
        _get_ids_in_range(facts, ids),
        ["id"],
        like=ids,
    )


def filter_loadable_events(
    staged: DataFrame,
    facts: DataFrame,
    *,
    unique_keys: bool = False,
    batch: str | None = None,
    like: KeyProfile | None = None,
) -> DataFrame:
    """Drop staged rows with a null id, an already loaded id or a malformed timestamp. Duplicates are kept by default.

    With ``unique_keys``, only the first row per id in sort order is kept. If ``batch`` names a column
    that orders the batches, each id is loaded only from the earliest batch in which it is valid.
    """
    has_valid_time = ~is_malformed_time(F.col("issue_date"))
    ids = like or get_key_profile(staged, ["id"])
    if batch and not unique_keys:
        return select_earliest_new_rows(
            staged.filter(has_valid_time),
            _get_ids_in_range(facts, ids),
            ["id"],
            batch,
            like=ids,
        )
    events = exclude_loaded(staged, facts, ids).filter(has_valid_time)
    return (
        deduplicate_by_key(events, ["id"], [batch] if batch else [])
        if unique_keys
        else events
    )


def new_facts(
    staged: DataFrame,
    tables: Mapping[Table, DataFrame],
    *,
    unique_keys: bool = False,
    batch: str | None = None,
    profile: BatchProfile | None = None,
) -> DataFrame:
    """Build the fact rows to insert from ``staged``, given the existing fact table and the five dimensions.

    Each row from ``filter_loadable_events`` yields one fact per combination of matching dimension rows,
    or exactly one with ``unique_keys``. The result includes the ``batch`` column.
    """
    batch_cols = [batch] if batch else []
    profile = profile or BatchProfile(staged)
    # A single batch is the earliest for all of its ids, so skip the per-id check, which would shuffle full rows.
    order_col = batch if batch and not profile.is_one_large_batch() else None
    events = filter_loadable_events(
        staged,
        tables[FACTS],
        unique_keys=unique_keys,
        batch=order_col,
        like=profile.ids,
    )
    renamed = events.withColumnsRenamed({"id": "event_id", "event": "event_name"})
    timestamped = renamed.withColumn(
        "event_timestamp", parse_event_time(F.col("issue_date"))
    )
    events = with_time_key(timestamped, tables[DIM_TIME])
    # Each lookup replaces a string key with a numeric one. Join the small banner dimension first,
    # then the widest keys, to reduce shuffle size.
    for dimension in (BANNER, CONTENT, USER, LOCATION):
        members = tables[dimension.table]
        key_profile = profile.members[dimension]
        events = with_dimension_key(
            events, members, dimension, unique_keys=unique_keys, like=key_profile
        )
    return events.select(*batch_cols, *FACTS.columns)
