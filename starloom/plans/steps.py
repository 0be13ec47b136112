"""Shared load logic: options, the steps that precede the fact load, and error reporting."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.places import CITY_ALIASES, COUNTRY_ALIASES
from starloom.functions.times import is_malformed_time
from starloom.operators.cleaning import clean_events, conform_to_schema
from starloom.operators.dimensions import new_members
from starloom.operators.facts import BatchProfile
from starloom.operators.picking import replicate_rows
from starloom.operators.sizing import repartition_if_small
from starloom.operators.skew import KeyProfile
from starloom.schema import (
    DIMENSIONS,
    FEED_RECORD_SCHEMA,
    QUARANTINE,
    STAGING,
    Dimension,
    Table,
)
from starloom.session import run_concurrently
from starloom.storage import MaterializedTable, Scratch
from starloom.warehouse.store import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOptions:
    """Options that control how records are loaded.

    Attributes:
        strict: Reject all facts in a batch if any event has a malformed timestamp, instead of
            quarantining that event. The batch's dimension members are loaded either way.
        unique_keys: Insert one row per new dimension member and one fact per new event, instead of
            every variant and duplicate in the batch.
        delimited_keys: Generate collision-free keys for new banners, matching a rekeyed warehouse.
        countries: Canonical country names, keyed by lowercase spelling.
        cities: Canonical city names, keyed by lowercase spelling without spaces.
        json_keys: The JSON key of each field that the feed names differently.
    """

    strict: bool = False
    unique_keys: bool = False
    delimited_keys: bool = False
    countries: Mapping[str, str] = field(default_factory=COUNTRY_ALIASES.copy)
    cities: Mapping[str, str] = field(default_factory=CITY_ALIASES.copy)
    json_keys: Mapping[str, str] = field(default_factory=dict)

    def clean(self, records: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        repartitioned = repartition_if_small(
            conform_to_schema(records, FEED_RECORD_SCHEMA, keep_cols), "id"
        )
        return clean_events(
            repartitioned, keep_cols, countries=self.countries, cities=self.cities
        )


LENIENT = LoadOptions()
STRICT = LoadOptions(strict=True)


class MalformedTimestampError(ValueError):
    """Raised when a strict load encounters an event with an unparseable timestamp."""


class LoadError(RuntimeError):
    """Raised when a load fails at ``step``. Rows counted in ``written`` stay committed, and a retry loads the rest."""

    def __init__(self, step: str, written: Mapping[str, int], cause: Exception):
        super().__init__(f"load failed at {step}: {cause}")
        self.step = step
        self.written = dict(written)


@contextmanager
def step(name: str, written: Mapping[str, int] | None = None) -> Iterator[None]:
    """Run one load step, wrapping any exception in a ``LoadError`` that names the step."""
    log.info("starting %s", name)
    try:
        yield
    except Exception as cause:
        raise LoadError(name, written or {}, cause) from cause


def find_rows_to_quarantine(
    warehouse: Warehouse, staged: DataFrame, batch_col: str | None = None
) -> DataFrame:
    """Return staged rows with malformed timestamps, excluding those quarantined by an earlier load or batch."""
    malformed = staged.filter(is_malformed_time(F.col("issue_date")))
    if batch_col:
        batch_counts = malformed.groupBy(batch_col, *STAGING.columns).count()
        malformed = replicate_rows(
            batch_counts.groupBy(*STAGING.columns).agg(F.max("count").alias("most")),
            "most",
        )
    return warehouse.not_quarantined(
        malformed.withColumn("verdict", F.lit("bad_timestamp"))
    )


def find_members_to_insert(
    warehouse: Warehouse,
    staged: DataFrame,
    dimension: Dimension,
    options: LoadOptions,
    batch_col: str | None = None,
    key_profile: KeyProfile | None = None,
) -> DataFrame:
    kwargs = {
        "unique_keys": options.unique_keys,
        "delimited_keys": options.delimited_keys,
        "batch": batch_col,
    }
    return new_members(
        staged, warehouse.read(dimension.table), dimension, like=key_profile, **kwargs
    )


def plan_members(
    warehouse: Warehouse,
    staged: DataFrame,
    profile: BatchProfile,
    scratch: Scratch,
    options: LoadOptions,
    batch_col: str | None = None,
) -> dict[Table, MaterializedTable]:
    """Materialize new rows for the four dimensions and the quarantine table concurrently, without appending them."""
    dimensions = {dimension.table: dimension for dimension in DIMENSIONS}

    def plan_inserts(table: Table) -> MaterializedTable:
        with step(table.name):
            if table is QUARANTINE:
                return scratch.save(
                    find_rows_to_quarantine(warehouse, staged, batch_col)
                )
            key_profile = profile.members[dimensions[table]]
            return scratch.save(
                find_members_to_insert(
                    warehouse,
                    staged,
                    dimensions[table],
                    options,
                    batch_col,
                    key_profile,
                )
            )

    tables = [*dimensions, QUARANTINE]
    return dict(zip(tables, run_concurrently(warehouse.spark, plan_inserts, tables)))


def append_in_order(
    warehouse: Warehouse,
    inserts: Mapping[Table, MaterializedTable],
    written: dict[str, int],
) -> None:
    """Append to each table in order, recording row counts in ``written`` and stopping at the first failure."""
    for table, materialized in inserts.items():
        with step(table.name, written):
            written[table.name] = (
                warehouse.append(table, materialized.rows).rows
                if materialized.size
                else 0
            )
