"""Load multiple batches at once, with the same result as loading them sequentially.

Loads are insert-only. A dimension member gets all its rows from the first batch that contains it, which is
never later than an event referencing it, and an event comes from the first batch that can load it. Both
reduce to a minimum per key, so a backlog takes a single load regardless of the number of batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.cleaning import conform_to_schema
from starloom.operators.facts import BatchProfile, fails_strict_load, new_facts
from starloom.operators.joins import skew_aware_join
from starloom.plans.steps import (
    LENIENT,
    LoadOptions,
    append_in_order,
    plan_members,
    step,
)
from starloom.schema import DIMENSIONS, FACTS, LOADED_TABLES, STAGING, Table
from starloom.storage import MaterializedTable, Scratch
from starloom.warehouse.store import Warehouse


@dataclass(frozen=True)
class BacklogPlan:
    """The rows a backlog inserts into a warehouse, each labelled with its ``batch``.

    ``refused`` lists the batches whose facts are rejected in strict mode. The rows remain readable
    only while the scratch storage used for planning exists.
    """

    batch: str
    staged: MaterializedTable
    refused: DataFrame
    inserts: dict[Table, MaterializedTable]

    def summary(self) -> DataFrame:
        """Return one row per batch with its ``refused`` flag, ``records`` count and inserted row count per table."""
        dfs_to_count = {"records": self.staged.rows} | {
            table.name: self.inserts[table].rows for table in LOADED_TABLES
        }
        all_dfs = dfs_to_count | {"refused": self.refused}
        labelled = (
            df.select(self.batch, F.lit(name).alias("part"))
            for name, df in all_dfs.items()
        )
        counts = (
            F.count_if(F.col("part") == name).alias(name) for name in dfs_to_count
        )
        by_batch = reduce(DataFrame.unionByName, labelled).groupBy(self.batch)
        return by_batch.agg(
            F.bool_or(F.col("part") == "refused").alias("refused"), *counts
        )


def get_latest_batch(df: DataFrame, batch: str) -> DataFrame:
    """Return the rows of the latest batch, which is what staging would contain after sequential loads."""
    return df.filter(F.col(batch) == df.agg(F.max(batch)).scalar())


def _preview_tables(
    warehouse: Warehouse, members: dict[Table, MaterializedTable]
) -> dict[Table, DataFrame]:
    """Return the warehouse tables as they will be after the planned dimension members are appended."""
    tables = warehouse.lookup_tables()
    for table in (dimension.table for dimension in DIMENSIONS):
        tables[table] = tables[table].unionByName(
            conform_to_schema(members[table].rows, table.schema)
        )
    return tables


def plan_backlog(
    warehouse: Warehouse,
    records: DataFrame,
    batch: str,
    scratch: Scratch,
    options: LoadOptions = LENIENT,
) -> BacklogPlan:
    """Plan the inserts for a backlog of feed records without modifying the warehouse.

    ``batch`` names a non-null column of any orderable type. Batches are applied in ascending order.
    """
    with step(STAGING.name):
        staged = scratch.save(options.clean(records, [batch]))
    accepted = staged.rows
    rejected_batches = staged.rows.select(batch).filter(F.lit(False))
    if not staged.size:
        empty_inserts = {
            table: MaterializedTable(
                conform_to_schema(staged.rows, table.schema, [batch]), 0
            )
            for table in LOADED_TABLES
        }
        return BacklogPlan(batch, staged, rejected_batches, empty_inserts)

    profile = BatchProfile(staged.rows, batch)
    members = plan_members(warehouse, staged.rows, profile, scratch, options, batch)
    with step(FACTS.name):
        if options.strict:
            rejected_batches = scratch.save(
                staged.rows.filter(fails_strict_load()).select(batch).distinct()
            ).rows
            accepted = skew_aware_join(
                staged.rows,
                rejected_batches,
                [batch],
                "left_anti",
                like=profile.batches,
            )
        tables = _preview_tables(warehouse, members)
        facts = new_facts(
            accepted,
            tables,
            unique_keys=options.unique_keys,
            batch=batch,
            profile=profile,
        )
        return BacklogPlan(
            batch, staged, rejected_batches, members | {FACTS: scratch.save(facts)}
        )


def apply_backlog(warehouse: Warehouse, plan: BacklogPlan) -> dict[str, int]:
    """Write a plan, facts last, and return the number of rows written per table.

    The caller must hold the warehouse lock from planning until the write completes.
    """
    with step(STAGING.name):
        row_counts = {
            STAGING.name: warehouse.replace_staging(
                get_latest_batch(plan.staged.rows, plan.batch)
            )
        }
    append_in_order(warehouse, plan.inserts, row_counts)
    return row_counts


def load_backlog(
    warehouse: Warehouse,
    records: DataFrame,
    batch: str,
    scratch: Scratch,
    options: LoadOptions = LENIENT,
) -> BacklogPlan:
    """Plan and apply a backlog, returning the plan as a record of what each batch inserted."""
    with warehouse.lock():
        plan = plan_backlog(warehouse, records, batch, scratch, options)
        apply_backlog(warehouse, plan)
    return plan
