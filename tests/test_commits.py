"""Test commit atomicity and recovery by injecting a simulated failure at each step."""

from contextlib import contextmanager
from datetime import date
from itertools import count

import pytest

from starloom.commits import CommitLog
from starloom.plans.batch import load_staged
from starloom.plans.steps import LoadError
from starloom.schema import DIM_USER, FACTS, STAGING
from starloom.sources.tables import read_parquet
from starloom.storage import StoragePath
from starloom.warehouse import catalog
from starloom.warehouse.store import Warehouse
from tests.support import at, make_facts_df, make_df, to_sorted_tuples


@contextmanager
def power_cut(monkeypatch, move, within=""):
    """Fail the rename at zero-based index ``move``, counting only renames whose target URI contains ``within``."""
    move_counter = count()
    original_move_to = StoragePath.move_to

    def failing_move_to(self, target):
        if within in target.uri and next(move_counter) == move:
            raise OSError("power cut")
        original_move_to(self, target)

    with monkeypatch.context() as patcher:
        patcher.setattr(StoragePath, "move_to", failing_move_to)
        yield


def make_facts_for_days(spark, first_id, *days):
    timestamps = (None if day is None else at(days=day) for day in days)
    return make_facts_df(
        spark,
        *(
            {"event_id": first_id + n, "event_timestamp": timestamp}
            for n, timestamp in enumerate(timestamps)
        ),
    )


def ids(df):
    return sorted(event_id for (event_id,) in to_sorted_tuples(df.select("event_id")))


@pytest.mark.parametrize("move", range(8))
def test_interrupted_replace_is_atomic_for_readers(spark, warehouse, monkeypatch, move):
    warehouse.append(FACTS, make_facts_for_days(spark, 1, 0, 1, 2, None))
    partition_dates = [date(2025, 7, 2), date(2025, 7, 3), None]
    with power_cut(monkeypatch, move), pytest.raises(OSError, match="power cut"):
        warehouse.replace(
            FACTS, make_facts_for_days(spark, 11, 1, None), partition_dates
        )
    assert ids(warehouse.read(FACTS)) == ([1, 2, 3, 4] if move <= 3 else [1, 11, 12])

    with Warehouse(spark, warehouse.location).lock():
        parquet_df = spark.read.parquet(warehouse.path(FACTS).uri)
    assert (
        ids(parquet_df)
        == ids(warehouse.read(FACTS))
        == ([1, 11, 12] if move else [1, 2, 3, 4])
    )


@pytest.mark.parametrize("move", [1, 3])
def test_retry_completes_event_spanning_two_date_partitions(
    spark, warehouse, monkeypatch, move
):
    catalog.declare(warehouse, f"retried_{move}")
    staged_df = make_df(
        spark,
        STAGING,
        [{"id": 7, "issue_date": f"2025-07-0{day} 10:00:00"} for day in (1, 2)],
    )
    with power_cut(monkeypatch, move, FACTS.name), pytest.raises(
        LoadError, match="power cut"
    ):
        load_staged(warehouse, staged_df)
    assert ids(warehouse.read(FACTS)) in ([], [7, 7])
    load_staged(Warehouse(spark, warehouse.location), staged_df)
    assert (
        ids(warehouse.read(FACTS))
        == ids(spark.table(f"retried_{move}.fact_events"))
        == [7, 7]
    )


def test_reader_retries_file_listing_after_concurrent_commit(spark, warehouse):
    listings = []

    def list_files():
        listings.append(read_parquet(spark, warehouse.path(FACTS).uri, FACTS.schema))
        if len(listings) == 1:
            warehouse.append(FACTS, make_facts_for_days(spark, 1, 0, 1))
        return listings[-1]

    assert ids(CommitLog(warehouse.path(FACTS)).read(list_files)) == [1, 2]


def test_replaced_files_are_deleted_only_in_temporary_warehouse(spark, warehouse):
    for target, retains_files in (
        (warehouse, True),
        (Warehouse.temporary(spark), False),
    ):
        target.append(
            DIM_USER, make_df(spark, DIM_USER, [{"user_sk": 1}, {"user_sk": 2}])
        )
        target.replace(DIM_USER, target.read(DIM_USER).filter("user_sk = 2"))
        assert to_sorted_tuples(target.read(DIM_USER)) == [(2, None)]
        assert (
            bool(target.path(DIM_USER).matching("_retired/*/*.parquet"))
            == retains_files
        )


def test_shallow_copy_is_append_only(spark, warehouse):
    with pytest.raises(ValueError, match="can only grow"):
        Warehouse.copy_of(spark, warehouse.location).replace(
            DIM_USER, make_df(spark, DIM_USER, [])
        )
