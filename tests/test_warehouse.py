import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from itertools import pairwise
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.plans.batch import load_batch
from starloom.schema import (
    DIM_TIME,
    DIM_USER,
    FACTS,
    LOADED_TABLES,
    RAW_EVENTS,
    STAR_SCHEMA,
)
from starloom.session import default_settings
from starloom.sources.tables import read_table
from starloom.storage import Scratch, StoragePath, get_shared_folder
from starloom.warehouse import catalog
from starloom.warehouse.layout import event_date_in
from starloom.warehouse.lock import LockLostError, LockTimeoutError, exclusive
from starloom.warehouse.store import Warehouse
from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    make_facts_df,
    make_df,
    to_sorted_tuples,
    write_tables,
)


def test_new_warehouse_has_empty_tables_and_populated_calendar(spark, warehouse):
    Warehouse.create(spark, warehouse.location)
    row_counts = {table: warehouse.read(table).count() for table in STAR_SCHEMA}
    assert row_counts == {
        table: 4018 if table is DIM_TIME else 0 for table in STAR_SCHEMA
    }
    calendar_df = warehouse.read(DIM_TIME)
    assert calendar_df.filter("is_weekend").count() == 1148
    assert to_sorted_tuples(calendar_df.filter("time_sk IN (20200101, 20301228)")) == [
        (20200101, date(2020, 1, 1), 2020, 1, 1, "January", 1, 4, "Wednesday", False),
        (
            20301228,
            date(2030, 12, 28),
            2030,
            4,
            12,
            "December",
            28,
            7,
            "Saturday",
            True,
        ),
    ]


def test_extend_calendar_adds_only_missing_dates(warehouse):
    assert warehouse.extend_calendar(date(2030, 12, 1), date(2031, 1, 10)) == 10
    assert warehouse.extend_calendar(date(2030, 12, 1), date(2031, 1, 10)) == 0


def test_facts_round_trip_unchanged(spark, warehouse):
    facts_df = make_df(spark, FACTS, awkward.generate_tables()[FACTS])
    write_result = warehouse.append(FACTS, facts_df)
    assert_same_rows(warehouse.read(FACTS), facts_df)
    assert write_result.rows == facts_df.count()
    assert {None, date(1969, 12, 31), date(2025, 7, 1)} < write_result.days
    assert (
        warehouse.facts_by_day().filter(event_date_in([None])).count()
        == facts_df.filter("event_timestamp IS NULL").count()
    )


def test_partition_files_are_sorted_with_non_overlapping_key_ranges(
    spark, warehouse, data_dir, tmp_path
):
    facts_df = read_table(spark, str(data_dir / "sf0.01"), FACTS).dropna(
        subset=list(FACTS.clustering)
    )
    warehouse.append(FACTS, facts_df.withColumn("event_timestamp", F.lit(at())))
    paths = (
        tmp_path / "warehouse" / "fact_events.parquet" / "event_date=2025-07-01"
    ).glob("*.parquet")
    rows_per_file = (
        pq.read_table(path, columns=list(FACTS.clustering)).to_pylist()
        for path in paths
    )
    keys_per_file = sorted(
        [tuple(row.values()) for row in rows] for rows in rows_per_file
    )
    assert len(keys_per_file) > 1
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(earlier[-1] <= later[0] for earlier, later in pairwise(keys_per_file))


def test_identical_facts_are_distributed_across_files(spark, warehouse, tmp_path):
    duplicates_df = (
        spark.range(0, 8000, numPartitions=8)
        .select(F.lit(1).alias("event_id"))
        .to(FACTS.schema)
    )
    warehouse.append(FACTS, duplicates_df)
    paths = (tmp_path / "warehouse").glob("fact_events.parquet/*/*.parquet")
    row_counts = [pq.read_metadata(path).num_rows for path in paths]
    assert sum(row_counts) == 8000 and max(row_counts) <= 2000


@pytest.mark.parametrize(
    "table", [DIM_TIME, *LOADED_TABLES], ids=lambda table: table.name
)
def test_null_key_fails_entire_write(spark, tmp_path, table):
    warehouse = Warehouse(spark, str(tmp_path))
    key = table.columns[0]
    with pytest.raises(Exception, match=f"{table.name}.{key} must not be null"):
        warehouse.append(
            table,
            make_df(spark, table, [{key: 1}, {key: None}, {key: 2}]).repartition(3),
        )
    assert warehouse.added(table).isEmpty()


def test_append_rejects_missing_columns(spark, warehouse):
    with pytest.raises(ValueError, match="lack user_id"):
        warehouse.append(DIM_USER, spark.range(1).toDF("user_sk"))


def test_facts_between_is_half_open_and_prunes_partitions(spark, warehouse, tmp_path):
    timestamps = [
        at(microseconds=-1),
        at(),
        at(days=1, microseconds=-1),
        at(days=1),
        None,
    ]
    warehouse.append(
        FACTS,
        make_facts_df(
            spark, *({"event_timestamp": timestamp} for timestamp in timestamps)
        ),
    )
    for day in ("2025-06-30", "2025-07-02", "__HIVE_DEFAULT_PARTITION__"):
        # Add a corrupt file so the scan fails unless this partition is pruned.
        (
            tmp_path
            / "warehouse"
            / "fact_events.parquet"
            / f"event_date={day}"
            / "trap.parquet"
        ).write_text("junk")
    assert to_sorted_tuples(
        warehouse.facts_between(at(), at(days=1)).select("event_id")
    ) == [(2,), (3,)]
    with pytest.raises(ValueError, match="time zone"):
        warehouse.facts_between(datetime(2025, 7, 1), at(days=1))


def test_copy_inherits_base_rows_without_modifying_base(spark, warehouse):
    warehouse.append(
        FACTS, make_facts_df(spark, {"event_id": 1, "event_timestamp": at()})
    )
    copy = Warehouse.copy_of(spark, warehouse.location)
    copy.append(FACTS, make_facts_df(spark, {"event_id": 2, "event_timestamp": at()}))
    dfs = (
        warehouse.read(FACTS),
        copy.added(FACTS),
        copy.read(FACTS),
        copy.facts_between(at(), at(1)),
    )
    assert [to_sorted_tuples(df.select("event_id")) for df in dfs] == [
        [(1,)],
        [(2,)],
        [(1,), (2,)],
        [(1,), (2,)],
    ]
    with pytest.raises(ValueError, match="other than its base"):
        Warehouse(spark, f"{warehouse.location}/", base=warehouse.location)


def test_catalog_tables_have_descriptions_and_setup_is_idempotent(
    spark, warehouse, tmp_path
):
    source = write_tables(tmp_path / "source", awkward.generate_tables())
    listings = []
    for _ in range(2):
        catalog.import_tables(Warehouse.create(spark, warehouse.location), source)
        catalog.declare(warehouse, "events")
        listings.append(to_sorted_tuples(catalog.describe_tables(spark, "events")))
    assert listings[0] == listings[1] and len(listings[0]) == 55
    for table in STAR_SCHEMA:
        assert (
            spark.catalog.getTable(f"events.{table.name}").description
            == table.description
        )
        assert all(
            column.description
            for column in spark.catalog.listColumns(f"events.{table.name}")
        )
    assert [
        c.name for c in spark.catalog.listColumns("events.fact_events") if c.isPartition
    ] == ["event_date"]

    warehouse.append(FACTS, make_facts_df(spark, {"event_timestamp": at(days=365)}))
    catalog.declare(warehouse, "events")
    assert (
        spark.sql(
            "SELECT * FROM events.fact_events WHERE event_date = '2026-07-01'"
        ).count()
        == 1
    )


def test_loaded_batch_is_immediately_visible_in_catalog_tables(spark, warehouse):
    catalog.declare(warehouse, "live")
    for batch_num, timestamp in enumerate(
        ["2025-08-01 10:00:00", "2025-08-01 11:00:00", "1970-01-01 00:00:00", None], 1
    ):
        record = {
            "id": str(batch_num),
            "user_guid": f"u{batch_num}",
            "issue_date": timestamp,
        }
        load_batch(
            Warehouse(spark, warehouse.location), make_df(spark, RAW_EVENTS, [record])
        )
        assert [
            spark.table(f"live.{name}").count() for name in ("fact_events", "dim_user")
        ] == [batch_num, batch_num]
        assert to_sorted_tuples(
            spark.table("live.staging_raw_events").select("id")
        ) == [(batch_num,)]


def test_default_settings_persist_until_last_context_exits(spark):
    key = "spark.sql.parquet.outputTimestampType"
    worker_entered = threading.Event()
    main_exited = threading.Event()

    def read_setting_after_main_exits():
        with default_settings(spark, {key: "TIMESTAMP_MICROS"}):
            worker_entered.set()
            main_exited.wait()
            return spark.conf.get(key, None)

    with ThreadPoolExecutor(1) as pool:
        with default_settings(spark, {key: "TIMESTAMP_MICROS"}):
            future = pool.submit(read_setting_after_main_exits)
            worker_entered.wait()
        main_exited.set()
    assert (future.result(), spark.conf.get(key, None)) == ("TIMESTAMP_MICROS", None)


def test_imported_facts_have_timestamps_with_statistics(warehouse, data_dir, tmp_path):
    catalog.import_tables(warehouse, str(data_dir / "sf0.01"))
    paths = (tmp_path / "warehouse").glob("fact_events.parquet/*/*.parquet")
    assert {
        pq.read_metadata(path).schema.column(1).physical_type for path in paths
    } == {"INT64"}


def test_lock_enforces_mutual_exclusion(spark, tmp_path):
    active_holders, holder_counts = [], []

    def hold_lock(holder_id):
        with exclusive(StoragePath(spark, str(tmp_path))):
            active_holders.append(holder_id)
            time.sleep(0.05)
            holder_counts.append(len(active_holders))
            active_holders.remove(holder_id)

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(hold_lock, range(18)))
    assert holder_counts == [1] * 18 and not list(tmp_path.iterdir())


def test_lock_renews_active_lease_and_ignores_expired_lease(spark, tmp_path):
    lock_dir = StoragePath(spark, str(tmp_path))
    with exclusive(lock_dir, lease=1), pytest.raises(LockTimeoutError), exclusive(
        lock_dir, patience=2, lease=1
    ):
        pass
    stale_ticket = tmp_path / "ticket-abandoned"
    stale_ticket.touch()
    os.utime(stale_ticket, (0, 1))
    with exclusive(lock_dir, patience=0):
        assert stale_ticket.exists()


def inject_renewal_failures(monkeypatch, num_failures):
    original_touch = StoragePath.touch
    failures = iter(range(num_failures))

    def flaky_touch(self):
        if threading.current_thread().daemon and next(failures, None) is not None:
            raise OSError("storage is unreachable")
        original_touch(self)

    monkeypatch.setattr(StoragePath, "touch", flaky_touch)


def test_lock_survives_transient_renewal_failure(spark, tmp_path, monkeypatch):
    lock_dir = StoragePath(spark, str(tmp_path))
    inject_renewal_failures(monkeypatch, 1)
    with exclusive(lock_dir, lease=2), pytest.raises(LockTimeoutError), exclusive(
        lock_dir, patience=4, lease=2
    ):
        pass


def test_expired_lease_prevents_writes_and_is_not_renewed(
    spark, warehouse, monkeypatch
):
    inject_renewal_failures(monkeypatch, 1000)
    with exclusive(warehouse.folder / "_lock", lease=0.5):
        time.sleep(0.6)
        monkeypatch.undo()
        time.sleep(0.3)
        with pytest.raises(LockLostError):
            warehouse.append(FACTS, make_facts_df(spark, {}))
        with exclusive(warehouse.folder / "_lock", patience=0, lease=0.5):
            assert warehouse.read(FACTS).isEmpty()


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_folder(spark):
    retained = Scratch(spark).save(spark.range(3))
    with Scratch(spark) as scratch:
        assert scratch.save(spark.range(5)).size == 5
        assert scratch.folder.uri.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not scratch.folder.exists() and get_shared_folder(spark).exists()
    assert retained.rows.count() == 3


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
