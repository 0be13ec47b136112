"""Test the output and idempotency of the maintenance jobs."""

from collections import Counter
from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.maintenance import jobs, repairs
from starloom.maintenance.compaction import compact_partitions
from starloom.maintenance.corrections import correct_facts
from starloom.maintenance.retention import expire_before
from starloom.maintenance.summary import refresh_summary, build_daily_summary
from starloom.operators.dimensions import new_members
from starloom.plans.batch import load_staged
from starloom.portable_sql import load_statement
from starloom.schema import (
    BANNER,
    CONTENT,
    DAILY_SUMMARY,
    DIM_BANNER,
    DIM_CONTENT,
    DIM_USER,
    FACTS,
    STAGING,
)
from starloom.sources.tables import read_table
from starloom.warehouse import catalog
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_facts_df,
    make_df,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.generate_tables())


@pytest.mark.parametrize(
    "repair", [jobs.repair_duplicate_facts, jobs.repair_dimensions]
)
def test_repair_is_idempotent(spark, folder, tmp_path, repair):
    first_run_df = repair(spark, folder, str(tmp_path))
    assert not first_run_df.filter("removed_rows > 0").isEmpty()
    assert_same_rows(
        repair(spark, str(tmp_path)), first_run_df.withColumn("removed_rows", F.lit(0))
    )


def test_repair_fails_if_output_tables_exist(spark, folder):
    with pytest.raises(Exception, match="already exists"):
        jobs.repair_duplicate_facts(spark, folder, folder)


def test_upsert_is_idempotent(spark, folder, tmp_path):
    first_run_df = jobs.upsert_content_attributes(spark, folder, str(tmp_path))
    merged_df = read_table(spark, str(tmp_path), DIM_CONTENT)
    second_run_df = repairs.upsert_members(
        read_table(spark, folder, STAGING), merged_df, CONTENT
    )
    assert_same_rows(
        second_run_df, first_run_df.withColumn("action", F.lit("unchanged"))
    )


def test_rekeyed_facts_join_to_banners_and_later_loads_generate_same_keys(
    spark, folder, tmp_path
):
    result_df = jobs.rekey_banners(spark, folder, str(tmp_path))
    banners_df, rekeyed_df = (
        read_table(spark, str(tmp_path), table) for table in (DIM_BANNER, FACTS)
    )
    assert banners_df.select("banner_sk").distinct().count() == banners_df.count()
    assert_same_rows(
        rekeyed_df.drop("banner_sk"), read_table(spark, folder, FACTS).drop("banner_sk")
    )
    assert (
        rekeyed_df.join(banners_df, "banner_sk").count()
        == result_df.filter("state = 'moved'").count()
    )
    staged_df = banners_df.withColumn("id", F.lit(1))
    reloaded_df = new_members(
        staged_df, make_df(spark, DIM_BANNER, []), BANNER, delimited_keys=True
    )
    assert_same_rows(reloaded_df, banners_df)


def test_summary_refresh_overwrites_only_partitions_with_new_facts(
    spark, warehouse, tmp_path
):
    def list_summary_files():
        partitions = (tmp_path / "warehouse" / "daily_summary.parquet").glob(
            "event_date=*"
        )
        return {
            partition.name.split("=")[1]: set(partition.iterdir())
            for partition in partitions
        }

    warehouse.append(
        FACTS,
        make_facts_df(
            spark, {"event_timestamp": at()}, {"event_timestamp": at(days=1)}, {}
        ),
    )
    refresh_summary(warehouse)
    files_before = list_summary_files()
    late_append = warehouse.append(
        FACTS,
        make_facts_df(
            spark, {"event_id": 7, "event_timestamp": at(5)}, {"event_id": 8}
        ),
    )
    refresh_summary(warehouse, late_append.days)
    assert [
        day for day, paths in list_summary_files().items() if paths == files_before[day]
    ] == ["2025-07-02"]
    assert to_sorted_tuples(warehouse.read(DAILY_SUMMARY)) == to_sorted_tuples(
        build_daily_summary(warehouse.facts_by_day())
    )


def list_fact_files_by_partition(tmp_path):
    partitions = (tmp_path / "warehouse" / "fact_events.parquet").glob("event_date=*")
    return {
        partition.name.split("=")[1]: set(partition.glob("*.parquet"))
        for partition in partitions
    }


def test_backfill_preserves_existing_time_keys(spark, tmp_path):
    timestamps_and_keys = [
        (at(), 20240229),
        (None, 20250701),
        (None, None),
        (at(days=3650), None),
    ]
    rows = [
        {"event_id": n, "event_timestamp": timestamp, "time_sk": key}
        for n, (timestamp, key) in enumerate(timestamps_and_keys)
    ]
    report_df = jobs.backfill_time_keys(
        spark, write_tables(tmp_path / "given", {FACTS: rows}), str(tmp_path / "filled")
    )
    written_df = read_table(spark, str(tmp_path / "filled"), FACTS).select(
        "event_id", "time_sk"
    )
    assert to_sorted_tuples(written_df) == [
        (0, 20240229),
        (1, 20250701),
        (2, None),
        (3, 20350629),
    ]
    assert to_sorted_tuples(
        report_df.filter("backfilled_rows > 0").select("time_sk", "backfilled_rows")
    ) == [(20350629, 1)]


def test_compaction_clusters_only_partitions_with_multiple_writes(
    spark, warehouse, tmp_path
):
    for start in range(3):
        rows = (
            {"event_timestamp": at() if n % 2 else None, "user_sk": n}
            for n in range(start, 900, 3)
        )
        warehouse.append(FACTS, make_facts_df(spark, *rows))
    warehouse.append(FACTS, make_facts_df(spark, {"event_timestamp": at(days=1)}))
    rows_before = to_sorted_tuples(warehouse.read(FACTS))
    files_before = list_fact_files_by_partition(tmp_path)

    total_bytes = sum(
        path.stat().st_size for paths in files_before.values() for path in paths
    )
    assert compact_partitions(warehouse, file_bytes=total_bytes // 4) == {
        date(2025, 7, 1),
        None,
    }
    files_after = list_fact_files_by_partition(tmp_path)
    assert (
        to_sorted_tuples(warehouse.read(FACTS)) == rows_before
        and files_after["2025-07-02"] == files_before["2025-07-02"]
    )
    user_keys_per_file = sorted(
        pq.read_table(path, columns=["user_sk"])["user_sk"].to_pylist()
        for path in files_after["2025-07-01"]
    )
    assert 1 < len(user_keys_per_file) < len(files_before["2025-07-01"])
    assert all(prev <= curr for prev, curr in pairwise(sum(user_keys_per_file, [])))
    assert (
        compact_partitions(warehouse) == set()
        and list_fact_files_by_partition(tmp_path) == files_after
    )


def test_compaction_distributes_small_partitions_across_tasks_and_splits_only_large_ones(
    spark, warehouse, tmp_path
):
    for start in range(2):
        small_partition_rows = (
            {"event_timestamp": at(days=day), "user_sk": start} for day in range(1, 13)
        )
        large_partition_rows = (
            {"event_timestamp": at(), "user_sk": n} for n in range(start, 20_000, 2)
        )
        warehouse.append(
            FACTS,
            make_facts_df(
                spark,
                *small_partition_rows,
                *large_partition_rows,
                {"event_timestamp": None},
            ),
        )
    rows_before = to_sorted_tuples(warehouse.read(FACTS))
    large_partition_bytes = sum(
        f.stat().st_size for f in list_fact_files_by_partition(tmp_path)["2025-07-01"]
    )

    assert (
        len(compact_partitions(warehouse, file_bytes=large_partition_bytes // 2 + 1))
        == 14
    )
    files_after = dict(list_fact_files_by_partition(tmp_path))
    assert to_sorted_tuples(warehouse.read(FACTS)) == rows_before
    assert (
        len(files_after.pop("2025-07-01")) == 2
        and [len(paths) for paths in files_after.values()] == [1] * 13
    )
    partitions_per_task = Counter(
        path.name.split("part-")[1][:5]
        for paths in files_after.values()
        for path in paths
    )
    assert max(partitions_per_task.values()) <= 2


def test_compaction_report_matches_sql(spark, folder, as_if_large):
    report_df = jobs.compact_fact_days(spark, folder)
    assert_matches_sql(
        spark,
        folder,
        report_df.drop("files_before", "files_after"),
        load_statement("writes_per_fact_day"),
    )
    assert report_df.filter("files_after <> if(compacted, 1, files_before)").isEmpty()


def test_correction_rewrites_only_source_and_target_partitions(
    spark, warehouse, tmp_path
):
    catalog.declare(warehouse, "corrected")
    warehouse.append(
        FACTS,
        make_facts_df(
            spark,
            {"event_timestamp": at(), "user_sk": 5},
            {"event_timestamp": at(days=1)},
        ),
    )
    files_before = list_fact_files_by_partition(tmp_path)
    timestamps_by_id = {1: "2025-07-09 00:00:00", 2: "malformed", 3: None}
    staged_df = make_df(
        spark,
        STAGING,
        [
            {"id": event_id, "issue_date": timestamp}
            for event_id, timestamp in timestamps_by_id.items()
        ],
    )
    assert to_sorted_tuples(
        correct_facts(warehouse, staged_df).select("event_id", "action")
    ) == [(1, "moved")]
    files_after = list_fact_files_by_partition(tmp_path)
    assert (
        set(files_after) == {"2025-07-02", "2025-07-09"}
        and files_after["2025-07-02"] == files_before["2025-07-02"]
    )
    catalog_df = spark.table("corrected.fact_events").select(
        "event_id", "time_sk", "user_sk"
    )
    assert to_sorted_tuples(catalog_df) == [(1, 20250709, 5), (2, None, None)]
    assert (
        correct_facts(warehouse, staged_df).isEmpty()
        and list_fact_files_by_partition(tmp_path) == files_after
    )


def test_expired_events_are_deleted_and_not_reloaded(spark, warehouse, tmp_path):
    timestamps = ["2025-05-31 23:59:59", "2025-06-01 00:00:00", None]
    rows = [
        {"id": n, "user_guid": f"u{n}", "issue_date": timestamp}
        for n, timestamp in enumerate(timestamps)
    ]
    staged_df = make_df(spark, STAGING, rows)
    load_staged(warehouse, staged_df)
    expected = {
        day: files
        for day, files in list_fact_files_by_partition(tmp_path).items()
        if day != "2025-05-31"
    }
    assert [expire_before(warehouse, date(2025, 6, 1)) for _ in range(2)] == [
        [date(2025, 5, 31)],
        [],
    ]
    assert list_fact_files_by_partition(tmp_path) == expected
    assert to_sorted_tuples(warehouse.read(DIM_USER).select("user_id")) == [
        ("u1",),
        ("u2",),
    ]
    assert load_staged(warehouse, staged_df).written["fact_events"] == 0
