"""Tests for physical query plans and data skew handling."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from starloom.operators import joins, skew
from starloom.operators.dimensions import new_members
from starloom.operators.facts import exclude_loaded, new_facts, get_existing_ids
from starloom.operators.joins import skew_aware_join, find_hot_keys
from starloom.operators.picking import replicate_rows
from starloom.operators.timeline import compute_rolling_counts, with_running_total
from starloom.plans import batch
from starloom.portable_sql import load_statement
from starloom.registry import discover_jobs
from starloom.schema import FACTS, RAW_EVENTS, STAGING, USER
from starloom.sources.tables import read_table
from starloom.storage import Scratch
from starloom.streaming.events import join_clicks_to_impressions
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_facts_df,
    make_df,
    settings,
    write_tables,
)

JOBS = discover_jobs()
ITERATIVE_JOBS = ("rank_pages_by_journeys", "link_users_by_address")
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[1] in ("operators", "quality", "reports")
    and name not in ITERATIVE_JOBS
]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id)
    return spark.range(0, 30_000, numPartitions=64).withColumn("key", key)


def test_preprocessing_avoids_shuffles_and_python_udfs(spark, folder):
    assert not re.search(
        "Exchange|Python|Arrow",
        get_executed_plan(JOBS["preprocess_events"](spark, folder)),
    )


def test_single_rule_prunes_unused_columns(spark, folder):
    assert "ReadSchema: struct<id:string,city:string>" in get_executed_plan(
        JOBS["standardize_city"](spark, folder)
    )


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_avoids_cross_joins_single_partitions_and_row_udfs(
    spark, folder, as_if_large, name
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|BatchEvalPython",
        get_executed_plan(JOBS[name](spark, folder)),
    )


def test_top_pages_applies_group_limit_before_shuffle(spark, folder):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(JOBS["top_pages_per_category"](spark, folder)),
    )


def test_small_batch_uses_id_range_pushdown_and_broadcast_join(spark, data_dir):
    history_df = read_table(spark, str(data_dir / "sf0.1"), FACTS)
    staged_df = read_table(spark, str(data_dir / "sf0.01"), STAGING)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, conf):
        new_df = exclude_loaded(staged_df, history_df)
        (history_scan,) = [
            line
            for line in get_executed_plan(new_df).splitlines()
            if "FileScan parquet [event_id" in line
        ]
        assert (
            "ReadSchema: struct<event_id:bigint>" in history_scan
            and "GreaterThanOrEqual(event_id" in history_scan
        )
        assert "SortMergeJoin" not in get_executed_plan(new_df)
    assert_same_rows(new_df, exclude_loaded(staged_df, history_df))


def test_outlier_ids_do_not_prevent_history_pruning(spark):
    history_df = spark.range(10_000_000).toDF("event_id")
    staged_df = spark.range(9_999_990, 10_000_100).union(
        spark.createDataFrame([(12,), (None,), (2**62,)], "id bigint")
    )
    assert get_existing_ids(history_df, staged_df).count() < 200_000
    assert exclude_loaded(staged_df, history_df).count() == 101


def get_max_shuffle_rows(plan, column):
    """Return the maximum rows written by any shuffle above a scan of ``column`` in a completed query's plan."""
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    child_max = max(
        (get_max_shuffle_rows(child, column) for child in children), default=0
    )
    if (
        plan.nodeName() == "Exchange"
        and f"FileScan parquet [{column}" in plan.toString()
    ):
        return max(child_max, plan.metrics().apply("shuffleRecordsWritten").value())
    return child_max


def test_history_shuffle_size_scales_with_batch(spark, data_dir, as_if_large):
    history_df, staged_df = (
        read_table(spark, str(data_dir / "sf0.1"), table) for table in (FACTS, STAGING)
    )
    overlap_count = history_df.join(
        staged_df, history_df.event_id == staged_df.id, "left_semi"
    ).count()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        new_df = exclude_loaded(staged_df, history_df).select("id")
        new_rows = new_df.collect()
        assert (
            0
            < get_max_shuffle_rows(
                new_df._jdf.queryExecution().executedPlan(), "event_id"
            )
            < overlap_count + 1500
        )
    expected_df = staged_df.filter("id IS NOT NULL").join(
        history_df, history_df.event_id == staged_df.id, "left_anti"
    )
    assert_same_rows(new_rows, expected_df.select("id"))


@pytest.mark.parametrize("staged_rows", [1400, 5000])
def test_anti_join_is_correct_when_prefilter_is_saturated_or_skipped(
    spark, as_if_large, monkeypatch, staged_rows
):
    monkeypatch.setattr(joins, "_MOST_FILTER_ROWS", 1)
    new_df = joins.anti_join_existing(
        spark.range(staged_rows), spark.range(0, 20_000, 2), ["id"]
    )
    assert ("Broadcast" in get_executed_plan(new_df)) == (staged_rows == 1400)
    assert_same_rows(new_df, spark.range(1, staged_rows, 2))


@pytest.mark.parametrize(
    "name", ["load_event_batch", "load_batches_in_order", "run_feed_loads"]
)
def test_load_profiles_keys_in_one_pass(
    spark, data_dir, as_if_large, monkeypatch, name
):
    calls, original_measure = [], skew._measure
    monkeypatch.setattr(
        skew,
        "_measure",
        lambda df, keys: calls.append(keys) or original_measure(df, keys),
    )
    JOBS[name](spark, str(data_dir / "sf0.001"))
    assert len(calls) == 1


def test_salt_count_scales_with_key_size_regardless_of_share(spark, as_if_large):
    key = F.expr("CASE WHEN id < 64000 THEN -1 WHEN id < 64150 THEN -2 ELSE id END")
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        salt_counts = skew.get_key_profile(
            spark.range(200_000).select(key.alias("key")), ["key"]
        ).hot()
    assert sorted(salt_counts.values()) == [4, 2000]


def test_frequent_key_that_fits_one_partition_is_not_salted(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "120k"}):
        assert find_hot_keys(skewed, ["key"]) == []


@pytest.mark.parametrize(
    "crowd, single", [("click", "impression"), ("impression", "click")]
)
def test_click_join_spreads_skewed_time_bucket_across_partitions(
    spark, as_if_large, crowd, single
):
    base_event = {"user_sk": 1, "banner_sk": 1, "event_timestamp": at()}
    facts_df = make_facts_df(
        spark,
        base_event | {"event_name": single},
        *[base_event | {"event_name": crowd}] * 2000,
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        partition_counts = (
            join_clicks_to_impressions(facts_df, facts_df, timedelta(minutes=30))
            .groupBy(F.spark_partition_id())
            .count()
        )
        max_count, total = partition_counts.agg(F.max("count"), F.sum("count")).first()
    assert total == 2000 and max_count < 500


def test_running_totals_and_row_replication_are_correct_across_partitions(
    spark, as_if_large
):
    with Scratch(spark) as scratch:
        totals_df = with_running_total(
            spark.range(1000), ["id"], "id", "total", scratch
        )
        assert_same_rows(totals_df, [(n, n * (n + 1) // 2) for n in range(1000)])
    replicated_df = replicate_rows(
        spark.createDataFrame([(0,), (1,), (200_000,)], "times bigint"), "times"
    )
    counts_df = replicated_df.groupBy("times").agg(
        F.count("*"), F.count_distinct("copy"), F.max("copy")
    )
    assert_same_rows(counts_df, [(1, 1, 1, 0), (200_000, 200_000, 200_000, 199_999)])


def test_validated_files_are_read_without_python_udfs(spark, folder):
    plan = get_executed_plan(JOBS["ingest_json_batches"](spark, folder))
    assert not re.search("Python|Arrow", plan) and plan.count("from_json") == 1


def test_skips_hot_key_detection_for_small_inputs(skewed):
    assert find_hot_keys(skewed, ["key"]) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_spreads_hot_keys_and_preserves_join_results(
    spark, skewed, as_if_large, how
):
    right_df = spark.range(0, 30_000).select(
        (F.col("id") / 2).cast("bigint").alias("key"), F.col("id").alias("found")
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        unsalted_df = skewed.join(right_df, ["key"], how)
        salted_df = skew_aware_join(skewed, right_df, ["key"], how)
        assert_same_rows(salted_df, unsalted_df)
        partition_counts = (
            df.groupBy(F.spark_partition_id()).count()
            for df in (unsalted_df, salted_df)
        )
        max_counts = [
            counts_df.agg(F.max("count")).first()[0] for counts_df in partition_counts
        ]
    assert max_counts[0] >= 10_000 and max_counts[1] < max_counts[0] / 4


def test_attribution_spreads_simultaneous_clicks_by_one_user_across_partitions(
    spark, tmp_path, as_if_large
):
    base_event = {"user_sk": 1, "banner_sk": 1, "event_timestamp": at()}
    rows = [
        base_event | {"event_id": event_id, "event_name": "click"}
        for event_id in range(2000)
    ]
    rows += [
        base_event
        | {"event_id": -1, "event_name": "impression", "event_timestamp": at(-30)}
    ]
    folder = write_tables(tmp_path, {FACTS: rows})
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        attributed_df = JOBS["click_attribution"](spark, folder)
        assert_matches_sql(
            spark, folder, attributed_df, load_statement("click_attribution")
        )
        partition_counts = attributed_df.groupBy(F.spark_partition_id()).agg(
            F.count("impression_id").alias("clicks")
        )
        assert partition_counts.agg(F.max("clicks")).first()[0] < 500


def test_location_history_of_flapping_ip_is_versioned_across_partitions(
    spark, tmp_path, as_if_large
):
    cities = [
        ("a", "a", "b", None, None)[i * i % 7 % 5] if i < 300 else "c"
        for i in range(600)
    ]
    rows = [
        {
            "batch_id": 1,
            "ip": "192.0.2.1",
            "city": city,
            "issue_date": f"2025-07-01 10:00:00.{i:06}",
        }
        for i, city in enumerate([*cities, "a"])
    ]
    folder = write_tables(tmp_path, {RAW_EVENTS: rows})
    history_df = JOBS["track_location_history"](spark, folder)
    assert_matches_sql(
        spark, folder, history_df, load_statement("track_location_history")
    )


def test_rolling_counts_are_correct_across_time_buckets_and_partitions(
    spark, as_if_large
):
    offsets = [i * i % 400 - 200 for i in range(900)] + [3599, 3659, 3660, 9000]
    clicks_df = spark.createDataFrame(
        [(1, at(seconds=offset)) for offset in offsets],
        "key int, event_timestamp timestamp",
    )
    expected = [
        (1, at(seconds=end), sum(end - 60 <= offset <= end for offset in offsets))
        for end in set(offsets)
    ]
    assert_same_rows(
        compute_rolling_counts(clicks_df, "key", timedelta(seconds=60)), expected
    )


def test_single_batch_skips_cross_batch_deduplication(spark, warehouse, as_if_large):
    staged_df = make_df(
        spark, STAGING, [{"id": event_id} for event_id in (1, 2, 2, None)]
    ).withColumn("batch", F.lit(7))
    new_df = new_facts(
        staged_df,
        warehouse.lookup_tables() | {FACTS: make_facts_df(spark, {"event_id": 1})},
        batch="batch",
    )
    assert "min(" not in get_executed_plan(new_df)
    assert_same_rows(new_df.select("batch", "event_id"), [(7, 2), (7, 2)])


def test_batches_stored_in_arrival_order_are_each_read_in_parallel(spark, as_if_large):
    ordered_df = spark.range(0, 400_000, numPartitions=2).selectExpr(
        "id DIV 200000 AS batch_id", "id"
    )
    with Scratch(spark) as scratch:
        records_df = scratch.save(
            ordered_df.withColumn("url", F.sha2(F.col("id").cast("string"), 256))
        ).rows
        batches = dict(batch.iter_batches(records_df, "batch_id", scratch))
        assert list(batches) == [0, 1]
        for batch_id, batch_df in batches.items():
            checksum = [F.count("*"), F.bit_xor(F.xxhash64("*"))]
            assert_same_rows(
                batch_df.agg(*checksum),
                records_df.filter(F.col("batch_id") == batch_id).agg(*checksum),
            )
            num_partitions = batch_df.select(F.spark_partition_id()).distinct().count()
            assert num_partitions >= min(3, spark.sparkContext.defaultParallelism // 2)


def test_well_distributed_batches_are_not_rewritten(spark, as_if_large):
    interleaved_df = spark.range(10_000).withColumn("batch_id", F.col("id") % 2)
    with Scratch(spark) as scratch:
        sizes = [
            (batch_id, df.count())
            for batch_id, df in batch.iter_batches(interleaved_df, "batch_id", scratch)
        ]
        assert sizes == [(0, 5000), (1, 5000)] and not scratch.folder.exists()


def test_new_members_scans_batch_once_when_dimension_is_smaller(spark, as_if_large):
    staged_df = spark.range(9000).selectExpr(
        "id", "string(CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END) user_guid"
    )
    existing_df = spark.range(100).selectExpr("string(nullif(id % 40, 0)) AS user_id")
    members_df = new_members(staged_df, existing_df, USER)
    assert get_executed_plan(members_df).count("Range (0, 9000") == 1
    assert_same_rows(
        members_df.select("user_id"),
        [(str(user_id),) for user_id in (0, *range(40, 50))],
    )


def test_anti_join_skips_prefilter_when_existing_side_is_smaller(spark, as_if_large):
    new_df = joins.anti_join_existing(
        spark.range(5000), spark.range(0, 5000, 2), ["id"]
    )
    assert "Broadcast" not in get_executed_plan(new_df)
    assert_same_rows(new_df, spark.range(1, 5000, 2))


def test_load_prunes_large_history_to_overlapping_ids(
    spark, warehouse, as_if_large, monkeypatch
):
    warehouse.append(FACTS, spark.range(0, 40_000, 2).toDF("event_id").to(FACTS.schema))
    history_counts = []

    def spy_new_facts(staged_df, tables, **kwargs):
        history_counts.append(tables[FACTS].count())
        return new_facts(staged_df, tables, **kwargs)

    monkeypatch.setattr(batch, "new_facts", spy_new_facts)
    records_df = make_df(
        spark,
        RAW_EVENTS,
        [{"id": raw_id} for raw_id in ("0", "0", "7", "7", "39998", "40000", None)],
    )
    assert batch.load_batch(warehouse, records_df.coalesce(1)).written[FACTS.name] == 3
    assert 2 <= history_counts[0] < 100
    inserted_df = warehouse.read(FACTS).filter("event_id % 2 = 1 OR event_id >= 40000")
    assert_same_rows(inserted_df.select("event_id"), [(7,), (7,), (40_000,)])
