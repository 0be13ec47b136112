"""Test the approximate jobs against exact results."""

import bisect
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.operators.frequent import find_frequent_values
from starloom.quality import id_summary
from starloom.quality.jobs import approx_hot_keys, approx_loaded_id_check
from starloom.reports.jobs import approx_banner_reach, approx_measure_quantiles
from starloom.schema import FACTS, RAW_EVENTS, STAGING
from tests import awkward
from tests.support import read_rows, to_sorted_tuples, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return str(data_dir / "sf0.1")
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.generate_tables())


def test_approx_reach_is_close_to_distinct_user_count(spark, folder):
    users_by_banner_period = defaultdict(set)
    for row in read_rows(folder, FACTS):
        if None not in (row["banner_sk"], row["user_sk"], row["event_timestamp"]):
            day = row["event_timestamp"].date().isoformat()
            for period in (day, day[:7], "all"):
                users_by_banner_period[row["banner_sk"], period].add(row["user_sk"])
    estimates = to_sorted_tuples(approx_banner_reach(spark, folder))
    assert sorted(row[:2] for row in estimates) == sorted(users_by_banner_period)
    for banner, period, reach in estimates:
        assert reach == pytest.approx(
            len(users_by_banner_period[banner, period]), rel=0.05, abs=2
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    values_by_group = defaultdict(list)
    for row in {repr(row): row for row in read_rows(folder, FACTS)}.values():
        is_finite = row["unit_value"] is not None and math.isfinite(row["unit_value"])
        if is_finite and row["unit_name"] in ("seconds", "pixels"):
            bisect.insort(
                values_by_group[row["banner_sk"], row["unit_name"]], row["unit_value"]
            )
    estimates = to_sorted_tuples(approx_measure_quantiles(spark, folder))
    assert len(estimates) == len(values_by_group)
    for banner, unit, value_count, *quantiles in estimates:
        values = values_by_group[banner, unit]
        assert value_count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect.bisect_left(values, value) + 1
            max_rank = bisect.bisect_right(values, value)
            tolerance = 0.005 * value_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * value_count
                <= max_rank + tolerance
            )


def test_all_hot_keys_are_reported_with_counts_within_tolerance(spark, folder):
    records = read_rows(folder, RAW_EVENTS)
    fields = ("user_guid", "ip", "url", "banner_id")
    exact_counts = Counter(
        (field, row[field])
        for row in records
        for field in fields
        if row[field] is not None
    )
    approx_counts = {
        (field, value): count
        for field, value, count in to_sorted_tuples(approx_hot_keys(spark, folder))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(records)
    } <= set(approx_counts)
    for key, count in approx_counts.items():
        assert exact_counts[key] >= 0.003 * len(records) and abs(
            count - exact_counts[key]
        ) <= 0.001 * len(records)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    values_df = spark.range(0, 400_000, numPartitions=5).select(
        F.when(id_col % 200 == 7, -1).otherwise(id_col).alias("v")
    )
    ((_, value, count),) = to_sorted_tuples(
        find_frequent_values(values_df, ["v"], 0.004)
    )
    assert value == -1 and count == pytest.approx(2000, abs=400)


def test_loaded_id_check_has_no_false_negatives(spark, folder):
    stored_ids = {row["event_id"] for row in read_rows(folder, FACTS)}
    staged_ids = {row["id"] for row in read_rows(folder, STAGING)} - {None}
    results = to_sorted_tuples(approx_loaded_id_check(spark, folder))
    flagged_ids = {event_id for event_id, maybe_loaded in results if maybe_loaded}
    assert sorted(event_id for event_id, _ in results) == sorted(staged_ids)
    assert {maybe_loaded for _, maybe_loaded in results} == {True, False}
    assert staged_ids & stored_ids <= flagged_ids
    assert len(flagged_ids - stored_ids) <= 0.01 * len(staged_ids - stored_ids) + 5


def test_bloom_filter_is_compact_with_low_false_positive_rate_for_random_ids(
    spark, tmp_path
):
    rng = random.Random(1)
    stored_df = spark.createDataFrame(
        [(rng.getrandbits(64) - 2**63,) for _ in range(50_000)], "event_id bigint"
    )
    id_summary.write_id_bloom_filter(stored_df.union(stored_df), str(tmp_path / "ids"))
    assert (
        sum(path.stat().st_size for path in (tmp_path / "ids").glob("*.parquet"))
        < 2.5 * 50_000
    )
    probed_df = id_summary.probe_id_bloom_filter(
        spark.range(50_000).toDF("event_id"), str(tmp_path / "ids")
    )
    assert probed_df.filter("maybe_loaded").count() < 0.005 * 50_000
