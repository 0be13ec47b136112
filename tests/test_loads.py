"""End-to-end load tests. All records, malformed files and failures are synthetic."""

import json
from contextlib import suppress
from datetime import date

import pytest
from pyspark.sql import functions as F

from starloom.plans import jobs
from starloom.plans.backlog import load_backlog
from starloom.plans.batch import load_batch, load_json_folder, load_staged
from starloom.plans.failures import failed_runs
from starloom.plans.feed import load_feed
from starloom.plans.steps import LENIENT, STRICT, LoadError, LoadOptions
from starloom.schema import (
    DIM_BANNER,
    DIM_CONTENT,
    DIM_LOCATION,
    FACTS,
    FEED_RESPONSES,
    LOADED_TABLES,
    QUARANTINE,
    RAW_EVENTS,
    STAGING,
)
from starloom.sources.feed import build_feed_requests, replay
from starloom.sources.tables import read_table
from starloom.storage import Scratch, get_shared_folder
from starloom.warehouse.store import Warehouse
from tests import awkward
from tests.support import assert_same_rows, at, make_df, to_sorted_tuples, write_tables

UNIQUE_KEY_OPTIONS = LoadOptions(unique_keys=True)
FIELDS = (
    "id",
    "event",
    "banner_id",
    "user_guid",
    "ip",
    "city",
    "url",
    "sentiment",
    "issue_date",
)
FIRST_BATCH = [
    (
        "1",
        "dwell",
        "promo_300x600",
        "u1",
        "192.0.2.1",
        "nyc",
        "/a",
        "0.5",
        "2025-08-01 10:00:00",
    ),
    (
        "2",
        "scroll",
        "promo",
        "u1",
        "192.0.2.1",
        "New York",
        "/a",
        "0.5",
        "2025-08-02 10:00:00.5",
    ),
    (
        "3",
        "click",
        "promo_300x600",
        "u2",
        "192.0.2.2",
        "london",
        "/b",
        "x",
        "2025-08-03 23:59:59.999999",
    ),
    (
        "4",
        "click",
        "promo_300x600",
        "u2",
        "192.0.2.2",
        "leeds",
        "/b",
        "x",
        "2019-12-31 23:59:59",
    ),
    ("5",),
    ("5",),
    ("abc", "click", "solo_1x1", "u3"),
]
SECOND_BATCH = [
    (
        "1",
        "dwell",
        "promo_300x600",
        "u1",
        "192.0.2.1",
        "sao paulo",
        "/a",
        "-0.9",
        "2025-08-09 10:00:00",
    ),
    (
        "6",
        "click",
        "promo_728x90",
        "u4",
        "192.0.2.2",
        "york",
        "/a",
        "-0.9",
        "2025-07-01 00:00:00",
    ),
]
BATCH_WITH_INVALID_TIMESTAMP = [
    *SECOND_BATCH,
    ("7", "click", None, "u5", None, None, None, None, "yesterday"),
]


def records(spark, rows):
    return make_df(spark, RAW_EVENTS, (dict(zip(FIELDS, row)) for row in rows))


def sizes(warehouse):
    return [warehouse.read(table).count() for table in (STAGING, *LOADED_TABLES)]


@pytest.mark.parametrize(
    ("options", "after_first", "after_second", "cities"),
    [
        (
            LENIENT,
            [7, 3, 3, 3, 2, 8],
            [2, 4, 3, 4, 2, 10],
            ["Leeds", "London", "New York"],
        ),
        (
            UNIQUE_KEY_OPTIONS,
            [7, 3, 2, 3, 2, 5],
            [2, 4, 2, 4, 2, 6],
            ["London", "New York"],
        ),
    ],
)
def test_first_load_replay_overlap_and_empty_batch(
    spark, warehouse, options, after_first, after_second, cities
):
    report = load_batch(warehouse, records(spark, FIRST_BATCH), options)
    assert sizes(warehouse) == after_first == list(report.written.values())[:6]
    assert report.days == {
        None,
        date(2019, 12, 31),
        *(date(2025, 8, day) for day in (1, 2, 3)),
    }

    assert list(
        load_batch(warehouse, records(spark, FIRST_BATCH), options).written.values()
    ) == [7, 0, 0, 0, 0, 0, 0]
    load_batch(warehouse, records(spark, SECOND_BATCH), options)
    assert load_batch(warehouse, records(spark, []), options).read == 0
    assert sizes(warehouse) == after_second

    assert to_sorted_tuples(warehouse.read(DIM_LOCATION).select("city")) == [
        (city,) for city in cities
    ]
    assert to_sorted_tuples(warehouse.read(DIM_CONTENT).select("url", "sentiment")) == [
        ("/a", 0.5),
        ("/b", None),
    ]
    fact_keys_df = (
        warehouse.read(FACTS)
        .select("event_id", "time_sk", F.isnotnull("banner_sk"))
        .distinct()
    )
    assert to_sorted_tuples(fact_keys_df) == [
        (1, 20250801, True),
        (2, 20250802, True),
        (3, 20250803, True),
        (4, None, True),
        (5, None, False),
        (6, 20250701, True),
    ]


def test_failed_strict_load_keeps_dimension_rows_and_resumes_from_staging(
    spark, warehouse
):
    with pytest.raises(
        LoadError, match="fact_events: event 7 has the malformed time 'yesterday'"
    ) as exc_info:
        load_batch(warehouse, records(spark, BATCH_WITH_INVALID_TIMESTAMP), STRICT)
    assert exc_info.value.written["dim_user"] == 3
    assert sizes(warehouse) == [3, 3, 2, 2, 1, 0]

    report = load_staged(Warehouse(spark, warehouse.location))
    assert {name: count for name, count in report.written.items() if count} == {
        "fact_events": 2
    }
    assert to_sorted_tuples(
        warehouse.read(QUARANTINE).select("id", "user_guid", "verdict")
    ) == [(7, "u5", "bad_timestamp")]


def test_load_stops_at_first_failed_table(spark, warehouse):
    class DiskFullWarehouse(Warehouse):
        def append(self, table, rows):
            if table is DIM_BANNER:
                raise OSError("no space left")
            return super().append(table, rows)

    with pytest.raises(LoadError) as exc_info:
        load_batch(
            DiskFullWarehouse(spark, warehouse.location), records(spark, FIRST_BATCH)
        )
    assert exc_info.value.step == "dim_banner"
    assert sizes(warehouse) == [7, 3, 3, 0, 0, 0]
    load_batch(warehouse, records(spark, FIRST_BATCH))
    assert sizes(warehouse) == [7, 3, 3, 3, 2, 8]


@pytest.mark.parametrize(("delimited", "keys"), [(False, 1), (True, 2)])
def test_concatenated_banner_keys_collide_unless_delimited(
    spark, warehouse, delimited, keys
):
    batch_df = records(
        spark, [("1", "click", "ad1_20x600"), ("2", "click", "ad_120x600")]
    )
    load_batch(warehouse, batch_df, LoadOptions(delimited_keys=delimited))
    assert warehouse.read(DIM_BANNER).count() == 2
    assert warehouse.read(FACTS).select("banner_sk").distinct().count() == keys


def test_existing_and_new_members_stay_distinct_on_surrogate_key_collision(
    spark, tmp_path
):
    staged_rows = [
        {"id": host, "ip": f"192.0.2.{host}", "city": "Leeds", "unit_name": "count"}
        for host in (1, 2)
    ]
    new_location_sk = 7075471987626091704
    existing_rows = [{"location_sk": new_location_sk, "ip_address": "192.0.2.2"}]
    loaded_df = jobs.load_with_unique_keys(
        spark,
        write_tables(tmp_path, {STAGING: staged_rows, DIM_LOCATION: existing_rows}),
    )
    assert to_sorted_tuples(loaded_df.select("location_sk").distinct()) == [
        (new_location_sk,)
    ]
    assert to_sorted_tuples(loaded_df.select("event_id", "city")) == [
        (1, "Leeds"),
        (2, None),
    ]


def test_missing_fields_are_null_and_unknown_fields_are_dropped(spark, warehouse):
    load_batch(
        warehouse,
        spark.createDataFrame(
            [(12, 1.5, "x")], "id bigint, amount double, surplus string"
        ),
    )
    staged_row = warehouse.read(STAGING).first().asDict()
    assert list(staged_row) == STAGING.columns
    non_null_fields = {
        name: value for name, value in staged_row.items() if value is not None
    }
    assert non_null_fields == {"id": 12, "unit_name": "count", "unit_value": 1.5}


@pytest.mark.parametrize(
    "options",
    [LENIENT, STRICT, UNIQUE_KEY_OPTIONS],
    ids=["lenient", "strict", "unique"],
)
def test_backlog_load_matches_sequential_batch_loads(spark, tmp_path, options):
    tables = awkward.generate_tables(seed=2)
    malformed_timestamps = awkward.MALFORMED_TIMESTAMPS
    base_rows = [
        row
        for row in tables[RAW_EVENTS]
        if row["batch_id"] == 2 or row["issue_date"] not in malformed_timestamps
    ]
    redelivered_rows = [
        {"batch_id": batch_id, "user_guid": "u9", "issue_date": "noon"}
        for batch_id in (-1, 2, 2, 10)
    ]
    folder = write_tables(tmp_path, tables | {RAW_EVENTS: base_rows + redelivered_rows})
    raw_df = read_table(spark, folder, RAW_EVENTS)
    sequential_warehouse = Warehouse.copy_of(spark, folder)
    backlog_warehouse = Warehouse.copy_of(spark, folder)
    expected = []
    for batch_id in (-1, 2, 10):
        counts_before = [
            sequential_warehouse.added(table).count() for table in LOADED_TABLES
        ]
        with suppress(LoadError):
            load_batch(
                sequential_warehouse,
                raw_df.filter(F.col("batch_id") == batch_id),
                options,
            )
        added_counts = [
            sequential_warehouse.added(table).count() - count
            for table, count in zip(LOADED_TABLES, counts_before)
        ]
        expected.append(
            (
                batch_id,
                options.strict and batch_id == 2,
                sequential_warehouse.read(STAGING).count(),
                *added_counts,
            )
        )

    with Scratch(spark) as scratch:
        assert_same_rows(
            load_backlog(
                backlog_warehouse, raw_df, "batch_id", scratch, options
            ).summary(),
            expected,
        )
    for table in (STAGING, *LOADED_TABLES, QUARANTINE):
        assert_same_rows(
            backlog_warehouse.read(table), sequential_warehouse.read(table)
        )


def test_overlapping_loads_match_serial_execution(spark, tmp_path):
    folder = write_tables(tmp_path, awkward.generate_tables())
    sequenced_df = read_table(spark, folder, RAW_EVENTS).withColumn(
        "turn", F.col("batch_id") == 10
    )
    with Scratch(spark) as scratch:
        plan = load_backlog(
            Warehouse.copy_of(spark, folder), sequenced_df, "turn", scratch
        )
        assert_same_rows(
            jobs.run_overlapping_loads(spark, folder),
            plan.inserts[FACTS].rows.drop("turn"),
        )


def test_each_feed_response_gets_its_own_run_status(spark, warehouse, tmp_path):
    bodies = [
        json.dumps([dict(zip(FIELDS, row)) for row in rows])
        for rows in (
            FIRST_BATCH,
            BATCH_WITH_INVALID_TIMESTAMP,
            FIRST_BATCH,
            SECOND_BATCH,
        )
    ]
    for i, body in enumerate([*bodies, "[]", "<html>"]):
        (tmp_path / str(i)).write_text(body)
    ordered_requests_df = build_feed_requests(
        spark, [(tmp_path / str(i)).as_uri() for i in range(7)]
    ).coalesce(1)
    assert to_sorted_tuples(load_feed(warehouse, ordered_requests_df)) == [
        (1, "loaded", 7, 3, 3, 3, 2, 8),
        (2, "transform_error", 3, 2, 0, 1, 0, 0),
        (3, "loaded", 7, 0, 0, 0, 0, 0),
        (4, "loaded", 2, 0, 0, 0, 0, 2),
        (5, "empty", 0, 0, 0, 0, 0, 0),
        (6, "bad_payload", 0, 0, 0, 0, 0, 0),
        (7, "fetch_error", 0, 0, 0, 0, 0, 0),
    ]
    assert sizes(warehouse) == [2, 5, 3, 4, 2, 10]
    load_feed(warehouse, ordered_requests_df.filter("response_id > 4"))
    assert sizes(warehouse) == [2, 5, 3, 4, 2, 10]


def test_failed_runs_are_logged_once_with_response_body_and_lost_event_count(
    spark, warehouse
):
    malformed_records = [{"issue_date": "never"}, {"id": 1, "issue_date": " noon"}]
    rejected_body = json.dumps(
        [*malformed_records, {"id": "2.0"}, {"id": 2}, {"id": 3}]
    )
    responses = [
        (None, None),
        (503, "[]"),
        (200, " \n"),
        (200, "[1]"),
        (200, "[{"),
        (200, rejected_body),
        (200, '[{"id": 3}]'),
    ]
    rows = [
        dict(zip(FEED_RESPONSES.columns, (n, at(n), *response)))
        for n, response in enumerate(responses)
    ]
    for _ in range(2):
        load_feed(warehouse, make_df(spark, FEED_RESPONSES, rows), transport=replay)
    failures_df = failed_runs(warehouse)
    assert to_sorted_tuples(
        failures_df.select(
            "response_id", "stage", "cause", "body", "bad_value", "lost_events"
        )
    ) == [
        (0, "fetch", "timeout", None, None, None),
        (1, "fetch", "server_error", b"[]", None, None),
        (2, "parse", "no_body", b" \n", None, None),
        (3, "parse", "wrong_shape", b"[1]", None, None),
        (4, "parse", "invalid_json", b"[{", None, None),
        (5, "load facts", "bad_timestamp", rejected_body.encode(), " noon", 2),
    ]
    assert failures_df.filter("error IS NULL").isEmpty()


def test_backlog_job_keeps_only_the_scratch_table_backing_its_result(spark, tmp_path):
    def list_scratch_tables():
        return set(get_shared_folder(spark).matching("*/table-*"))

    tables_before = list_scratch_tables()
    jobs.load_batches_in_order(spark, write_tables(tmp_path, awkward.generate_tables()))
    assert len(list_scratch_tables() - tables_before) == 1


def test_malformed_file_fails_batch_and_leaves_warehouse_unchanged(
    spark, warehouse, tmp_path
):
    load_batch(warehouse, records(spark, SECOND_BATCH))
    counts_before = sizes(warehouse)
    (tmp_path / "files").mkdir()
    for event_id in range(40):
        (tmp_path / "files" / f"{event_id}.json").write_text(
            json.dumps([{"id": event_id}] * 9)
        )
    (tmp_path / "files" / "cut.json").write_text("[{")
    with pytest.raises(LoadError, match="cut.json"):
        load_json_folder(warehouse, str(tmp_path / "files"))
    assert sizes(warehouse) == counts_before


def test_load_leaves_session_config_unchanged(spark, warehouse):
    conf_before = spark.conf.getAll
    load_batch(warehouse, records(spark, FIRST_BATCH))
    assert spark.conf.getAll == conf_before
