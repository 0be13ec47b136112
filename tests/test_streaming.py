"""Tests for streaming jobs with incremental input, restarts and micro-batch replays.

The malformed files and failures are synthetic.
"""

import json
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.portable_sql import load_statement
from starloom.schema import DIM_BANNER, DIM_USER, FACTS, QUARANTINE, STAGING
from starloom.sources.feed import build_feed_requests
from starloom.storage import StoragePath
from starloom.streaming import jobs, landing, polling, sinks
from starloom.warehouse.store import Warehouse
from tests import awkward
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    make_facts_df,
    to_sorted_tuples,
    write_tables,
)


def remove_last_checkpoint_commit(checkpoint):
    """Simulate a crash after a micro-batch writes its output but before it is committed to the checkpoint."""
    commits_dir = checkpoint / "stream" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_incrementally_with_crash(spark, tmp_path, job, source_table, tables):
    """Write the source table in three chunks, running the job after each and simulating a crash after the second."""
    input_dir = tmp_path / "growing"
    source_dir = input_dir / f"{source_table.name}.parquet"
    source_dir.mkdir(parents=True)
    for static_table in set(tables) - {source_table}:
        pq.write_table(
            make_arrow_table(static_table, tables[static_table]),
            input_dir / f"{static_table.name}.parquet",
        )
    for chunk in range(3):
        pq.write_table(
            make_arrow_table(source_table, tables[source_table][chunk::3]),
            source_dir / f"{chunk}.parquet",
        )
        result_df = job(spark, str(input_dir), str(tmp_path / "output"))
        if chunk == 1:
            remove_last_checkpoint_commit(tmp_path / "output" / "_checkpoint")
    return result_df


def make_failing_warehouse(warehouse, failing_table):
    class FailingWarehouse(Warehouse):
        def append(self, table, rows):
            if table is failing_table:
                raise OSError("power cut")
            return super().append(table, rows)

    return FailingWarehouse(warehouse.spark, warehouse.location)


def write_landing_file(folder, name, *ids, **fields):
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(
        json.dumps(
            [{"id": n, "user_guid": f"u{n}", "banner_id": "a", **fields} for n in ids]
        )
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_banner_hourly,
        jobs.stream_category_activity,
        jobs.stream_user_sessions,
        jobs.stream_click_matches,
    ],
)
def test_incremental_results_match_batch_sql_despite_late_data_and_restarts(
    spark, tmp_path, as_if_large, job
):
    tables = awkward.generate_tables(seed=3)
    result_df = run_incrementally_with_crash(spark, tmp_path, job, FACTS, tables)
    assert_matches_sql(
        spark,
        write_tables(tmp_path / "whole", tables),
        result_df,
        load_statement(job.__name__),
    )


def test_new_events_are_emitted_exactly_once_and_unmodified(spark, tmp_path):
    tables = awkward.generate_tables(seed=3)
    emitted = to_sorted_tuples(
        run_incrementally_with_crash(
            spark, tmp_path, jobs.stream_new_events, STAGING, tables
        )
    )
    new_ids = (
        {row["id"] for row in tables[STAGING]}
        - {row["event_id"] for row in tables[FACTS]}
        - {None}
    )
    assert sorted(row[0] for row in emitted) == sorted(new_ids)
    columns = ("id", "event", "user_guid", "url", "issue_date", "unit_value")
    assert set(emitted) <= {
        tuple(row[name] for name in columns) for row in tables[STAGING]
    }


def test_late_arriving_fact_merges_two_sessions(spark, warehouse, tmp_path):
    def append_and_sessionize(*minutes):
        warehouse.append(
            FACTS,
            make_facts_df(
                spark,
                *({"user_sk": 1, "event_timestamp": at(minute)} for minute in minutes),
            ),
        )
        return to_sorted_tuples(
            jobs.stream_user_sessions(
                spark, warehouse.location, str(tmp_path / "sessions")
            )
        )

    assert append_and_sessionize(-30, 30) == [
        (1, at(-30), at(-30), 1),
        (1, at(30), at(30), 1),
    ]
    assert append_and_sessionize(0) == [(1, at(-30), at(30), 3)]
    assert append_and_sessionize(0) == [(1, at(-30), at(30), 3)]


def test_sink_rewrites_only_changed_partitions_and_recovers_partition_emptied_by_crash(
    spark, tmp_path
):
    def open_table():
        return sinks.DayTable(
            StoragePath(spark, str(tmp_path)),
            "moment timestamp, total bigint",
            ["moment"],
        )

    def make_counts_df(*days):
        return spark.createDataFrame(
            [(at(days=day), 1) for day in days], "moment timestamp, total bigint"
        )

    open_table().add(make_counts_df(0, 1), 0)
    first_day_files = set((tmp_path / "event_date=2025-07-01").iterdir())
    open_table().add(make_counts_df(1), 1)
    for path in (tmp_path / "event_date=2025-07-02").iterdir():
        path.unlink()
    open_table().add(make_counts_df(1), 1)
    assert to_sorted_tuples(open_table().read()) == [(at(), 1), (at(days=1), 2)]
    assert set((tmp_path / "event_date=2025-07-01").iterdir()) == first_day_files


@pytest.mark.parametrize(
    "stop", [DIM_USER, DIM_BANNER, FACTS], ids=lambda table: table.name
)
def test_landing_stream_loads_exactly_once_after_write_failure(
    spark, warehouse, tmp_path, stop
):
    folder = tmp_path / "landing"
    checkpoint = str(tmp_path / "checkpoint")
    write_landing_file(folder, "01/a.json", 1, 2)
    write_landing_file(folder, "01/b.json", 2)
    write_landing_file(folder, "01/c.json", 9, issue_date="soon")
    with pytest.raises(StreamingQueryException, match="power cut"):
        landing.load_landed_batches(
            make_failing_warehouse(warehouse, stop), str(folder), checkpoint
        )

    write_landing_file(folder, "02.json", 2, 3)
    write_landing_file(folder, "03.json", 3, 4)
    (folder / "04.json").write_text("[{")
    landing.load_landed_batches(warehouse, str(folder), checkpoint)
    assert to_sorted_tuples(warehouse.read(FACTS).select("event_id")) == [
        (1,),
        (2,),
        (2,),
        (3,),
        (4,),
    ]
    assert to_sorted_tuples(warehouse.read(STAGING).select("id")) == [(3,), (4,)]
    assert to_sorted_tuples(warehouse.read(QUARANTINE).select("id")) == [(9,)]
    journal_df = landing.get_load_journal(spark, checkpoint).read()
    assert to_sorted_tuples(
        journal_df.select("batch", "records", "dim_user", "dim_banner", "fact_events")
    ) == [
        ("01", 4, 3, 1, 3),
        ("02.json", 2, 1, 0, 1),
        ("03.json", 2, 1, 0, 1),
    ]
    inserts_df = landing.compute_inserts_per_load(spark, checkpoint).filter(
        "table_name IN ('dim_user', 'fact_events')"
    )
    assert [row[2:] for row in to_sorted_tuples(inserts_df)] == [
        (3, 3),
        (3, 3),
        (2, 5),
        (2, 5),
    ]
    assert to_sorted_tuples(
        landing.get_unreadable_files_log(spark, checkpoint).read()
    ) == [("04.json",)]


def test_insert_counts_reflect_stored_rows_not_planned_rows(spark, warehouse, tmp_path):
    class DuplicatingWarehouse(Warehouse):
        def append(self, table, rows):
            return super().append(table, rows.union(rows) if table is FACTS else rows)

    write_landing_file(tmp_path / "landing", "01.json", 1, 2)
    landing.load_landed_batches(
        DuplicatingWarehouse(spark, warehouse.location),
        str(tmp_path / "landing"),
        str(tmp_path / "state"),
    )
    inserts_df = landing.compute_inserts_per_load(
        spark, str(tmp_path / "state")
    ).filter("table_name = 'fact_events'")
    assert to_sorted_tuples(inserts_df) == [("01.json", "fact_events", 4, 4)]


def test_file_is_archived_only_after_its_facts_are_written(
    spark, warehouse, tmp_path, monkeypatch
):
    inbox, checkpoint, archive, rejected = (
        str(tmp_path / name) for name in ("in", "state", "archive", "rejected")
    )
    write_landing_file(tmp_path / "in", "01.json", 1, 2)
    write_landing_file(tmp_path / "in", "02.json", 2, 3)
    (tmp_path / "in" / "03.json").write_text("[{")
    original_move = landing.move_documents

    def run_load(target_warehouse):
        landing.load_landed_batches(
            target_warehouse, inbox, checkpoint, archive=archive, rejected=rejected
        )

    def move_one_and_fail(files_df, source, destination):
        original_move(files_df.filter("file = '02.json'"), source, destination)
        raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        run_load(make_failing_warehouse(warehouse, FACTS))
    assert len(list((tmp_path / "in").iterdir())) == 3
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patcher.setattr(landing, "move_documents", move_one_and_fail)
        run_load(warehouse)
    run_load(warehouse)
    assert not list((tmp_path / "in").iterdir())
    assert to_sorted_tuples(warehouse.read(FACTS).select("event_id")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert to_sorted_tuples(warehouse.read(STAGING).select("id")) == [(2,), (3,)]
    assert to_sorted_tuples(
        landing.list_loaded_files(spark, checkpoint, archive, rejected).drop(
            "size_bytes"
        )
    ) == [
        ("01.json", "archive", 2, 3, 2),
        ("02.json", "archive", 2, 1, 1),
        ("03.json", "rejected", 0, 0, 0),
    ]


@pytest.mark.parametrize(
    "job",
    [jobs.stream_banner_hourly, jobs.stream_user_sessions, jobs.stream_click_matches],
)
def test_trigger_reads_only_affected_date_partitions_and_uses_no_state_store(
    spark, warehouse, tmp_path, job
):
    def append_and_run(day):
        base_event = {
            "user_sk": 1,
            "banner_sk": 1,
            "event_timestamp": at(600, days=day),
        }
        warehouse.append(
            FACTS,
            make_facts_df(
                spark,
                base_event | {"event_name": "impression"},
                base_event | {"event_name": "click"},
            ),
        )
        return job(spark, warehouse.location, str(tmp_path / "output"))

    append_and_run(0)
    original_files = {
        path: path.read_bytes() for path in (tmp_path / "output").rglob("*.parquet")
    }
    for path, content in original_files.items():
        # Corrupt the first day's files so that the stream fails if it reads any of them.
        path.write_bytes(bytes(len(content)))
    result_df = append_and_run(1)
    for path, content in original_files.items():
        path.write_bytes(content)
    assert (
        result_df.count() == 2
        and not (tmp_path / "output" / "_checkpoint" / "stream" / "state").exists()
    )


def test_archiving_finishes_pending_moves_after_restart(spark, tmp_path, monkeypatch):
    folder = tmp_path / "landing"
    target = tmp_path / "target"
    duplicate_body = '[{"id": 1}, {"id": 1}]'
    bodies = {
        "a.json": duplicate_body,
        "twin.json": duplicate_body,
        "none.json": "{}",
        "cut.json": "[{",
    }
    folder.mkdir()
    for name, body in bodies.items():
        (folder / name).write_text(body)
    original_move = landing.move_documents

    def fail_on_move_to_rejected(files_df, source, destination):
        if destination.endswith("rejected"):
            raise OSError("power cut")
        original_move(files_df, source, destination)

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patcher.setattr(landing, "move_documents", fail_on_move_to_rejected)
        landing.archive_files(spark, str(folder), str(target))
    assert [path.name for path in folder.iterdir()] == ["cut.json"]

    landing.archive_files(spark, str(folder), str(target))
    assert not list(folder.iterdir())
    assert {path.name: path.read_text() for path in target.glob("*/*.json")} == bodies
    assert to_sorted_tuples(landing.build_archive_inventory(spark, str(target))) == [
        ("a.json", "archive", 2, 22),
        ("cut.json", "rejected", 0, 2),
        ("none.json", "archive", 0, 2),
        ("twin.json", "archive", 2, 22),
    ]


def test_archiving_rejects_zero_byte_files_and_ignores_markers(spark, tmp_path):
    folder = tmp_path / "landing"
    target = tmp_path / "target"
    (folder / "batch").mkdir(parents=True)
    (folder / "batch" / "full.json").write_text("[]")
    markers = ["batch/_SUCCESS", ".unfinished", "next.json._COPYING_"]
    for new_files in (["batch/no bytes.json", *markers], ["alone.json"]):
        for name in new_files:
            (folder / name).touch()
        landing.archive_files(spark, str(folder), str(target))
    assert {path for path in folder.rglob("*") if path.is_file()} == {
        folder / name for name in markers
    }
    assert to_sorted_tuples(landing.build_archive_inventory(spark, str(target))) == [
        ("alone.json", "rejected", 0, 0),
        ("batch/full.json", "archive", 0, 2),
        ("batch/no bytes.json", "rejected", 0, 0),
    ]


def test_zero_byte_file_loads_no_rows_and_is_reported_as_rejected(
    spark, warehouse, tmp_path
):
    inbox, checkpoint, archive, rejected = (
        str(tmp_path / name) for name in ("in", "state", "archive", "rejected")
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "01.json").touch()
    landing.load_landed_batches(
        warehouse, inbox, checkpoint, archive=archive, rejected=rejected
    )
    assert not list((tmp_path / "in").iterdir())
    assert to_sorted_tuples(
        landing.list_loaded_files(spark, checkpoint, archive, rejected)
    ) == [("01.json", "rejected", 0, 0, 0, 0)]


def test_interrupted_poll_resumes_from_logged_responses(spark, warehouse, tmp_path):
    checkpoint = str(tmp_path / "checkpoint")
    request_factory = polling.make_request_factory(
        spark, [(tmp_path / "feed").as_uri()]
    )
    write_landing_file(tmp_path, "feed", 1, 2)
    with pytest.raises(StreamingQueryException, match="power cut"):
        polling.poll_feed(
            make_failing_warehouse(warehouse, FACTS),
            request_factory,
            checkpoint,
            every=None,
        )

    write_landing_file(tmp_path, "feed", 2, 3)
    for _ in range(2):
        polling.poll_feed(warehouse, request_factory, checkpoint, every=None)
    assert to_sorted_tuples(warehouse.read(FACTS).select("event_id")) == [
        (1,),
        (2,),
        (3,),
    ]
    reports_df = polling.get_poll_reports_log(spark, checkpoint).read()
    counts = to_sorted_tuples(
        reports_df.select("response_id", "new_users", "new_facts", "total_facts")
    )
    assert counts[:2] == [(1, 2, 2, 2), (2, 1, 1, 3)]


def test_polling_continues_after_failed_fetch(spark, warehouse, tmp_path):
    write_landing_file(tmp_path, "answer-1", 1)
    reports_log = polling.get_poll_reports_log(spark, str(tmp_path / "checkpoint"))

    def build_requests(poll_id):
        return build_feed_requests(
            spark, [(tmp_path / f"answer-{poll_id}").as_uri()], first_id=poll_id
        )

    query = polling.poll_feed(
        warehouse, build_requests, str(tmp_path / "checkpoint"), every="1 second"
    )
    try:
        deadline = time.monotonic() + 120
        while (
            query.isActive
            and len(query.recentProgress) < 2
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        query.stop()
    assert to_sorted_tuples(reports_log.read().select("response_id", "status"))[:2] == [
        (0, "fetch_error"),
        (1, "loaded"),
    ]
