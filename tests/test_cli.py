import json

import pyarrow.parquet as pq
import pytest

from starloom.cli import main
from starloom.registry import discover_jobs
from starloom.schema import DIM_USER, FACTS
from starloom.warehouse.store import Warehouse
from tests.support import at, make_facts_df, to_sorted_tuples


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines if description] == list(discover_jobs())


def test_rejects_unknown_json_key_field(capsys):
    with pytest.raises(SystemExit):
        main(["load", "warehouse", "files", "--json-key", "visitor=user_guid"])
    assert "expected FIELD=KEY" in capsys.readouterr().err


def test_load_fails_on_missing_warehouse_without_creating_it(spark, tmp_path, capsys):
    assert main(["load", str(tmp_path / "typo"), str(tmp_path)]) == 1
    assert (
        "no warehouse" in capsys.readouterr().err and not (tmp_path / "typo").exists()
    )


def test_init_load_resume_and_run_end_to_end(spark, tmp_path, capsys):
    location = str(tmp_path / "warehouse")
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    events = [
        {"id": 1, "visitor": "u1", "issue_date": "2025-08-01 10:00:00"},
        {"id": 2, "issue_date": "noon"},
    ]
    (input_dir / "batch.json").write_text(json.dumps(events))

    assert main(["init", location]) == 0
    assert (
        main(
            [
                "load",
                location,
                str(input_dir),
                "--strict",
                "--json-key",
                "user_guid=visitor",
            ]
        )
        == 1
    )
    assert "load failed at fact_events" in capsys.readouterr().err
    assert main(["resume", location]) == 0
    assert json.loads(capsys.readouterr().out)["fact_events"] == 1
    assert to_sorted_tuples(
        Warehouse(spark, location).read(DIM_USER).select("user_id")
    ) == [("u1",)]

    assert (
        main(["run", "user_sessions", location, "--output", str(tmp_path / "sessions")])
        == 0
    )
    assert pq.read_table(tmp_path / "sessions")["events"].to_pylist() == [1]


def test_fetch_loads_available_feeds_and_exits_nonzero_on_partial_failure(
    warehouse, tmp_path, capsys
):
    (tmp_path / "feed").write_text('[{"id": 1}]')
    assert (
        main(
            [
                "fetch",
                warehouse.location,
                (tmp_path / "feed").as_uri(),
                (tmp_path / "gone").as_uri(),
            ]
        )
        == 1
    )
    assert warehouse.read(FACTS).count() == 1
    assert main(["failures", warehouse.location]) == 0
    assert "FileNotFoundError" in capsys.readouterr().out


def test_job_accepts_only_declared_parameters(spark, warehouse, tmp_path):
    warehouse.append(
        FACTS,
        make_facts_df(spark, {"event_timestamp": at()}, {"event_timestamp": at(60)}),
    )
    first_hour_args = ["--start", at().isoformat(), "--end", at(60).isoformat()]
    assert (
        main(
            [
                "run",
                "scan_fact_range",
                warehouse.location,
                *first_hour_args,
                "--output",
                str(tmp_path / "range"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "range")["event_id"].to_pylist() == [1]
    with pytest.raises(SystemExit, match="takes no start, end"):
        main(["run", "banner_funnel", warehouse.location, *first_hour_args])


def test_watch_correct_compact_and_expire_end_to_end(warehouse, tmp_path, capsys):
    input_dir, state_dir, archive_dir, rejected_dir = (
        str(tmp_path / name) for name in ("in", "state", "archive", "rejected")
    )
    for folder, day in (("in", 1), ("fixes", 2)):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "batch.json").write_text(
            json.dumps([{"id": 1, "issue_date": f"2025-08-0{day} 10:00:00"}])
        )
    assert (
        main(
            [
                "watch",
                warehouse.location,
                input_dir,
                state_dir,
                "--move-to",
                archive_dir,
                rejected_dir,
            ]
        )
        == 0
    )
    assert (tmp_path / "archive" / "batch.json").exists()
    commands = {
        "correct": str(tmp_path / "fixes"),
        "compact": "2025-08-02",
        "expire": "2025-09-01",
    }
    for command, argument in commands.items():
        assert main([command, warehouse.location, argument]) == 0
    assert capsys.readouterr().out.splitlines() == [
        '{"moved": 1}',
        '["2025-08-02"]',
        '["2025-08-02"]',
    ]
    assert warehouse.read(FACTS).isEmpty()
