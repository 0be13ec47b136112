"""Test that Python workers receive documents in small batches, however many a task reads, using synthetic padded responses."""

import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.plans.batch import load_json_folder
from starloom.plans.feed import load_feed, plan_runs
from starloom.plans.steps import STRICT
from starloom.schema import FACTS, FEED_RESPONSES
from starloom.sources import documents, feed, landing
from starloom.sources.jobs import ingest_json_batches
from starloom.sources.tables import read_table
from starloom.storage import Scratch
from starloom.streaming.landing import (
    archive_files,
    build_archive_inventory,
    load_landed_batches,
)
from starloom.streaming.polling import poll_feed, get_poll_reports_log
from tests.support import at, settings, to_sorted_tuples, write_tables

ANSWERS, MOST_AT_ONCE = 24, 6


def body(event_id):
    return json.dumps([{"id": event_id}]) + " " * (512 << 10)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    responses = [
        {"response_id": n, "fetched_at": at(n), "http_status": 200, "body": body(n)}
        for n in range(ANSWERS)
    ]
    responses.append(
        {
            "response_id": -1,
            "fetched_at": at(),
            "http_status": 200,
            "body": body(-1) + "x",
        }
    )
    return write_tables(tmp_path_factory.mktemp("padded"), {FEED_RESPONSES: responses})


@pytest.fixture
def landed(tmp_path):
    (tmp_path / "landing").mkdir()
    for event_id in range(ANSWERS):
        (tmp_path / "landing" / f"{event_id}.json").write_text(body(event_id))
    return str(tmp_path / "landing")


@pytest.fixture(autouse=True)
def refuse_large_batches(spark, monkeypatch):
    """Read all files in one task and fail if an Arrow batch contains more than MOST_AT_ONCE document bodies."""
    dataframe_cls = type(spark.range(0))
    max_batch_size = MOST_AT_ONCE
    original_each_document = documents._each_document
    original_map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(bodies: pa.Array) -> pa.Array:
        if len(bodies) > max_batch_size:
            raise MemoryError(f"{len(bodies)} bodies came at once")
        return bodies

    def decode_with_size_check(bodies, kind, convert):
        return original_each_document(
            F.arrow_udf(check_batch_size, "binary")(bodies.cast("binary")),
            kind,
            convert,
        )

    def map_with_size_check(df, func, schema):
        has_body_column = "body" in df.columns
        return original_map_in_arrow(
            df,
            lambda batches: func(
                map(check_batch_size, batches) if has_body_column else batches
            ),
            schema,
        )

    monkeypatch.setattr(documents, "_each_document", decode_with_size_check)
    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_size_check)
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield


def test_json_ingestion_limits_batch_size(spark, folder):
    assert ingest_json_batches(spark, folder).count() == ANSWERS


def test_document_larger_than_batch_limit_is_written_intact(spark, tmp_path):
    large_body = b" " * (3 * documents.BATCH_BYTES) + b"[{}]"
    landing.write_documents(
        spark.createDataFrame([("a.json", large_body)], "file string, body binary"),
        str(tmp_path),
    )
    assert (tmp_path / "a.json").read_bytes() == large_body


def test_streaming_load_limits_batch_size(warehouse, landed, tmp_path):
    load_landed_batches(warehouse, landed, str(tmp_path / "checkpoint"))
    assert warehouse.read(FACTS).count() == ANSWERS


def test_run_planning_limits_batch_size(spark, warehouse, folder):
    null_string = F.lit(None).cast("string")
    responses_df = read_table(spark, folder, FEED_RESPONSES).withColumns(
        {"cause": null_string, "error": null_string}
    )
    with Scratch(spark) as scratch:
        runs_df = plan_runs(warehouse, responses_df, scratch, STRICT).runs
        assert to_sorted_tuples(
            runs_df.filter("cause IS NOT NULL").select("response_id", "cause")
        ) == [(-1, "invalid_json")]


def test_json_folder_load_limits_batch_size(warehouse, landed):
    assert load_json_folder(warehouse, landed).written[FACTS.name] == ANSWERS


def test_feed_load_limits_batch_size(spark, warehouse, folder):
    report_df = load_feed(
        warehouse, read_table(spark, folder, FEED_RESPONSES), transport=feed.replay
    )
    assert report_df.filter("status = 'loaded' AND new_facts = 1").count() == ANSWERS


def test_feed_polling_limits_batch_size(spark, warehouse, folder, tmp_path):
    responses_df = read_table(spark, folder, FEED_RESPONSES)
    checkpoint = str(tmp_path / "checkpoint")
    poll_feed(
        warehouse,
        lambda poll: responses_df,
        checkpoint,
        transport=feed.replay,
        every=None,
    )
    assert (
        get_poll_reports_log(spark, checkpoint)
        .read()
        .filter("status = 'loaded'")
        .count()
        == ANSWERS
    )


def test_file_archiving_limits_batch_size(spark, landed, tmp_path):
    archive_files(spark, landed, str(tmp_path / "target"))
    assert (
        build_archive_inventory(spark, str(tmp_path / "target"))
        .filter("records = 1")
        .count()
        == ANSWERS
    )
