"""Tests for document parsing, landing folders and feed ingestion. The malformed JSON is synthetic."""

import io
import json
import socket
import urllib.error
import urllib.request

import pytest
from pyspark.sql import functions as F

from starloom.schema import FEED_FIELDS
from starloom.sources import feed, landing
from starloom.sources.documents import inspect_document, count_key_types, parse_document
from tests.support import assert_same_rows, collect_dicts, to_sorted_tuples


def decode(spark, decoder, *bodies):
    documents_df = spark.createDataFrame(
        [(b.encode() if isinstance(b, str) else b,) for b in bodies], "body binary"
    )
    return [
        row["result"]
        for row in collect_dicts(
            documents_df.select(decoder(F.col("body")).alias("result"))
        )
    ]


def filled(record):
    return {name: value for name, value in record.items() if value is not None}


def test_only_well_formed_json_arrays_of_objects_are_ok(spark):
    valid = ["[{}]", ' [{"id":1} , {"id":1}]\n']
    empty = ["[]", " [\n] ", "{ }", "null"]
    invalid = [
        None,
        "",
        " ",
        "0",
        "false",
        '""',
        '{"id":1}',
        "[1]",
        "[{},null]",
        "[[{}]]",
    ]
    invalid += ['[{"id":1},', "[{}] x", "[{}][{}]"]
    invalid += [
        "[{},]",
        "[{'id':1}]",
        '[{"id":NaN}]',
        '[{"id":01}]',
        '[{"id":"\t"}]',
        "\ufeff[{}]",
        b'[{"id":"\xff"}]',
    ]
    invalid += ["[" * 200_000]
    expected = (
        [("ok", 1), ("ok", 2)]
        + [("empty", 0)] * len(empty)
        + [("bad_payload", 0)] * len(invalid)
    )
    inspected = decode(spark, inspect_document, *valid, *empty, *invalid)
    assert [(result["outcome"], result["records"]) for result in inspected] == expected
    parsed = decode(spark, parse_document, *valid, *empty, *invalid)
    assert [
        (result["outcome"], len(result["records"])) for result in parsed
    ] == expected


def test_parsed_values_preserve_source_text(spark):
    scalars = r'[{"id": 1.50, "amount": -0, "sentiment": 1E3, "url": " a\/é", "ip": "", "ID": 1, "x": {"city": 1}}]'
    nested = r'[{"id": 1e1, "city": {"a" : [1, "}\"{"]}, "event": true, "ip": "x", "ip": null}, {}, {"url": "\ud800"}]'
    first, second = decode(spark, parse_document, scalars, nested)
    assert list(first["records"][0]) == list(FEED_FIELDS)
    assert filled(first["records"][0]) == {
        "id": "1.50",
        "amount": "-0",
        "sentiment": "1E3",
        "url": " a/é",
        "ip": "",
    }
    assert list(map(filled, second["records"])) == [
        {"id": "1e1", "city": r'{"a" : [1, "}\"{"]}', "event": "true"},
        {},
        {"url": "\ufffd"},
    ]


def test_deeply_nested_documents_are_parsed_and_validated(spark):
    nested = '[{"k": ' * 30_000 + '"]}"' + "}]" * 30_000
    valid = f'[{{"id": 1, "x": {nested}}}, {{"city": {nested}}}]'
    malformed = valid.replace('"]}"', "01")
    parsed, rejected = decode(spark, parse_document, valid, malformed)
    assert list(map(filled, parsed["records"])) == [{"id": "1"}, {"city": nested}]
    assert (rejected["outcome"], rejected["cause"]) == ("bad_payload", "invalid_json")
    assert decode(spark, inspect_document, valid) == [
        {"outcome": "ok", "records": 2, "regular": False}
    ]


def test_jvm_and_python_readers_agree_on_validated_files(spark, tmp_path):
    regular = [
        r'[{"id": 1.50, "amount": -0, "sentiment": -1E+3, "url": "\"7\\", "event": false, "ip": "x", "ip": null}, {}]',
        r'[{"\u0069d": 12, "ID": 1, "x": {"id": [1, 2e2]}, "city": "\ud83d\ude00 é \u0000", "url": "\\ud800"}]',
        json.dumps(
            [{"id": 10**2000, "entities": "\n" * 50_000}, *[{"url": "a"}] * 20_000],
            indent=1,
        ),
    ]
    irregular = [
        r'[{"city": {"a" : 1.0}}]',
        r'[{"url": "\\ud83d\ude00"}]',
        f'[{{"x": {"[" * 1500}{"]" * 1500}}}]',
    ]
    irregular += [json.dumps([{"k" * 60_000: 1}])]
    rows = [
        (response_id, 200, body) for response_id, body in enumerate(regular + irregular)
    ]
    responses_df = spark.createDataFrame(
        rows, "response_id long, http_status int, body string"
    )
    feed.ingest_feed(responses_df, str(tmp_path), feed.replay)
    assert len(list(tmp_path.glob("*.json"))) == len(regular)
    checked_df, strict_df = (
        read(spark, str(tmp_path))
        for read in (landing.read_checked_batches, landing.read_json_batches)
    )
    assert_same_rows(checked_df.drop("file"), strict_df.drop("file"))


def test_field_can_be_mapped_from_different_source_key(spark):
    body = '[{"visitor": "u1", "user_guid": "ignored", "id": 7}]'
    (parsed,) = decode(
        spark, lambda column: parse_document(column, {"user_guid": "visitor"}), body
    )
    assert filled(parsed["records"][0]) == {"id": "7", "user_guid": "u1"}


def test_count_key_types_uses_last_value_of_duplicate_key(spark):
    body = '[{"id": "1", "id": 2, "tags": []}, {"id": 3.5, "url": null}, {"url": "4"}]'
    (type_counts,) = decode(
        spark, lambda column: count_key_types(column, ["id", "url"]), body
    )
    assert {
        (row["field"], row["json_type"]): row["records"] for row in type_counts
    } == {
        ("id", "number"): 2,
        ("id", "absent"): 1,
        ("tags", "array"): 1,
        ("url", "absent"): 1,
        ("url", "null"): 1,
        ("url", "string"): 1,
    }


def test_write_documents_is_idempotent_and_preserves_bytes(spark, tmp_path):
    files = [("a b%20é.json", "[{}]\r\n".encode()), ("day=1/b.json.gz", b"\xff\x00")]
    folder = str(tmp_path / "in box")
    for _ in range(2):
        landing.write_documents(
            spark.createDataFrame(files, "file string, body binary"), folder
        )
    assert (
        to_sorted_tuples(landing.read_documents(spark, folder).select("file", "body"))
        == files
    )


def test_malformed_file_raises_error_with_filename(spark, tmp_path):
    (tmp_path / "good.json").write_text('[{"id": 1}]')
    (tmp_path / "empty.json").write_text("null")
    assert to_sorted_tuples(
        landing.read_json_batches(spark, str(tmp_path)).select("file", "id")
    ) == [("good.json", "1")]
    (tmp_path / "cut.json").write_text('[{"id": 2}, {"id"')
    with pytest.raises(Exception, match="cut.json is not a JSON array"):
        landing.read_json_batches(spark, str(tmp_path)).collect()


def test_move_documents_is_idempotent_and_never_overwrites(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    source.mkdir()
    (source / "a.json").write_text("first")
    files_df = spark.createDataFrame([("a.json",)], "file string")
    for _ in range(2):
        landing.move_documents(files_df, str(source), str(target))
    (source / "a.json").write_text("second")
    with pytest.raises(Exception, match="would replace"):
        landing.move_documents(files_df, str(source), str(target))
    assert ((target / "a.json").read_text(), (source / "a.json").read_text()) == (
        "first",
        "second",
    )


@pytest.mark.parametrize(
    ("failure", "status", "body", "cause"),
    [
        (TimeoutError(), None, None, "timeout"),
        (urllib.error.URLError(TimeoutError()), None, None, "timeout"),
        (ValueError("unknown url type"), None, None, "invalid_address"),
        (urllib.error.URLError("no host given"), None, None, "invalid_address"),
        (
            urllib.error.URLError(socket.gaierror(-2, "no such host")),
            None,
            None,
            "unknown_host",
        ),
        (ConnectionResetError(), None, None, "connection_failed"),
        (
            urllib.error.HTTPError(
                "https://feed.example", 503, "busy", {}, io.BytesIO(b"later")
            ),
            503,
            b"later",
            None,
        ),
    ],
)
def test_http_get_uses_timeout_and_reports_errors_without_retrying(
    monkeypatch, failure, status, body, cause
):
    calls = []

    def failing_urlopen(url, timeout):
        calls.append((url, timeout))
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    response = feed.http_get({"address": "https://feed.example"}, feed.TIMEOUT_SECONDS)
    assert (response["http_status"], response["body"], response.get("cause")) == (
        status,
        body,
        cause,
    ) and response["error"]
    assert calls == [("https://feed.example", 45)]


def test_ingest_feed_lands_valid_responses_and_reports_all_outcomes(spark, tmp_path):
    bodies = {"good": '[{"id": 1}, {"id": 2}]', "empty": "[]", "broken": "<html>"}
    for name, body in bodies.items():
        (tmp_path / name).write_text(body)
    requests_df = feed.build_feed_requests(
        spark, [(tmp_path / name).as_uri() for name in (*bodies, "missing")]
    )
    report_df = feed.ingest_feed(requests_df, str(tmp_path / "landing"))
    assert to_sorted_tuples(report_df) == [
        (1, "ok", 2),
        (2, "empty", 0),
        (3, "bad_payload", 0),
        (4, "fetch_error", 0),
    ]
    landed_files = {
        path.name: path.read_text() for path in (tmp_path / "landing").iterdir()
    }
    assert landed_files == {"response_1.json": bodies["good"]}


def test_reading_report_does_not_refetch(spark, tmp_path):
    call_log = tmp_path / "calls"

    def fake_fetch(request, timeout):
        with call_log.open("a") as log_file:
            log_file.write(request["address"])
        return {"fetched_at": None, "http_status": 200, "body": b"[{}]"}

    report_df = feed.ingest_feed(
        feed.build_feed_requests(spark, list("abc")),
        str(tmp_path / "landing"),
        fake_fetch,
    )
    assert to_sorted_tuples(report_df) == to_sorted_tuples(report_df)
    assert sorted(call_log.read_text()) == list("abc")
