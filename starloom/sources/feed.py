"""HTTP feed ingestion: fetch URLs on the executors and classify the responses."""

from __future__ import annotations

import http.client
import socket
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.sources.documents import (
    BATCH_BYTES,
    OK,
    small_arrow_batches,
    inspect_document,
)
from starloom.sources.landing import IRREGULAR, write_documents
from starloom.storage import Scratch

TIMEOUT_SECONDS = 45
FETCH_ERROR = "fetch_error"

_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "body": pa.binary(),
        "cause": pa.string(),
        "error": pa.string(),
    }
)
RESPONSE_SCHEMA = from_arrow_schema(_RESPONSE_ARROW_SCHEMA)
# Maps exception types to failure causes. The first matching type is used.
_ERROR_CAUSES = (
    (TimeoutError, "timeout"),
    (socket.gaierror, "unknown_host"),
    (OSError, "connection_failed"),
    ((ValueError, http.client.InvalidURL, str), "invalid_address"),
    (http.client.HTTPException, "broken_answer"),
)

# Takes a request row and a timeout in seconds. Returns ``fetched_at``, ``http_status`` and ``body``,
# plus an optional ``cause`` and ``error`` on failure.
Transport = Callable[[dict, float], dict]


def _fetch_url(url: str, timeout: float) -> dict:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return {
                "http_status": response.status or http.HTTPStatus.OK,
                "body": response.read(),
            }
    except urllib.error.HTTPError as http_error:
        error_response = {"http_status": http_error.code, "error": str(http_error)}
        with http_error, suppress(OSError, http.client.HTTPException):
            error_response["body"] = http_error.read()
        return error_response


def http_get(request: dict, timeout: float) -> dict:
    """Fetch the request's ``address`` without retrying. Status and body are null if no response is received."""
    defaults = {
        "fetched_at": datetime.now(timezone.utc),
        "http_status": None,
        "body": None,
    }
    try:
        return defaults | _fetch_url(request["address"], timeout)
    except (OSError, ValueError, http.client.HTTPException) as exc:
        # A URLError wraps either the underlying exception or a message about an invalid URL.
        reason = exc.reason if isinstance(exc, urllib.error.URLError) else exc
        cause = next(
            cause
            for error_type, cause in _ERROR_CAUSES
            if isinstance(reason, error_type)
        )
        return defaults | {"cause": cause, "error": repr(reason)}


def replay(request: dict, timeout: float) -> dict:
    """Return the response recorded in the request row, so that a response log can be replayed offline."""
    return request


def build_feed_requests(
    spark: SparkSession, urls: Sequence[str], first_id: int = 1
) -> DataFrame:
    """Build one request row per URL, numbered from ``first_id`` and distributed across the cluster."""
    return spark.createDataFrame(
        list(enumerate(urls, first_id)), "response_id bigint, address string"
    )


def fetch(
    requests_df: DataFrame,
    transport: Transport = http_get,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Send each request and return ``response_id, fetched_at, http_status, body, cause, error``.

    Materialize the result before use: every action resends the requests, and the responses may differ.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses, buffered_bytes = [], 0
        for request in (row for batch in batches for row in batch.to_pylist()):
            responses.append(
                transport(request, timeout) | {"response_id": request["response_id"]}
            )
            buffered_bytes += len(responses[-1]["body"] or b"")
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(responses, _RESPONSE_ARROW_SCHEMA)
                responses, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(responses, _RESPONSE_ARROW_SCHEMA)

    return requests_df.mapInArrow(fetch_partition, RESPONSE_SCHEMA)


def is_successful_response() -> Column:
    """Return whether a response has a non-null HTTP status that is not 4xx or 5xx."""
    return F.isnotnull("http_status") & ~F.col("http_status").between(400, 599)


def with_outcome(
    responses_df: DataFrame, parser: Callable[[Column], Column] = inspect_document
) -> DataFrame:
    """Add ``outcome`` and the other fields that ``parser`` returns for each body.

    A response with a null or error status is a ``fetch_error`` with a ``cause``, and its body is not parsed.
    """
    succeeded = is_successful_response()
    status = F.col("http_status")
    status_cause = (
        F.when(status >= 500, "server_error")
        .when(status >= 400, "client_error")
        .otherwise("timeout")
    )
    error_columns = {
        "outcome": F.lit(FETCH_ERROR),
        "cause": F.coalesce("cause", status_cause),
        "error": F.coalesce(
            "error", F.concat(F.lit("HTTP status "), status), F.lit("no answer came")
        ),
    }
    parsed_df = responses_df.withColumn(
        "_document", parser(F.when(succeeded, F.col("body")))
    )
    columns = {
        name: F.col("_document")[name]
        for name in parsed_df.schema["_document"].dataType.names
    }
    columns |= {
        name: F.when(~succeeded, value).otherwise(columns.get(name))
        for name, value in error_columns.items()
    }
    return parsed_df.withColumns(columns).drop("_document")


def landing_file_name(response_id: Column) -> Column:
    return F.concat(F.lit("response_"), response_id.cast("string"), F.lit(".json"))


def parse_response_id(file: Column) -> Column:
    """Extract the response ID from a file name built by ``landing_file_name``."""
    return F.regexp_extract(file, r"response_(-?\d+)\.json\z", 1).try_cast("bigint")


def ingest_feed(
    requests_df: DataFrame,
    landing_folder: str,
    transport: Transport = http_get,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Send each request and write the ``ok`` bodies to the landing folder. Return ``response_id, outcome, records``.

    Failed requests and malformed bodies appear in the report and do not affect other responses.
    """
    spark = requests_df.sparkSession
    with Scratch(spark) as scratch, small_arrow_batches(spark):
        classified_df = scratch.save(
            with_outcome(fetch(requests_df, transport, timeout))
        ).rows
        valid_df = classified_df.where(F.col("outcome") == OK)
        file = F.concat_ws(
            "/",
            F.when(~F.col("regular"), IRREGULAR),
            landing_file_name(F.col("response_id")),
        )
        write_documents(valid_df.withColumn("file", file), landing_folder)
        return (
            Scratch(spark, "fetch-report")
            .save(classified_df.select("response_id", "outcome", "records"))
            .rows
        )
