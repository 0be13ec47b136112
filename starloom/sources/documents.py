"""Strict parsing of feed documents, each of which should be a single JSON array of event objects.

Spark's JSON parsers cannot validate them: they accept trailing text after the array, and ``from_json`` reformats
numbers. Unvalidated documents are therefore decoded by Python's JSON scanner, one Arrow batch at a time, and their
records are exploded in the JVM. A document validated as ``regular`` (safe for Spark to parse) no longer needs Python.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from starloom.schema import FEED_FIELDS, FEED_RECORD_SCHEMA
from starloom.session import default_settings

OK = "ok"
EMPTY = "empty"
BAD_PAYLOAD = "bad_payload"
# Target Arrow batch size, kept small because Python holds several copies of each batch in memory.
BATCH_BYTES = 2 << 20

_OBJECT_OR_KEY = re.compile(r'[{"]')
_COLON = re.compile(r"\s*:\s*")
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_STRING_OR_BRACKET = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[\[\]{}]', re.DOTALL)
_SURROGATE_ESCAPE = re.compile(
    r"\\(?:\\|ud[89ab]..\\ud[c-f]|(ud[89a-f]))", re.IGNORECASE
)
# In a valid document, captures the text up to the next number outside a string, and then the number itself.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d.eE+-]++)'
# Well within the limits of Spark's JSON parser on nesting depth, key length and string length.
_REGULAR_DEPTH = 500
_REGULAR_KEY = 10_000
_REGULAR_LENGTH = 16 << 20


class _DecodedDocument(NamedTuple):
    """The result of decoding a body. ``cause`` and ``error`` are set for a bad payload."""

    outcome: str
    records: list[dict]
    cause: str | None = None
    error: str | None = None


class _RawNumber(str):
    """A JSON number preserved as its source text."""


_JSON_TYPES = {
    str: "string",
    _RawNumber: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size for actions that pass whole documents to Python.

    Spark's default batch would hold thousands of documents. A document over the limit is not split.
    """
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_loads = partial(
    json.loads,
    parse_int=_RawNumber,
    parse_float=_RawNumber,
    parse_constant=_reject_json_constant,
)


def _blank_nested_values(text: str) -> str:
    """Validate the arrays and objects nested in records and replace their contents with spaces.

    Each is decoded with its children emptied, which avoids recursion at any nesting depth.
    """
    fragment_stack = [[]]
    open_offsets = []
    position = 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            fragment_stack[-1].append(text[position : token.start()])
            fragment_stack.append([])
            open_offsets.append(position := token.start())
        elif token[0] in ("]", "}") and open_offsets:
            value = "".join(fragment_stack.pop()) + text[position : token.end()]
            start = open_offsets.pop()
            position = token.end()
            if len(open_offsets) >= 2:
                _loads(value)
                value = (
                    value[0]
                    + " " * (position - start - 2 if len(open_offsets) == 2 else 0)
                    + value[-1]
                )
            fragment_stack[-1].append(value)
    if open_offsets:
        raise ValueError(f"the bracket at character {open_offsets[-1]} is not closed")
    return "".join(fragment_stack[0]) + text[position:]


def _decode(body: bytes | None) -> _DecodedDocument:
    if not (body or b"").strip(b" \t\n\r"):
        return _DecodedDocument(BAD_PAYLOAD, [], "no_body", "the answer is blank")
    try:
        try:
            value = _loads(body.decode())
        except RecursionError:
            value = _loads(_blank_nested_values(body.decode()))
    except ValueError as exc:
        return _DecodedDocument(BAD_PAYLOAD, [], "invalid_json", str(exc))
    if value in (None, [], {}):
        return _DecodedDocument(EMPTY, [])
    if isinstance(value, list) and all(isinstance(element, dict) for element in value):
        return _DecodedDocument(OK, value)
    return _DecodedDocument(
        BAD_PAYLOAD, [], "wrong_shape", "the answer is not an array of objects"
    )


def _is_spark_parsable(text: str, records: list[dict]) -> bool:
    """Return whether Spark parses a valid document the same way as Python.

    It must have no lone surrogates or nested feed fields, and must be within the size and depth limits.
    """
    if len(text) > _REGULAR_LENGTH or any(_SURROGATE_ESCAPE.findall(text)):
        return False
    may_nest = text.count("{") + text.count("[") > len(records) + 1
    if may_nest and any(
        isinstance(record.get(name), (list, dict))
        for record in records
        for name in FEED_FIELDS
    ):
        return False
    level = records
    for _ in range(_REGULAR_DEPTH):
        keys = set().union(*(node for node in level if isinstance(node, dict)))
        if max(map(len, keys), default=0) > _REGULAR_KEY:
            return False
        values = (
            value
            for node in level
            for value in (node.values() if isinstance(node, dict) else node)
        )
        if not may_nest or not (
            level := [value for value in values if isinstance(value, (list, dict))]
        ):
            return True
    return False


def _parse_raw_records(source: str) -> list[dict]:
    """Parse the records of a valid document, keeping booleans, arrays and objects as their source text."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    text = _blank_nested_values(source)
    records, position = [], 0
    while token := _OBJECT_OR_KEY.search(text, position):
        if token[0] == "{":
            records.append({})
            position = token.end()
            continue
        key, position = decoder.raw_decode(text, token.start())
        start = _COLON.match(text, position).end()
        value, position = decoder.raw_decode(text, start)
        if value is not None:
            value = (
                _LONE_SURROGATE.sub("\ufffd", value)
                if isinstance(value, str)
                else source[start:position]
            )
        records[-1][key] = value
    return records


def _each_document(
    body: Column, kind: DataType, convert: Callable[[bytes, pa.DataType], pa.Array]
) -> Column:
    """Apply ``convert`` to each body in an Arrow UDF. It must return a single-element Arrow array."""
    arrow_type = to_arrow_type(kind)

    def decode_documents(bodies: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [convert(item.as_py(), arrow_type) for item in bodies], arrow_type
        ).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(decode_documents, kind).asNondeterministic()(body.cast("binary"))


def inspect_document(body: Column) -> Column:
    """Validate a document and return a struct of its ``outcome``, ``records`` count and ``regular`` flag.

    The outcome is ``ok`` for a complete, valid array of one or more objects, ``empty`` for ``[]``, ``{}``
    and ``null``, and otherwise ``bad_payload``. Only an ``ok`` document has records. ``regular`` is true
    if the document is safe to pass to ``parse_records_in_jvm``.
    """

    def convert(document: bytes, arrow_type: pa.DataType) -> pa.Array:
        outcome, records, *_ = _decode(document)
        spark_parsable = outcome == OK and _is_spark_parsable(
            document.decode(), records
        )
        return pa.array([(outcome, len(records), spark_parsable)], arrow_type)

    return _each_document(
        body,
        _struct(outcome=StringType(), records=LongType(), regular=BooleanType()),
        convert,
    )


def parse_records_in_jvm(body: Column) -> Column:
    """Parse the records of a ``regular`` document in the JVM. Numbers are quoted first to preserve their text."""
    quoted = F.regexp_replace(body.cast("string"), _NEXT_NUMBER, '$1"$2"')
    return F.from_json(quoted, ArrayType(FEED_RECORD_SCHEMA), {"mode": "FAILFAST"})


def parse_document(body: Column, json_keys: Mapping[str, str] | None = None) -> Column:
    """Parse a document into its ``outcome`` (see ``inspect_document``) and ``records``, with feed fields as strings.

    Strings are unescaped; other values keep their JSON text. Missing keys become null and unknown keys
    are dropped. ``json_keys`` maps field names to JSON keys where they differ. A bad payload has
    a ``cause`` (``no_body``, ``invalid_json`` or ``wrong_shape``) and an ``error`` message.
    """

    def convert(document: bytes, arrow_type: pa.DataType) -> pa.Array:
        try:
            return pa.array([_decode(document)], arrow_type)
        except (pa.ArrowTypeError, UnicodeError):
            return pa.array(
                [_DecodedDocument(OK, _parse_raw_records(document.decode()))],
                arrow_type,
            )

    def build_schema(record: StructType) -> StructType:
        return _struct(
            outcome=StringType(),
            records=ArrayType(record),
            cause=StringType(),
            error=StringType(),
        )

    source_schema = _struct(
        **{(json_keys or {}).get(name, name): StringType() for name in FEED_FIELDS}
    )
    return _each_document(body, build_schema(source_schema), convert).cast(
        build_schema(FEED_RECORD_SCHEMA)
    )


def count_key_types(body: Column, expected_keys: Sequence[str] = FEED_FIELDS) -> Column:
    """Count a document's records by key and JSON type, returning an array of ``field, json_type, records``.

    Any of ``expected_keys`` missing from a record is counted with the type ``absent``.
    """

    def convert(document: bytes, arrow_type: pa.DataType) -> pa.Array:
        schemas = Counter(
            (tuple(record), tuple(map(type, record.values())))
            for record in _decode(document).records
        )
        counts = Counter()
        for (keys, value_types), record_count in schemas.items():
            observed_types = {
                key: _JSON_TYPES[value_type]
                for key, value_type in zip(keys, value_types)
            }
            for key, json_type in (
                dict.fromkeys(expected_keys, "absent") | observed_types
            ).items():
                counts[_LONE_SURROGATE.sub("\ufffd", key), json_type] += record_count
        return pa.array(
            [
                [
                    (*key_and_type, record_count)
                    for key_and_type, record_count in counts.items()
                ]
            ],
            arrow_type,
        )

    count_schema = _struct(
        field=StringType(), json_type=StringType(), records=LongType()
    )
    return _each_document(body, ArrayType(count_schema), convert)
