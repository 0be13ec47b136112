"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.schema import FACTS, FEED_RESPONSES, LOADED_TABLES, RAW_EVENTS, STAGING

INPUT_TABLES = (RAW_EVENTS, FEED_RESPONSES, STAGING, *LOADED_TABLES)
# Treat every input as large so that small test datasets exercise the query plans used at scale.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
}
START_TIME = datetime(2025, 7, 1, tzinfo=timezone.utc)


def at(minutes=0.0, **kwargs):
    return START_TIME + timedelta(minutes=minutes, **kwargs)


@contextmanager
def settings(spark, chosen):
    original_conf = {key: spark.conf.get(key, None) for key in chosen}
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def make_arrow_table(table, rows):
    """Build an Arrow table from dictionaries, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema.toNullable()))


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_facts_df(spark, *rows):
    """Build a facts DataFrame, defaulting ``event_id`` to the 1-based row number."""
    return make_df(
        spark,
        FACTS,
        ({"event_id": row_number, **row} for row_number, row in enumerate(rows, 1)),
    )


def write_tables(data_dir, rows_by_table):
    """Write all input tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def collect_dicts(df: DataFrame):
    return df.toArrow().to_pylist()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value


def _row_sort_key(row):
    non_float_keys = [
        repr(v.timestamp() if isinstance(v, datetime) else v)
        for v in row
        if not isinstance(v, float)
    ]
    return non_float_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def to_sorted_tuples(rows):
    """Convert a DataFrame, Arrow table or iterable of rows to tuples, sorted deterministically by value."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(
        (tuple(map(_normalize_value, row)) for row in rows), key=_row_sort_key
    )


def _same(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, allowing for floating-point rounding."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


@cache
def guava_fingerprint(spark):
    """Return a FarmHash function backed by Spark's bundled Guava, as an independent reference implementation."""
    farm_hash = spark._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    return cache(lambda text: farm_hash.hashBytes(text.encode()).asLong())


def run_sql(spark, data_dir, query):
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    fingerprint = guava_fingerprint(spark)
    with duckdb.connect(config={"threads": 1}) as connection:
        connection.create_function(
            "fingerprint", lambda text: fingerprint(text), ["VARCHAR"], "BIGINT"
        )
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(spark, data_dir, actual, query):
    """Assert that column names, types and rows match the result of a DuckDB query."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(spark, data_dir, query)
    schemas = [
        [(column.name, column.type.id) for column in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1]
    assert_same_rows(actual, expected)
