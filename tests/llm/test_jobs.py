import duckdb
import pyarrow as pa
import pytest

from starloom.llm import jobs
from starloom.llm.__main__ import main
from starloom.portable_sql import has_statement, load_statement
from starloom.registry import get_module_jobs
from tests.llm.support import make_edge_case_rows, write_corpus
from tests.support import assert_same_rows

JOBS = get_module_jobs(jobs)
NULLABLE_COLUMNS = {
    "doc_id",
    "component_id",
    "first_word",
    "last_word",
    "lower_band",
    "upper_band",
}


@pytest.mark.parametrize("name", [name for name in JOBS if has_statement(name)])
def test_job_matches_reference_sql(spark, data_dir, name):
    corpus_dir = data_dir / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(str(corpus_dir / f"{table}.parquet")).create_view(
                table
            )
        expected = pa.table(connection.sql(load_statement(name)))
    actual = JOBS[name](spark, str(corpus_dir)).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert JOBS[name](spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize("name", JOBS)
def test_blank_documents_return_rows_without_unexpected_nulls(spark, tmp_path, name):
    rows = [
        (doc_id, text, None)
        for doc_id, text in make_edge_case_rows()
        if not (text or "").strip()
    ]
    embeddings = [(n, []) for n in range(len(rows) + 1)]
    corpus_dir = write_corpus(
        tmp_path, rows, [(1, 0), (2, 1), (3, 1), (None, None)], embeddings
    )
    result = JOBS[name](spark, corpus_dir).toArrow()
    assert len(result) == len(rows)
    assert {
        column for column in result.schema.names if result[column].null_count
    } <= NULLABLE_COLUMNS


def test_job_runs_from_command_line(spark, tmp_path):
    main(
        [
            "license_findings",
            write_corpus(tmp_path, [(1, "All rights reserved.")]),
            str(tmp_path / "found"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "found")).select("doc_id", "labels"),
        [(1, "reserved")],
    )
