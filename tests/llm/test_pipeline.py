import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    apply_random_edits,
    junk,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_dicts

FOOTER = generate_text("footer", 8)
PASSAGE = generate_text("passage", 60)
BACKGROUND_ROWS = [
    (100 + n, junk(n) if n % 4 == 0 else generate_text(n)) for n in range(200)
]
TEST_CASE_ROWS = [
    *((n, f"{generate_text(1000 + n)}\n{FOOTER}") for n in (1, 2, 3)),
    (4, generate_text("copied", 200)),
    (5, generate_text("copied", 200)),
    (6, apply_random_edits(generate_text("copied", 200), 0, 2)),
    (7, f"{generate_text(1007)} seven {PASSAGE}"),
    (8, f"{PASSAGE} {generate_text(1008)}"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    labels = [(doc_id, int(doc_id % 4 != 0)) for doc_id, _ in BACKGROUND_ROWS]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), BACKGROUND_ROWS + TEST_CASE_ROWS, labels
    )


def test_applies_every_stage_and_preserves_clean_documents(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    cleaned_texts = dict(TEST_CASE_ROWS) | {
        n: generate_text(1000 + n) for n in (1, 2, 8)
    }
    expected = [
        *(row for row in BACKGROUND_ROWS if row[0] % 4),
        *(row for row in cleaned_texts.items() if row[0] not in (5, 6)),
    ]
    assert docs.dtypes == documents(spark, expected).dtypes
    assert_same_rows(docs, documents(spark, expected))

    pieces_df = corpus_pipeline.run(spark, folder)
    assert {piece["doc_id"] for piece in collect_dicts(pieces_df)} == {
        doc_id for doc_id, _ in expected
    }
    assert_same_rows(pieces_df, corpus_pipeline.pack_sequences(spark, docs, folder))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_conflicting_columns(spark, folder, name, stage):
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    result = stage(spark, docs, folder)
    assert 8 in {row["doc_id"] for row in collect_dicts(result)}
    assert name == "packing" or result.dtypes == docs.dtypes


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
