"""Turn raw documents into training sequences: filter by quality, deduplicate at three levels, and pack.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last return the
columns of ``documents``. Each result is checkpointed as Parquet, so a failure only recomputes one stage.

Handling of nulls, very long texts and duplicate rows is documented on each stage's operator. All but the last stage
pass extra columns through unchanged, whatever their names. Empty input is valid at every stage and gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import corpus
from starloom.llm.classifier import filter_by_probability
from starloom.llm.frames import (
    IntermediateTables,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from starloom.llm.lines import drop_shared_lines
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.substrings import remove_repeated_passages


def _apply_text_operator(docs: DataFrame, operator) -> DataFrame:
    """Apply a text operator to ``docs`` and recompute ``n_chars`` from the resulting text."""
    aliased_df = alias_passthrough_columns(docs)
    length_fields = (
        field
        for field, name in zip(aliased_df.schema, docs.columns)
        if name == "n_chars"
    )
    length_exprs = {
        field.name: F.length("text").cast(field.dataType) for field in length_fields
    }
    return restore_passthrough_columns(
        operator(aliased_df).withColumns(length_exprs), docs
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Null text is scored as empty text."""
    return filter_by_probability(
        docs, corpus.quality_classifier(spark, sf_dir), corpus.QUALITY_THRESHOLD
    )


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines. All rows are kept, even if their text becomes empty."""
    return _apply_text_operator(docs, drop_shared_lines)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Rows with no words or a null id are not clustered."""
    return drop_near_duplicates(docs)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each repeated passage only in its first document. All rows are kept, even if their text becomes empty."""
    return _apply_text_operator(docs, remove_repeated_passages)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed sequence segments with their token ids. Null or empty text encodes to just the end token."""
    return corpus.pack_corpus(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_shared_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", strip_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Intermediate tables are deleted once the last one is encoded."""
    docs = corpus.documents(spark, sf_dir)
    with IntermediateTables(spark, "pipeline") as intermediates:
        for _, stage in STAGES[:-1]:
            docs = intermediates.table(stage(spark, docs, sf_dir))
        return pack_sequences(spark, docs, sf_dir)
