"""Readers for a corpus directory, and defaults shared by the corpus jobs and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.classifier import Classifier, fit_classifier
from starloom.llm.frames import in_fold
from starloom.llm.packing import pack_documents
from starloom.operators.sizing import repartition_if_small
from starloom.storage import StoragePath

QUALITY_THRESHOLD = 0.3
EOS_TOKEN_ID = 1


def _read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet((StoragePath(spark, corpus_dir) / f"{name}.parquet").uri)


def documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return repartition_if_small(_read_table(spark, corpus_dir, "documents"), "doc_id")


def embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id, embedding``."""
    return _read_table(spark, corpus_dir, "embeddings")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out to evaluate the classifier."""
    return in_fold(5, 0)


def quality_classifier(spark: SparkSession, corpus_dir: str) -> Classifier:
    labels = (
        _read_table(spark, corpus_dir, "labels")
        .filter(~held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )
    return fit_classifier(_read_table(spark, corpus_dir, "documents"), labels)


def pack_corpus(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its token ids and their checksum."""
    pieces = pack_documents(
        docs, tokenizer_file or tokenizer_path(), EOS_TOKEN_ID
    ).withColumn("ids_crc32", F.crc32("ids"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
