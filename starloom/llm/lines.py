"""Boilerplate removal: deduplicate lines that appear in many documents."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import (
    IntermediateTables,
    restore_passthrough_columns,
    row_key,
    alias_passthrough_columns,
)
from starloom.llm.words import WHITESPACE


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n", -1)


def _hash_lines(keyed_docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``key, position, hash`` for each line with at least ``min_length`` code points after trimming."""
    lines = keyed_docs.select(
        "key", F.posexplode(_split_lines()).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(WHITESPACE))
    digest = F.unhex(F.md5(F.translate(stripped, ascii_uppercase, ascii_lowercase)))
    return lines.filter(F.length(stripped) >= min_length).select(
        "key", "position", digest.alias("hash")
    )


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents from all of them except the one with the largest id.

    Returns ``docs`` with the cleaned ``text``, ``n_lines`` (before removal) and ``n_dropped``. Lines are split on
    line feeds and compared by a 128-bit hash after trimming ASCII whitespace and lowercasing ASCII letters.
    Lines shorter than ``min_length`` code points after normalization are always kept. Counting shuffles only hashes
    and positions; the text is shuffled at most once, for the join with the positions to drop.

    Returns one row per input row. Null or empty text counts as one empty line and is unchanged. Rows with the same
    id count as one document. Rows with a null id are not counted, but shared lines are still removed from them.
    Texts are never truncated. Other columns are passed through unless a result column replaces them.
    Empty input returns no rows.
    """
    keyed_docs = alias_passthrough_columns(docs).withColumn("key", row_key())
    with IntermediateTables(docs.sparkSession) as steps:
        lines = steps.table(_hash_lines(keyed_docs, min_length))
        line_stats = lines.groupBy("hash").agg(
            F.count_distinct("key.doc_id"), F.max("key.doc_id")
        )
        shared = steps.table(
            line_stats.toDF("hash", "documents", "keeper").filter(
                F.col("documents") >= min_documents
            )
        )
        lines_to_drop = lines.join(shared, "hash").filter(
            ~F.col("key.doc_id").eqNullSafe(F.col("keeper"))
        )
        dropped_positions = steps.result(
            lines_to_drop.groupBy("key").agg(F.collect_set("position").alias("dropped"))
        )

    joined = keyed_docs.join(dropped_positions, "key", "left").withColumn(
        "lines", _split_lines()
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda position: F.get("lines", position)), "\n"
    )
    result_columns = {
        "text": F.coalesce(cleaned_text, "text"),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    }
    return restore_passthrough_columns(
        joined.withColumns(result_columns), docs, "n_lines", "n_dropped"
    )
