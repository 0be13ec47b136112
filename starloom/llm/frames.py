"""Shared helpers for the input, intermediate and output DataFrames of the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import default_settings
from starloom.storage import MaterializedTable, Scratch

_STEP_SETTINGS = {
    # A step's shuffle files are unused once its table is written, and they can be as large as the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Row keys have this type both when created and when read back, so joins on them need no cast and can reuse a shuffle.
ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
# Small inputs are still partitioned to use idle cores, down to this fraction of the target partition size.
_MIN_PARTITION_FRACTION = 1 / 16


class IntermediateTables(Scratch):
    """Materialized intermediate tables for a single operator.

    Materialized tables survive executor loss. A materialized aggregate also feeds a join directly from a
    shuffle, which allows adaptive query execution to split the join's skewed partitions.
    """

    def save(self, df: DataFrame) -> MaterializedTable:
        with default_settings(self.spark, _STEP_SETTINGS):
            return super().save(df)

    def table(self, df: DataFrame) -> DataFrame:
        return self.save(df).rows

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize a result that must outlive the intermediate tables."""
        return IntermediateTables(self.spark, "result").table(df)


def estimate_partition_count(
    spark: SparkSession, total_size: float, target_size: float
) -> int:
    """Return a partition count for ``total_size`` that keeps each partition at roughly ``target_size`` or less."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil(total_size / target_size),
        min(
            shuffle_partitions,
            int(total_size / (target_size * _MIN_PARTITION_FRACTION)),
        ),
        1,
    )


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def row_key() -> Column:
    """Build a key that distinguishes rows even with duplicate or null ids. Rows with equal keys are interchangeable."""
    return F.struct("doc_id", F.xxhash64("text")).cast(ROW_KEY_TYPE)


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except ``doc_id`` and ``text`` by position to avoid collisions with internal columns."""
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def restore_passthrough_columns(
    df: DataFrame, docs: DataFrame, *result_cols: str
) -> DataFrame:
    """Restore the original column names of ``docs`` and append ``result_cols``, replacing columns of the same name."""
    name_pairs = zip(alias_passthrough_columns(docs).columns, docs.columns)
    return df.select(
        *(
            F.col(alias).alias(name)
            for alias, name in name_pairs
            if name.lower() not in result_cols
        ),
        *result_cols,
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate for membership in ``fold``, based on the CRC-32 of the id string. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
