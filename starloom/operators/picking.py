"""Deterministic deduplication and selection of rows that share a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import ProfileSource, anti_join_existing, skew_aware_join

_COPIES_PER_TASK = 1 << 16


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    *,
    others_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key, sorted ascending by ``order_by`` and then by the remaining columns in order.

    Nulls sort last and strings sort by code point. ``others_as`` names an optional column that
    counts the dropped duplicates. This uses an aggregate rather than a window, so each task reduces
    a hot key to one row before the shuffle.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    sort_key = F.struct(
        *(
            part
            for name in sort_cols
            for part in (F.isnull(name).alias(f"_no_{name}"), name)
        )
    )
    deduplicated = df.groupBy(*keys).agg(
        F.min(sort_key).alias("_least"), (F.count("*") - 1).alias("_others")
    )
    output_cols = [
        name if name in keys else F.col("_least")[name].alias(name)
        for name in df.columns
    ]
    return deduplicated.select(
        *output_cols, *([F.col("_others").alias(others_as)] if others_as else [])
    )


def select_earliest_new_rows(
    df: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    batch: str,
    like: ProfileSource,
) -> DataFrame:
    """For each key not in ``existing``, return all of its rows from the earliest batch that contains it.

    This matches the result of inserting the batches sequentially. See ``anti_join_existing`` for ``like``.
    """
    earliest = anti_join_existing(
        df.groupBy(*keys).agg(F.min(batch).alias(batch)), existing, keys, like=like
    )
    return skew_aware_join(df, earliest, [*keys, batch], "left_semi", like=like)


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, numbered from 0 in ``copy``. Large counts are split across tasks."""
    chunk_starts = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_COPIES_PER_TASK))
    chunks = df.filter(F.col(count_col) > 0).withColumn("copy", F.explode(chunk_starts))
    repartitioned = chunks.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *chunks.columns
    )
    chunk_end = F.least(F.col("copy") + _COPIES_PER_TASK, count_col) - 1
    return repartitioned.withColumn("copy", F.explode(F.sequence("copy", chunk_end)))
