"""Join key profiling: estimate key sizes and detect hot keys with too much data for one task."""

from __future__ import annotations

import math
import threading
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.frequent import MERGE_GROUPS
from starloom.operators.sizing import (
    fits_one_task,
    estimate_input_bytes,
    get_target_partition_bytes,
)

_BYTES_PER_ENTRY = 16
# The sketch tracks this many keys per potential hot key, capped at Spark's limit.
_TRACKED_PER_HOT_KEY = 64
_MOST_TRACKED = 1_000_000


class KeyStats(NamedTuple):
    """Statistics for a join key.

    ``lowest`` and ``highest`` are the min and max of the first key column, or None for a string column.
    ``salts`` maps each hot key's hash to its salt count.
    """

    rows: int = 0
    key_bytes: int = 0
    lowest: object = None
    highest: object = None
    salts: Mapping[int, int] = {}


@dataclass(frozen=True)
class KeyProfile:
    """A DataFrame's key columns and their lazily computed statistics."""

    keys: DataFrame
    measures: Callable[[], KeyStats]

    def hot(self) -> Mapping[int, int]:
        """Map the hash of each hot key, including null, to the number of tasks to spread its rows across."""
        return {} if fits_one_task(self.keys) else self.measures().salts

    def salt_count(self) -> Column:
        """Return an expression for the salt count of each row's key, which is 1 unless the key is hot."""
        hashes_by_count = defaultdict(list)
        count_expr = F.lit(1)
        for key_hash, num_salts in self.hot().items():
            hashes_by_count[num_salts].append(key_hash)
        for num_salts, hashes in hashes_by_count.items():
            count_expr = F.when(
                F.xxhash64(*self.keys.columns).isin(hashes), num_salts
            ).otherwise(count_expr)
        return count_expr


def _measure(rows: DataFrame, keys: Sequence[Sequence[Column]]) -> list[KeyStats]:
    """Compute statistics and salt counts for each join key.

    A key is hot if its data exceeds both the target partition size and half the average shuffle partition.
    Its salt count is its size divided by the larger threshold, rounded up to a power of two and capped
    at the number of shuffle partitions.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_fraction = max(
        get_target_partition_bytes(rows) / max(estimate_input_bytes(rows), 1),
        0.5 / partitions,
    )
    max_hot_keys = min(2 * partitions, _MOST_TRACKED)
    max_tracked = F.lit(min(_TRACKED_PER_HOT_KEY * max_hot_keys, _MOST_TRACKED))

    def project_key(name: str, key: Sequence[Column]) -> list[Column]:
        key_bytes = (
            sum(
                F.coalesce(F.octet_length(part.cast("string")), F.lit(0))
                for part in key
            )
            + _BYTES_PER_ENTRY
        )
        first_col = (
            F.lit(None).cast("int")
            if rows.select(key[0]).dtypes[0][1] == "string"
            else key[0]
        )
        return [
            key_bytes.alias(f"{name}_bytes"),
            first_col.alias(name),
            F.xxhash64(*key).alias(f"{name}_hash"),
        ]

    def aggregate_stats(name: str) -> Column:
        sketch = F.call_function(
            "approx_top_k_accumulate", f"{name}_hash", max_tracked
        ).alias("sketch")
        key_bytes = F.sum(f"{name}_bytes").alias("bytes")
        return F.struct(
            key_bytes, F.min(name).alias("low"), F.max(name).alias("high"), sketch
        )

    def merge_stats(stats: Column) -> Column:
        sketch = F.call_function("approx_top_k_combine", stats["sketch"], max_tracked)
        top_keys = F.call_function("approx_top_k_estimate", sketch, F.lit(max_hot_keys))
        return F.struct(
            F.sum("rows"),
            F.sum(stats["bytes"]),
            F.min(stats["low"]),
            F.max(stats["high"]),
            top_keys,
        )

    names = [f"key_{index}" for index in range(len(keys))]
    # Spark skips codegen for aggregations with sketches, so compute their inputs in a separate projection.
    projected = rows.select(
        *(column for name, key in zip(names, keys) for column in project_key(name, key))
    )
    partials = projected.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.count("*"), *map(aggregate_stats, names)
    )
    merged = (
        partials.toDF("group", "rows", *names)
        .groupBy(F.lit("all"))
        .agg(*(merge_stats(F.col(name)) for name in names))
    )
    key_stats = []
    for row_count, key_bytes, lowest, highest, top_keys in (
        stats for row in merged.collect() for stats in row[1:]
    ):
        skew_ratios = {
            key_hash: estimate / (row_count * hot_fraction)
            for key_hash, estimate in top_keys
        }
        salts = {
            key_hash: min(2 ** math.ceil(math.log2(n)), partitions)
            for key_hash, n in skew_ratios.items()
            if n > 1
        }
        key_stats.append(KeyStats(row_count, key_bytes, lowest, highest, salts))
    return key_stats or [KeyStats()] * len(keys)


def profile_keys(
    rows: DataFrame, keys: Sequence[Mapping[str, Column]]
) -> list[KeyProfile]:
    """Return a profile for each key, given as named columns. All profiles share a single pass over ``rows``."""
    lock = threading.Lock()
    compute_stats = cache(lambda: _measure(rows, [list(key.values()) for key in keys]))

    def get_stats(index: int) -> KeyStats:
        with lock:
            return compute_stats()[index]

    key_dfs = (
        rows.select(*(part.alias(name) for name, part in key.items())) for key in keys
    )
    return [
        KeyProfile(key_df, partial(get_stats, index))
        for index, key_df in enumerate(key_dfs)
    ]


def get_key_profile(rows: DataFrame | KeyProfile, keys: Sequence[str]) -> KeyProfile:
    return (
        rows
        if isinstance(rows, KeyProfile)
        else profile_keys(rows, [{name: F.col(name) for name in keys}])[0]
    )
