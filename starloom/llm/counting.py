"""Count and look up 64-bit keys across a corpus without exploding to one row per occurrence."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import SortedHashIndex, row_sums, run_starts, to_list_array
from starloom.llm.frames import IntermediateTables
from starloom.llm.words import slice_batches

# A flat array of keys and the per-document offsets into it.
Keys = tuple[np.ndarray, np.ndarray]

# A task merges its buffered counts above this many entries, and flushes them if over half this many remain.
_HELD_COUNTS = 1 << 21
# Maximum number of rows to broadcast per lookup table.
BROADCAST_ENTRIES = 1 << 18


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts)


def count_keys(
    docs: DataFrame,
    key_fn: Callable[[pa.Array], Keys],
    weight_fn: Callable[[pa.Array], np.ndarray] | None = None,
) -> DataFrame:
    """Count occurrences of each ``key`` in all documents (``uses``) and in those flagged ``learn`` (``count``).

    If ``weight_fn`` is given, each occurrence adds its text's integer weight to ``count``.
    """

    def build_batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"key": keys.view(np.int64), "uses": counts[:, 0], "count": counts[:, 1]}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches):
            keys, bounds = key_fn(batch["text"])
            weights = batch["learn"].fill_null(False).cast(pa.int64()).to_numpy()
            weights = weights * weight_fn(batch["text"]) if weight_fn else weights
            for weight in np.unique(weights):
                group_keys = keys[np.repeat(weights == weight, np.diff(bounds))]
                group_keys.sort()
                starts = run_starts(group_keys)
                buffer.append(
                    (
                        group_keys[starts],
                        np.outer(np.diff(starts, append=len(group_keys)), (1, weight)),
                    )
                )
            if sum(len(keys) for keys, _ in buffer) > _HELD_COUNTS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0][0]) > _HELD_COUNTS // 2:
                    yield build_batch(*buffer.pop())
        if buffer:
            yield build_batch(*_merge_counts(buffer))

    partial_df = docs.select("text", "learn").mapInArrow(
        count_partition, "key long, uses long, count long"
    )
    return partial_df.groupBy("key").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def _weight_columns(table: DataFrame) -> list[str]:
    return [name for name in table.columns if name not in ("key", "uses")]


def _collect_top_keys(
    table: DataFrame, limit: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Collect up to ``limit`` of the most frequent keys, sorted by key, and their weights with a 0 appended for misses."""
    frequency_bin = F.floor(4 * F.log2("uses"))
    cumulative_count, min_bin = 0, float("inf")
    for row in sorted(table.groupBy(frequency_bin).count().collect(), reverse=True):
        cumulative_count += row[1]
        if cumulative_count <= limit:
            min_bin = row[0]
    top_rows = table.filter(frequency_bin >= min_bin).drop("uses").toArrow()
    keys = top_rows["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], {
        name: np.append(top_rows[name].to_numpy()[order], 0.0)
        for name in _weight_columns(table)
    }


def sum_weights(
    docs: DataFrame,
    extract_features: Callable[[pa.RecordBatch], tuple[dict, Sequence[Keys]]],
    schema: str,
    tables: Sequence[DataFrame],
    intermediates: IntermediateTables,
    broadcast_entries: int = BROADCAST_ENTRIES,
) -> DataFrame:
    """Return each document's extracted columns and the summed weights of its keys in each lookup table.

    ``extract_features`` maps a batch to the columns in ``schema`` and uniformly distributed keys for each table.
    Tables have ``key``, ``uses`` and weight columns; missing keys have weight 0. The most frequent keys are
    broadcast as a sorted array and the rest are joined, so tables can be any size and the join has no hot keys.
    """
    top_keys = intermediates.spark.sparkContext.broadcast(
        [_collect_top_keys(table, broadcast_entries) for table in tables]
    )
    for i, table in enumerate(tables):
        schema += (
            "".join(f", {name} double" for name in _weight_columns(table))
            + f", rare_{i} array<long>"
        )

    def look_up_top_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = [(SortedHashIndex(keys), weights) for keys, weights in top_keys.value]
        for batch in slice_batches(batches):
            columns, keys_per_table = extract_features(batch)
            for i, ((index, weights), (keys, bounds)) in enumerate(
                zip(lookups, keys_per_table)
            ):
                positions = index.find(keys)
                columns |= {
                    name: row_sums(values.take(positions), bounds)
                    for name, values in weights.items()
                }
                misses = np.flatnonzero(positions == index.size)
                columns[f"rare_{i}"] = to_list_array(
                    keys[misses].view(np.int64), np.searchsorted(misses, bounds)
                )
            yield pa.record_batch(columns)

    sums_df = partial_df = intermediates.table(
        docs.mapInArrow(look_up_top_keys, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    for i, table in enumerate(tables):
        weight_cols = _weight_columns(table)
        rare_df = partial_df.select("row", F.explode(f"rare_{i}").alias("key")).join(
            table, "key"
        )
        rare_sums_df = rare_df.groupBy("row").agg(
            F.struct(*(F.sum(name).alias(name) for name in weight_cols)).alias("rest")
        )
        totals = {
            name: F.col(name) + F.coalesce(F.col("rest")[name], F.lit(0.0))
            for name in weight_cols
        }
        sums_df = (
            sums_df.join(rare_sums_df, "row", "left")
            .withColumns(totals)
            .drop("rest", f"rare_{i}")
        )
    return sums_df.drop("row")
