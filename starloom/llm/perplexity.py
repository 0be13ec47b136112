"""A word n-gram model with modified Kneser-Ney smoothing (Chen and Goodman, 1998), counted and estimated in Spark.

Words are represented by 64-bit hashes, with no frequency cutoff. Every n-gram is counted with its text's weight, and
none is pruned. Such a model is many times larger than its corpus, so it is never materialized. Instead, the n-grams
are shuffled to their cells twice (see ``ngram_cells``). The first pass aggregates the cross-cell sums: unigram counts,
context sums for split cells, and the statistics for the discounts. The second pass scores the n-grams in each cell.

Most n-grams occur once, so the model overfits its training texts, especially gibberish. Training n-grams are
therefore scored with leave-one-out counts, using the same discounts (Ney, Essen and Kneser, 1995).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    distinct,
    mix64,
    pack_rows,
    run_starts,
    to_binary_array,
    unpack_rows,
)
from starloom.llm.frames import IntermediateTables
from starloom.llm.ngram_cells import NgramCellPlan, hash_range_partition, unpack_ngrams
from starloom.llm.votes import BROADCAST_WEIGHTS, VOTE_SCALE, VoteWeights
from starloom.llm.words import WordSpans, find_words, slice_batches

# Standard discounts for counts of 1, 2 and 3+, used when the counts of counts give no valid estimate.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# A row holds either ``keys`` and their ``sums`` for one n-gram length, cell and bucket, or a ``_CountStats``.
_PARTIAL_SUMS_SCHEMA = pa.schema(
    dict.fromkeys(("length", "cell", "bucket"), pa.int64())
    | {"keys": pa.binary(), "sums": pa.binary(), "tally": pa.list_(pa.int64())}
)
_SCORE_SCHEMA = "sender long, rows binary, log_p binary"


@dataclass(frozen=True)
class NgramModel:
    """Model settings: the n-gram order, and whether training texts use leave-one-out scoring.

    ``broadcast_entries`` (maximum text weights to broadcast) and ``cell_ngrams`` (target n-grams per cell) only
    affect performance.
    """

    order: int = 3
    broadcast_entries: int = BROADCAST_WEIGHTS
    leave_one_out: bool = True
    cell_ngrams: int = 1 << 20

    def __post_init__(self):
        if self.order < 1:
            raise ValueError("the order must be at least 1")
        if self.cell_ngrams < 1:
            raise ValueError("a cell must hold at least 1 n-gram")


class _CountStats(NamedTuple):
    """Statistics for one n-gram length: total count, number of nonzero counts, and counts of counts for 1 to 4."""

    total: int
    learnt: int
    n1: int
    n2: int
    n3: int
    n4: int

    def discounts(self) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3+."""
        n, discounts = self[2:], _FALLBACK_DISCOUNTS
        if all(n):
            scale = n[0] / (n[0] + 2 * n[1])
            estimated = [
                count - (count + 1) * scale * n[count] / n[count - 1]
                for count in (1, 2, 3)
            ]
            discounts = estimated if min(estimated) > 0 else discounts
        return np.array([0.0, *discounts])


class _Level(NamedTuple):
    """A cell's distinct n-grams of one length. ``above`` maps each longer n-gram or occurrence to its suffix here.

    ``keys`` holds the sorted context hashes, and ``contexts`` maps each n-gram to its context. A row of ``sums`` holds
    a context's total count and its number of continuations with counts of 1, 2 and 3+. For unigrams, ``keys`` and
    ``sums`` hold the word hashes and their counts.
    """

    length: int
    counts: np.ndarray
    above: np.ndarray
    keys: np.ndarray
    sums: np.ndarray
    contexts: np.ndarray | None = None


def _hash_ngrams(tokens: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(tokens[0]), np.uint64)
    for token in tokens:
        hashes = mix64(hashes * GOLDEN_GAMMA + token)
    return hashes


def _group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the index of one occurrence of each, and the group id of every input key."""
    sort_indices = np.argsort(keys)
    starts = run_starts(keys.take(sort_indices))
    group_ids = np.empty(len(keys), np.int32)
    unique_indices = sort_indices.take(starts)
    group_ids[sort_indices] = np.arange(len(starts), dtype=np.int32).repeat(
        np.diff(starts, append=len(keys))
    )
    return keys.take(unique_indices), unique_indices, group_ids


def _concat_to_numpy(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)


def _build_levels(tokens: np.ndarray, weights: np.ndarray) -> Iterator[_Level]:
    """Yield a cell's weighted n-gram counts, rounded up to whole votes, then continuation counts per suffix length."""
    scale = VOTE_SCALE
    for length in range(len(tokens), 0, -1):
        keys, unique_indices, group_ids = _group(_hash_ngrams(tokens))
        counts = -(-np.bincount(group_ids, weights).astype(np.int64) // scale)
        tokens = tokens.take(unique_indices, axis=1)
        if length == 1:
            yield _Level(length, counts, group_ids, keys, counts[:, None])
        else:
            keys, _, context_ids = _group(_hash_ngrams(tokens[:-1]))
            columns = (counts, counts == 1, counts == 2, counts > 2)
            sums = np.column_stack(
                [
                    np.bincount(context_ids, column).astype(np.int64)
                    for column in columns
                ]
            )
            yield _Level(length, counts, group_ids, keys, sums, context_ids)
        tokens, weights, scale = tokens[1:], counts > 0, 1


def _build_partial_sums_table(length: int, num_rows: int, **columns) -> pa.Table:
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in _PARTIAL_SUMS_SCHEMA
    }
    return pa.table(
        null_columns | columns | {"length": np.full(num_rows, length)},
        _PARTIAL_SUMS_SCHEMA,
    )


def _build_count_stats_table(length: int, counts: np.ndarray) -> pa.Table:
    counts_of_counts = np.bincount(np.minimum(counts, 5), minlength=5)[1:5]
    return _build_partial_sums_table(
        length, 1, tally=[[counts.sum(), np.count_nonzero(counts), *counts_of_counts]]
    )


def _compute_partial_sums(
    blocks: pa.Table, plan: NgramCellPlan, num_buckets: int
) -> pa.Table:
    """Compute one cell's partial aggregates for the cross-cell sums."""
    cell_id = blocks["cell"][0].as_py()
    ngrams = unpack_ngrams(blocks)
    partial_sums = []
    for level in _build_levels(ngrams[:-1], ngrams[-1].view(np.int64)):
        if level.length > 1:
            partial_sums.append(_build_count_stats_table(level.length, level.counts))
        if level.length == 1 or cell_id < plan.divided:
            bucket_ids = hash_range_partition(level.keys, num_buckets)
            starts = run_starts(bucket_ids)
            offsets = np.append(starts, len(bucket_ids))
            cell_ids = np.full(len(starts), cell_id)
            keys = to_binary_array(level.keys, offsets)
            sums = pack_rows(level.sums.ravel(), offsets * level.sums.shape[1])
            partial_sums.append(
                _build_partial_sums_table(
                    level.length,
                    len(starts),
                    cell=cell_ids,
                    bucket=bucket_ids[starts],
                    keys=keys,
                    sums=sums,
                )
            )
    return pa.concat_tables(partial_sums)


def _merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
    """Replace a bucket's partial sums with the totals. Each cell emits a key at most once, so there are no hot keys."""
    length = partial_sums["length"][0].as_py()
    group_ids = _group(_concat_to_numpy(partial_sums["keys"], np.uint64))[2]
    values, offsets = unpack_rows(partial_sums["sums"])
    columns = values.view(np.int64).reshape(len(group_ids), -1).T
    sums = np.column_stack(
        [np.bincount(group_ids, column).astype(np.int64) for column in columns]
    )
    packed = pack_rows(sums[group_ids].ravel(), offsets)
    totals = _build_partial_sums_table(
        length,
        len(partial_sums),
        cell=partial_sums["cell"],
        bucket=partial_sums["bucket"],
        sums=packed,
    )
    return (
        pa.concat_tables([totals, _build_count_stats_table(length, sums[:, 0])])
        if length == 1
        else totals
    )


def _estimate_probabilities(
    level: _Level,
    sums: np.ndarray,
    stats: _CountStats,
    lower_probs: np.ndarray,
    lower_loo_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-count and leave-one-out (LOO) probabilities of each n-gram in a level."""
    discounts = stats.discounts()
    if level.length == 1:
        counts, total = sums[:, 0], stats.total
        discount_mass = discounts[1:] @ (
            stats.n1,
            stats.n2,
            stats.learnt - stats.n1 - stats.n2,
        )
    else:
        counts = level.counts
        total = sums[:, 0].take(level.contexts)
        discount_mass = sum(
            sums[:, count] * discounts[count] for count in (1, 2, 3)
        ).take(level.contexts)
    other_counts = total - counts
    other_discount_mass = discount_mass - discounts.take(counts, mode="clip")

    def interpolate(ngram_counts: np.ndarray, backoff_probs: np.ndarray) -> np.ndarray:
        discount = discounts.take(ngram_counts, mode="clip")
        context_total = other_counts + ngram_counts
        return np.where(
            context_total,
            (ngram_counts - discount + (other_discount_mass + discount) * backoff_probs)
            / np.maximum(context_total, 1),
            backoff_probs,
        )

    # Leaving out a singleton n-gram also decrements its suffix's continuation count.
    loo_probs = interpolate(
        np.maximum(counts - 1, 0), np.where(counts == 1, lower_loo_probs, lower_probs)
    )
    return interpolate(counts, lower_probs), loo_probs


def _score_cell(
    blocks: pa.Table,
    cross_cell_sums: pa.Table,
    stats_by_length: Mapping[int, _CountStats],
    leave_one_out: bool,
) -> pa.Table:
    """For each block in a cell, return its row keys (``rows``) and the summed log probability of each row's n-grams."""
    ngrams = unpack_ngrams(blocks)
    weights = ngrams[-2].view(np.int64)
    row_keys = ngrams[-1]
    # The uniform base distribution covers the training vocabulary plus one outcome for out-of-vocabulary words.
    probs = loo_probs = np.array(1 / (stats_by_length[1].learnt + 1))
    levels = list(_build_levels(ngrams[:-2], weights))
    while levels:
        level = levels.pop()
        sums, level_totals = level.sums, cross_cell_sums.filter(
            pc.equal(cross_cell_sums["length"], level.length)
        ).sort_by("bucket")
        if len(level_totals):
            sums = (
                unpack_rows(level_totals["sums"])[0].view(np.int64).reshape(sums.shape)
            )
        probs, loo_probs = (
            p.take(level.above)
            for p in _estimate_probabilities(
                level, sums, stats_by_length[level.length], probs, loo_probs
            )
        )
    log_probs = np.log(np.where((weights > 0) & leave_one_out, loo_probs, probs))
    block_offsets = sizes_to_offsets(blocks["ngrams"].to_numpy())
    starts = distinct(np.append(run_starts(row_keys), block_offsets[:-1]))
    score_offsets = np.searchsorted(starts, block_offsets)
    scores = {
        "rows": to_binary_array(row_keys[starts], score_offsets),
        "log_p": to_binary_array(np.add.reduceat(log_probs, starts), score_offsets),
    }
    return pa.table({"sender": blocks["sender"], **scores})


def _sum_by_row(scores: pa.Table) -> pa.Table:
    row_keys, _, group_ids = _group(_concat_to_numpy(scores["rows"], np.int64))
    return pa.table(
        {
            "row": row_keys,
            "log_p": np.bincount(
                group_ids, _concat_to_numpy(scores["log_p"], np.float64)
            ),
        }
    )


def _repartition_and_group(df: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Group by ``keys``, using more partitions than groups because hash partitioning is uneven."""
    return df.repartition(2 * num_groups, *keys).groupBy(*keys)


def _compute_cross_cell_sums(
    docs: DataFrame, plan: NgramCellPlan, intermediates: IntermediateTables
) -> DataFrame:
    """Return the sums that each cell cannot compute locally. Rows with a non-null ``tally`` apply to all cells."""
    schema = from_arrow_schema(_PARTIAL_SUMS_SCHEMA)
    num_rounds = len(plan.rounds)
    buckets_per_round = len(plan.rounds[0])

    def aggregate_round(round_cells: range) -> DataFrame:
        blocks_by_cell = _repartition_and_group(
            plan.parcels(docs, round_cells, "weight"), len(round_cells), "cell"
        )
        return blocks_by_cell.applyInArrow(
            lambda blocks: _compute_partial_sums(
                blocks, plan, num_rounds * buckets_per_round
            ),
            schema,
        )

    with IntermediateTables(intermediates.spark) as partial_tables:
        partial_sums = reduce(
            DataFrame.union,
            (
                partial_tables.table(aggregate_round(round_cells))
                for round_cells in plan.rounds
            ),
        )
        results = [partial_sums.where(F.isnotnull("tally"))]
        for round_index in range(num_rounds):
            buckets = _repartition_and_group(
                partial_sums.where(F.col("bucket") % num_rounds == round_index),
                buckets_per_round,
                "length",
                "bucket",
            )
            results.append(
                buckets.applyInArrow(lambda bucket: _merge_partial_sums(bucket), schema)
            )
        return reduce(
            DataFrame.union, (intermediates.table(df.drop("keys")) for df in results)
        )


def _compute_log_probabilities(
    docs: DataFrame, model: NgramModel, intermediates: IntermediateTables
) -> DataFrame:
    """Return ``row, log_p``: partial sums that add up to the log probability of the texts with each row key."""
    plan = NgramCellPlan(docs, model.order, model.cell_ngrams, intermediates)
    cross_cell_sums = _compute_cross_cell_sums(docs, plan, intermediates)
    sum_exprs = (F.sum(F.col("tally")[i]) for i in range(len(_CountStats._fields)))
    stats_rows = (
        cross_cell_sums.where(F.isnotnull("tally"))
        .groupBy("length")
        .agg(*sum_exprs)
        .collect()
    )
    stats_by_length = {length: _CountStats(*stats) for length, *stats in stats_rows}

    def score_round(round_cells: range) -> DataFrame:
        blocks_by_cell = _repartition_and_group(
            plan.parcels(docs, round_cells, "weight", "row"), len(round_cells), "cell"
        )
        sums_by_cell = _repartition_and_group(
            cross_cell_sums.where(
                F.col("cell") % round_cells.step == round_cells.start
            ).drop("tally"),
            len(round_cells),
            "cell",
        )
        cogrouped = blocks_by_cell.cogroup(sums_by_cell)
        scores = cogrouped.applyInArrow(
            lambda blocks, sums: _score_cell(
                blocks, sums, stats_by_length, model.leave_one_out
            ),
            _SCORE_SCHEMA,
        )
        return scores.groupBy("sender").applyInArrow(
            lambda group: _sum_by_row(group), "row long, log_p double"
        )

    return reduce(
        DataFrame.union,
        (intermediates.table(score_round(round_cells)) for round_cells in plan.rounds),
    )


def measure_perplexity(
    docs: DataFrame,
    vote_weights: VoteWeights,
    model: NgramModel,
    compute_columns: Callable[[pa.RecordBatch, WordSpans], dict],
    schema: str,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Fit the model on the rows where ``learn`` is true, and return the per-token ``perplexity`` of every row.

    Tokens are the words plus an end-of-text marker. ``compute_columns`` produces the columns in ``schema``.
    """

    def compute_doc_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = find_words(batch["text"])
            yield pa.record_batch(
                compute_columns(batch, words)
                | {"row": batch["row"], "tokens": words.counts() + 1}
            )

    is_training = F.coalesce("learn", F.lit(False))
    keyed_docs = docs.withColumn("row", F.xxhash64("voter", is_training))
    weighted_docs = vote_weights.weigh(keyed_docs).select(
        "text", "row", F.when(is_training, F.col("weight")).otherwise(0).alias("weight")
    )
    # If the weights are too large to broadcast, materialize the join so it is not repeated in every round.
    log_probs = _compute_log_probabilities(
        (
            weighted_docs
            if vote_weights.are_broadcast
            else intermediates.table(weighted_docs)
        ),
        model,
        intermediates,
    )
    doc_stats = intermediates.table(
        keyed_docs.mapInArrow(compute_doc_stats, f"{schema}, row long, tokens long")
    )
    # Duplicate rows share a key, so both their token counts and their log probabilities are summed.
    partial_sums = log_probs.unionByName(
        doc_stats.select("row", "tokens"), allowMissingColumns=True
    )
    scores = intermediates.table(
        partial_sums.groupBy("row").agg(
            F.exp(-F.sum("log_p") / F.sum("tokens")).alias("perplexity")
        )
    )
    return doc_stats.join(scores, "row").drop("row", "tokens")
