"""Compute text code lengths using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is coded as eight binary decisions. Each decision, conditioned on the byte's earlier bits, has a context
tree over the preceding bytes. Every node holds a Krichevsky-Trofimov estimate, weighted against its children
by how well each would have coded the training texts. Predictions therefore mix contexts of every depth.

Spark counts each byte with its context. The subtrees below the two most recent context bytes are then weighted in
parallel tasks. The two levels above them have at most 65,536 nodes, and are computed once and broadcast.

A node key is the decision (a 1 followed by the earlier bits) followed by its context, most recent byte first, so
``key >> 8`` is the parent key.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets
from starloom.llm.counting import BROADCAST_ENTRIES, Keys, count_keys, sum_weights
from starloom.llm.frames import (
    IntermediateTables,
    select_id_and_text,
    estimate_partition_count,
)
from starloom.llm.words import uint64_windows, lowercase_ascii, text_bytes, word_hashes

# This byte never occurs in UTF-8. It terminates each text and pads the context before the first byte.
_BOUNDARY_BYTE = 0xFF
_SHARED_LEVELS = 2
_GRAMS_PER_SHARD = 250_000


class _Level(NamedTuple):
    """The nodes at one tree depth. ``own`` is the weight of a node's estimate relative to its children's mixture."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own: np.ndarray
    node_of_input: np.ndarray

    def parents(self) -> _Level:
        return _build_weighted_level(
            self.keys >> 8, self.zeros, self.ones, self.log_weighted
        )


def _log_gamma(counts: np.ndarray, shift: float) -> np.ndarray:
    values, inverse = np.unique(counts, return_inverse=True)
    return np.array([math.lgamma(value + shift) for value in values.tolist()], float)[
        inverse
    ]


def _build_weighted_level(
    keys: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_children: np.ndarray | None,
) -> _Level:
    """Aggregate inputs by key into weighted nodes. The nodes are leaves if ``log_children`` is None."""
    keys, nodes = np.unique(keys, return_inverse=True)
    zeros, ones = (
        np.bincount(nodes, counts).astype(np.int64) for counts in (zeros, ones)
    )
    log_estimate = (
        _log_gamma(zeros, 0.5)
        + _log_gamma(ones, 0.5)
        - _log_gamma(zeros + ones, 1)
        - math.log(math.pi)
    )
    if log_children is None:
        return _Level(keys, zeros, ones, log_estimate, np.ones(len(keys)), nodes)
    log_total = np.logaddexp(log_estimate, np.bincount(nodes, log_children))
    return _Level(
        keys,
        zeros,
        ones,
        log_total - math.log(2),
        np.exp(log_estimate - log_total),
        nodes,
    )


def _mix_upwards(
    levels: list[_Level],
    input_indices: np.ndarray,
    bits: np.ndarray,
    probs: np.ndarray | float,
) -> np.ndarray:
    """Return each bit's probability after mixing in the estimates on the path from its input up through ``levels``."""
    nodes = input_indices
    for level in levels:
        nodes = level.node_of_input[nodes]
        zeros = level.zeros[nodes]
        ones = level.ones[nodes]
        weights = level.own[nodes]
        probs = (
            weights * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weights) * probs
        )
    return probs


def _build_subtrees(
    ngrams: pa.Table, depth: int, position: int
) -> tuple[list[_Level], np.ndarray, np.ndarray]:
    """Build the subtrees for one bit position. Return the levels (leaves first) and each n-gram's leaf key and bit."""
    keys = ngrams["key"].to_numpy()
    counts = ngrams["count"].to_numpy()
    byte, context = np.divmod(keys, 256**depth)
    decision, bits = np.divmod((256 + byte) >> (7 - position), 2)
    leaf_keys = decision * 256**depth + context
    levels = [
        _build_weighted_level(leaf_keys, counts * (1 - bits), counts * bits, None)
    ]
    for _ in range(depth - _SHARED_LEVELS):
        levels.append(levels[-1].parents())
    return levels, leaf_keys, bits


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> Keys:
    """Pack each byte and end-of-text marker, with its ``depth`` preceding bytes, into a little-endian integer."""
    data, offsets = text_bytes(texts)
    padded = np.insert(data, np.repeat(offsets, depth), _BOUNDARY_BYTE)
    is_valid = np.ones(len(padded) - depth, bool)
    ends = offsets[1:] + depth * np.arange(len(offsets) - 1)
    is_valid[(ends[:, None] + np.arange(1, depth)).ravel()] = False
    ngrams = uint64_windows(padded)[: len(is_valid)] & np.uint64(
        (1 << 8 * (depth + 1)) - 1
    )
    return ngrams[is_valid], sizes_to_offsets(np.diff(offsets) + 1)


def _score_ngrams(
    rows: DataFrame, depth: int, intermediates: IntermediateTables
) -> DataFrame:
    """Return ``key, uses, score`` with the log10 probability of each byte in each of its observed contexts."""
    ngrams_df, ngram_count = intermediates.save(
        count_keys(
            rows, lambda texts: _extract_byte_ngrams(lowercase_ascii(texts), depth)
        )
    )
    recent_context = F.shiftright("key", 8 * (depth - _SHARED_LEVELS)).bitwiseAND(
        256**_SHARED_LEVELS - 1
    )
    shard_id = F.pmod(
        F.xxhash64(recent_context),
        estimate_partition_count(intermediates.spark, ngram_count, _GRAMS_PER_SHARD),
    )
    shards = ngrams_df.withColumn("shard", shard_id).groupBy("shard")

    def compute_roots(shard: pa.Table) -> pa.Table:
        roots = [
            _build_subtrees(shard, depth, position)[0][-1] for position in range(8)
        ]
        names = ["key", "zeros", "ones", "log_weighted"]
        return pa.concat_tables(
            pa.table([root.keys >> 8, root.zeros, root.ones, root.log_weighted], names)
            for root in roots
        )

    roots_by_parent = shards.applyInArrow(
        compute_roots, "key long, zeros long, ones long, log_weighted double"
    ).groupBy("key")
    parent_totals = roots_by_parent.sum("zeros", "ones", "log_weighted").toArrow()
    parent_level = _build_weighted_level(
        *(column.to_numpy() for column in parent_totals.sort_by("key").columns)
    )
    shared_levels = intermediates.spark.sparkContext.broadcast(
        [tuple(parent_level), tuple(parent_level.parents())]
    )

    def score_shard(shard: pa.Table) -> pa.Table:
        score = np.zeros(len(shard))
        upper_levels = [_Level(*level) for level in shared_levels.value]
        for position in range(8):
            levels, leaf_keys, bits = _build_subtrees(shard, depth, position)
            subtree_probs = _mix_upwards(levels, np.arange(len(shard)), bits, 0.0)
            upper_indices = np.searchsorted(
                upper_levels[0].keys, leaf_keys >> 8 * (depth - 1)
            )
            score += np.log10(
                _mix_upwards(upper_levels, upper_indices, bits, subtree_probs)
            )
        keys = shard["key"].to_numpy().view(np.uint64) * GOLDEN_GAMMA
        return pa.table(
            {"key": keys.view(np.int64), "uses": shard["uses"], "score": score}
        )

    return intermediates.table(
        shards.applyInArrow(score_shard, "key long, uses long, score double")
    )


def score_texts(
    docs: DataFrame,
    held_out: Column,
    depth: int = 4,
    broadcast_entries: int = BROADCAST_ENTRIES,
) -> DataFrame:
    """Train on the documents that are not ``held_out`` and score all documents, after ASCII lowercasing.

    ``score`` is the log10 probability of the text's bytes and end marker, using contexts of up to ``depth`` bytes
    (2 to 6), and ``bits_per_byte`` is their mean code length. As a baseline, ``base_score`` is the log10 probability
    of the text's ``n_tokens`` tokens (its words plus an end marker) under an add-one smoothed unigram model.
    ``n_known`` counts those seen among the ``train_tokens`` training tokens. Words are compared by 64-bit hash.

    Returns one row per input row, with its ``doc_id`` and ``held_out``. Rows count independently, regardless of id.
    Null texts are treated as empty, and rows where ``held_out`` is null are used for training. With no training
    data, each byte costs eight bits. Texts are never truncated. Other columns are ignored. Empty input returns no rows.
    """
    if not _SHARED_LEVELS <= depth <= 6:
        raise ValueError("depth must be 2 to 6")
    rows = select_id_and_text(docs, (~held_out.eqNullSafe(True)).alias("learn"))

    def extract_features(batch: pa.RecordBatch) -> tuple[dict, list[Keys]]:
        texts = lowercase_ascii(batch["text"])
        words = word_hashes(texts)
        ngrams = _extract_byte_ngrams(texts, depth)
        sizes = {"n_tokens": np.diff(words[1]) + 1, "symbols": np.diff(ngrams[1])}
        return {"doc_id": batch["doc_id"], "learn": batch["learn"], **sizes}, [
            words,
            (ngrams[0] * GOLDEN_GAMMA, ngrams[1]),
        ]

    with IntermediateTables(docs.sparkSession) as intermediates:
        word_counts_df = intermediates.table(
            count_keys(rows, lambda texts: word_hashes(lowercase_ascii(texts)))
        )
        in_vocab = F.col("count") > 0
        train_doc_count = rows.filter("learn").count()
        word_count, vocab_size = word_counts_df.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count_if(in_vocab)
        ).first()
        token_count, vocab_size = word_count + train_doc_count, vocab_size + min(
            train_doc_count, 1
        )
        unigrams_df = word_counts_df.withColumns(
            {"log_count": F.log10(F.col("count") + 1), "known": in_vocab.cast("double")}
        )
        tables = [unigrams_df.drop("count"), _score_ngrams(rows, depth, intermediates)]
        schema = "doc_id long, learn boolean, n_tokens long, symbols long"
        sums_df = intermediates.result(
            sum_weights(
                rows, extract_features, schema, tables, intermediates, broadcast_entries
            )
        )

    base_score = (
        F.col("log_count")
        + math.log10(train_doc_count + 1)
        - F.col("n_tokens") * math.log10(token_count + vocab_size + 1)
    )
    return sums_df.select(
        "doc_id",
        (~F.col("learn")).alias("held_out"),
        "n_tokens",
        (F.col("known").cast("long") + min(train_doc_count, 1)).alias("n_known"),
        F.lit(token_count).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        (-math.log2(10) * F.col("score") / F.col("symbols")).alias("bits_per_byte"),
    )
