"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Each dimension is a term, and its values in a shard, sorted by id, are that term's postings. Every term has an upper
bound on its score contribution. Once a query has k results, terms whose combined bounds cannot exceed the k-th score
are non-essential. Only essential terms are traversed; the rest are probed while a vector can still reach the top k.
Each pair of query block and shard is processed in a task of bounded size, and the per-shard results are merged.
Vectors large enough to overflow the upper bounds are scored exhaustively with arbitrary-precision integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    sizes_to_offsets,
    list_offsets,
    ranges,
    offsets_to_row_indices,
)

# Number of values per shard and per query block. Larger blocks mean each shard is replicated fewer times.
_SHARD_VALUES = _BLOCK_VALUES = 1 << 20
_QUERIES_AT_ONCE = 512
_FIRST_STRETCH, _LONGEST_STRETCH = 128, 2048
# Probing costs more per value than traversing, so non-essential bounds may sum to at most threshold / this divisor.
_NON_ESSENTIAL_DIVISOR = 2
_NO_SCORE = np.iinfo(np.int64).min
_OVERFLOW_MESSAGE = "a score among the best does not fit in 64 bits"

# Query row indices, vector row indices, and their scores.
_Hits = tuple[np.ndarray, np.ndarray, pa.Array]


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id, terms``, with each ``embedding`` component ``x`` quantized to ``floor(scale * x)`` as a double.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        # Larger doubles are already integral, and may not fit in the long that ``floor`` returns.
        return F.when(
            F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_vectors.select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", quantize_component).alias("terms"),
    )


def _to_matrix(terms: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lists = terms.combine_chunks()
    offsets = list_offsets(lists)
    matrix = np.zeros((len(lists), dimensions))
    matrix[
        offsets_to_row_indices(offsets),
        ranges(np.zeros(len(lists), int), np.diff(offsets)),
    ] = lists.flatten().to_numpy()
    return matrix


def _merge_top_k(
    top_scores: np.ndarray,
    top_rows: np.ndarray,
    query_indices: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
):
    """Merge new results into each query's top-k scores and row indices. Ties are broken in favor of earlier rows."""
    num_queries, k = top_scores.shape
    query_indices = np.concatenate(
        (np.repeat(np.arange(num_queries), k), query_indices)
    )
    scores = np.concatenate((top_scores.ravel(), scores))
    rows = np.concatenate((top_rows.ravel(), rows))
    selected = np.lexsort((~scores, query_indices))[
        sizes_to_offsets(np.bincount(query_indices))[:-1, None] + np.arange(k)
    ]
    return scores[selected], rows[selected]


def _score_essential_terms(
    weights: np.ndarray, essential_terms: Iterable[np.ndarray], postings: np.ndarray
) -> np.ndarray:
    """Score every vector on each query's essential terms, without reading any other postings."""
    return np.array(
        [
            query_weights[terms] @ postings[terms]
            for query_weights, terms in zip(weights, essential_terms)
        ]
    ).astype(np.int64)


def max_score(
    weights: np.ndarray,
    own_ids: np.ndarray,
    postings: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top ``k`` scores, their row indices (padded with -1), and the number of postings read.

    ``weights`` has one row per query and ``postings`` one per term. All queries scan together, one chunk at a time.
    """
    upper_bounds = np.maximum(
        np.maximum(weights * postings.max(axis=1), weights * postings.min(axis=1)), 0
    )
    terms_by_bound = np.argsort(upper_bounds, axis=1)
    cumulative_bounds = np.pad(
        np.cumsum(np.sort(upper_bounds, axis=1), axis=1), ((0, 0), (1, 0))
    )
    # Floating-point multiplication is much faster, and is exact as long as every sum fits in the mantissa.
    max_abs_score = (np.abs(weights) @ np.abs(postings).max(axis=1)).max()
    dtype = (
        np.float32
        if max_abs_score < 2**24
        else np.float64 if max_abs_score < 2**53 else np.int64
    )
    top_scores = np.full((len(weights), k), _NO_SCORE)
    top_rows = np.full((len(weights), k), -1)
    start = postings_read = 0
    while start < len(ids):
        chunk = postings[
            :, start : start + min(max(start, _FIRST_STRETCH), _LONGEST_STRETCH)
        ]
        threshold = top_scores[:, -1]
        num_non_essential = (
            cumulative_bounds[:, 1:] <= threshold[:, None] // _NON_ESSENTIAL_DIVISOR
        ).sum(axis=1)
        essential_terms = (
            terms[count:] for terms, count in zip(terms_by_bound, num_non_essential)
        )
        partial_scores = _score_essential_terms(
            weights.astype(dtype), essential_terms, chunk.astype(dtype, order="C")
        )
        postings_read += (weights.size - num_non_essential.sum()) * chunk.shape[1]

        query_indices, rows = np.nonzero(
            partial_scores
            > (
                threshold
                - cumulative_bounds[np.arange(len(weights)), num_non_essential]
            )[:, None]
        )
        scores = partial_scores[query_indices, rows]
        num_unprobed = num_non_essential[query_indices]
        active = np.flatnonzero(num_unprobed)
        while len(active):
            num_unprobed[active] -= 1
            active_queries = query_indices[active]
            remaining = num_unprobed[active]
            terms = terms_by_bound[active_queries, remaining]
            scores[active] += (
                weights[active_queries, terms] * chunk[terms, rows[active]]
            )
            postings_read += len(active)
            active = active[
                (remaining > 0)
                & (
                    scores[active] + cumulative_bounds[active_queries, remaining]
                    > threshold[active_queries]
                )
            ]

        is_hit = (
            (num_unprobed == 0)
            & (scores > threshold[query_indices])
            & (ids[start + rows] != own_ids[query_indices])
        )
        top_scores, top_rows = _merge_top_k(
            top_scores,
            top_rows,
            query_indices[is_hit],
            start + rows[is_hit],
            scores[is_hit],
        )
        start += chunk.shape[1]
    return top_scores, top_rows, postings_read


def _top_k_bigint(
    weights: np.ndarray, own_ids: np.ndarray, terms: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[_Hits]:
    """Yield each query's top ``k`` hits using arbitrary-precision integers.

    A score below the int64 range becomes null rather than raising, since hits from other shards may outrank it.
    """
    to_bigint = np.frompyfunc(int, 1, 1)
    terms = to_bigint(terms)
    for query_index, (query_weights, query_id) in enumerate(zip(weights, own_ids)):
        scores, candidate_rows = terms @ to_bigint(query_weights), np.flatnonzero(
            ids != query_id
        )
        rows = candidate_rows[np.argsort(-scores[candidate_rows], kind="stable")[:k]]
        if len(rows) and scores[rows[0]] >= 2**63:
            raise OverflowError(_OVERFLOW_MESSAGE)
        top_scores = [score if score >= -(2**63) else None for score in scores[rows]]
        yield np.full(len(rows), query_index), rows, pa.array(top_scores, pa.int64())


def _top_k_fixed_width(
    weights: np.ndarray, own_ids: np.ndarray, terms: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[_Hits]:
    weights = weights.astype(np.int64)
    postings = terms.astype(np.int64).T
    for batch_start in range(0, len(weights), _QUERIES_AT_ONCE):
        batch_slice = slice(batch_start, batch_start + _QUERIES_AT_ONCE)
        top_scores, top_rows, _ = max_score(
            weights[batch_slice], own_ids[batch_slice], postings, ids, min(k, len(ids))
        )
        is_hit = top_rows >= 0
        yield batch_start + np.nonzero(is_hit)[0], top_rows[is_hit], pa.array(
            top_scores[is_hit]
        )


def _find_top_k_candidates(
    weights: np.ndarray, own_ids: np.ndarray, terms: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[_Hits]:
    """Yield a superset of each query's top ``k`` hits, scoring every pair in a type wide enough to avoid overflow."""
    max_safe_component = math.sqrt(2**62 / terms.shape[1])
    is_safe_query, is_safe_vector = (
        np.abs(matrix).max(axis=1) <= max_safe_component for matrix in (weights, terms)
    )
    for find_top_k, query_indices, vector_indices in (
        (
            _top_k_fixed_width,
            np.flatnonzero(is_safe_query),
            np.flatnonzero(is_safe_vector),
        ),
        (_top_k_bigint, np.flatnonzero(is_safe_query), np.flatnonzero(~is_safe_vector)),
        (_top_k_bigint, np.flatnonzero(~is_safe_query), np.arange(len(ids))),
    ):
        if len(query_indices) and len(vector_indices):
            for hit_queries, hit_rows, scores in find_top_k(
                weights[query_indices],
                own_ids[query_indices],
                terms[vector_indices],
                ids[vector_indices],
                k,
            ):
                yield query_indices[hit_queries], vector_indices[hit_rows], scores


def find_top_matches(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` inner products, breaking ties by lowest id.

    Both inputs must be in the format returned by ``quantize``. A query never matches a vector with the same id.
    A query with fewer than ``k`` candidates returns them all, and empty input returns no rows. Shorter vectors are
    zero-padded. Duplicate vectors are ranked separately. Identical queries are deduplicated, while different queries
    sharing an id are ranked independently. Other columns are ignored. Nothing is broadcast, so both sides can be any size.

    Scores are exact. The search fails if a returned score would overflow a long, or if a term overflows a double.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = queries.select("vec_id", "terms").distinct()
    vectors = vectors.select("vec_id", "terms")
    num_vectors, dimensions = vectors.agg(
        F.count("*"), F.greatest(F.max(F.size("terms")), F.lit(1))
    ).first()
    num_shards = max(math.ceil(num_vectors * dimensions / _SHARD_VALUES), 1)
    num_blocks = max(math.ceil(queries.count() * dimensions / _BLOCK_VALUES), 1)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    # Shard by row position so that duplicate rows are spread out too. Sorting keeps the assignment deterministic.
    shard_id = F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_shards)
    sharded_vectors = vectors.sortWithinPartitions("vec_id", "terms").withColumn(
        "shard", shard_id
    )
    replicated_queries = queries.select(
        F.col("vec_id").alias("query_id"),
        F.slice("terms", 1, dimensions).alias("weights"),
        F.xxhash64("terms").alias("query_hash"),
        F.pmod(F.xxhash64("vec_id", "terms"), num_blocks).alias("block"),
        explode_range(num_shards).alias("shard"),
    )

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        terms = _to_matrix(shard["terms"], dimensions)
        query_ids = query_block["query_id"].to_numpy()
        weights = _to_matrix(query_block["weights"], dimensions)
        empty = np.empty(0, np.int64)
        query_indices, rows, scores = zip(
            (empty, empty, pa.array(empty)),
            *_find_top_k_candidates(weights, query_ids, terms, ids, k),
        )
        shard_hits = query_block.select(["query_id", "query_hash"]).take(
            np.concatenate(query_indices)
        )
        shard_hits = shard_hits.append_column("vec_id", [ids[np.concatenate(rows)]])
        return shard_hits.append_column("score", pa.concat_arrays(scores))

    replicated_vectors = sharded_vectors.withColumn("block", explode_range(num_blocks))
    cogrouped = replicated_queries.groupBy("block", "shard").cogroup(
        replicated_vectors.groupBy("block", "shard")
    )
    hits = cogrouped.applyInArrow(
        search_shard, "query_id long, query_hash long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    )
    top_hits = hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
    return top_hits.withColumn(
        "score", F.coalesce("score", F.raise_error(_OVERFLOW_MESSAGE))
    )
