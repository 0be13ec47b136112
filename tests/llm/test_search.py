import math

import numpy as np
import pytest

from starloom.llm import search
from starloom.llm.search import max_score, quantize, find_top_matches
from tests.llm.support import add_conflicting_columns
from tests.support import assert_same_rows

INVALID_EMBEDDINGS = [
    (None, [1.0]),
    (500, None),
    (505, [1.0, None]),
    (510, [math.nan]),
    (515, [-math.inf]),
    (520, [math.inf]),
]


def find_top_k_brute_force(rows, k):
    quantized = [
        (vec_id, tuple(math.floor(64 * x) for x in vector)) for vec_id, vector in rows
    ]
    for query_id, query in {row for row in quantized if row[0] % 5 == 0}:
        scores = [
            (sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in quantized
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def matches(spark, rows, k):
    vectors = quantize(
        add_conflicting_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        ),
        64,
    )
    return find_top_matches(vectors.filter("vec_id % 5 = 0"), vectors, k)


def test_merged_shard_results_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "_SHARD_VALUES", 2000)
    monkeypatch.setattr(search, "_BLOCK_VALUES", 240)
    monkeypatch.setattr(search, "_QUERIES_AT_ONCE", 16)
    rows = list(enumerate(np.random.default_rng(5).normal(0, 0.3, (400, 8)).tolist()))
    rows += [
        *((600 + n, rows[3][1]) for n in range(200)),
        rows[10],
        rows[11],
        (15, [0.5] * 8),
    ]
    rows += [
        (-5, []),
        (-10, [0.0] * 8),
        (-15, [-1.0, 2.0]),
        (-20, [1e7 + 1 / 64, 3.0]),
        (-25, [1e7 + 3 / 64, -1.0]),
    ]
    assert_same_rows(
        matches(spark, rows + INVALID_EMBEDDINGS, 7), find_top_k_brute_force(rows, 7)
    )


@pytest.mark.parametrize(
    "rows",
    [[(0, [1.0])], [(0, [1.0]), (1, [-1.0]), (2, [-0.5])], [(1, [1.0]), (2, [1.0])]],
)
def test_returns_all_candidates_when_fewer_than_k(spark, rows):
    assert_same_rows(matches(spark, rows, 20), find_top_k_brute_force(rows, 20))


def test_supports_large_magnitude_queries_and_candidates(spark, monkeypatch):
    monkeypatch.setattr(search, "_SHARD_VALUES", 8)
    rows = [(n, [n / 64, 1.0]) for n in range(1, 12)]
    rows += [
        (15, [2.0**46 + 1 / 64, 1 / 64]),
        (16, [3.0, 4e7]),
        (20, [0.0, 1.0, 1e30]),
        (21, [-1e30, -1e30]),
    ]
    assert_same_rows(matches(spark, rows, 4), find_top_k_brute_force(rows, 4))


@pytest.mark.parametrize("component", [1e30, 2.0**51, -1e30])
def test_raises_when_score_overflows_int64(spark, component):
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        matches(spark, [(0, [1.0]), (1, [component])], 2).collect()


def test_max_score_prunes_postings_without_changing_results():
    postings = np.floor(np.random.default_rng(6).normal(0, 8, (64, 8000))).astype(
        np.int64
    )
    weights, ids = postings.T[:50], np.arange(8000)
    top_scores, top_ids, postings_scored = max_score(
        weights, ids[:50], postings, ids, 10
    )
    scores = np.where(ids[:50, None] == ids, -(10**9), weights @ postings)
    assert np.array_equal(top_ids, np.argsort(-scores, axis=1, kind="stable")[:, :10])
    assert np.array_equal(top_scores, np.take_along_axis(scores, top_ids, axis=1))
    assert postings_scored < 0.85 * len(weights) * postings.size
