import itertools

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import near_duplicates
from starloom.llm.arrays import sizes_to_offsets, mix64
from starloom.llm.minhash import MinHash
from starloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    documents,
    apply_random_edits,
    lower,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    split_into_words,
)
from tests.support import assert_same_rows


def get_shingles(text):
    words = split_into_words(lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_near_duplicates_brute_force(rows):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in itertools.combinations(
        [row for row in shingle_sets if row[0] is not None], 2
    ):
        if left and 100 * len(left & right) >= 75 * (
            len(left) + len(right) - len(left & right)
        ):
            low, high = sorted((cluster_ids[left_id], cluster_ids[right_id]))
            cluster_ids = {
                doc_id: low if label == high else label
                for doc_id, label in cluster_ids.items()
            }
    return [
        (doc_id, len(shingles), cluster_ids[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def corpus():
    """Build rows with edited copies above and below the threshold, a long chain, a shared passage, and a pair at exactly 0.75."""
    base = generate_text("base", 150)
    passage = generate_text("passage", 70)
    texts = [
        *(apply_random_edits(base, n, n % 7) for n in range(140)),
        *(make_numbered_words("chain", 10 * n, 10 * n + 100) for n in range(40)),
        *(f"{passage} {generate_text(n, 15)}" for n in range(60)),
        *(make_numbered_words("tie", 0, size) for size in (34, 44)),
        *(make_numbered_words("miss", 0, size) for size in (33, 43)),
    ]
    return [
        *((100 + 37 * n % 251, text) for n, text in enumerate(texts)),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize("chunk_members", [256, 6])
def test_clusters_match_brute_force(spark, monkeypatch, chunk_members):
    monkeypatch.setattr(near_duplicates, "_CHUNK_MEMBERS", chunk_members)
    assert_same_rows(
        find_near_duplicates(documents(spark, corpus())),
        find_near_duplicates_brute_force(corpus()),
    )


def test_shared_passage_sends_only_near_duplicates_across_chunks(spark, monkeypatch):
    passage = generate_text("passage", 100)
    rows = [
        (n, f"{passage} {make_numbered_words(f'own{n}w', 0, 50)}") for n in range(200)
    ]
    rows += [(1000 + n, apply_random_edits(text, n, 2)) for n, text in rows[:5]]
    cross_chunk_ids = set()
    original_links_across = near_duplicates._links_across

    def spy_links_across(members_df, cross_chunk_df, *args):
        cross_chunk_ids.update(
            row.doc_id
            for row in members_df.join(cross_chunk_df, "node", "left_semi")
            .select("doc_id")
            .collect()
        )
        return original_links_across(members_df, cross_chunk_df, *args)

    monkeypatch.setattr(near_duplicates, "_CHUNK_MEMBERS", 6)
    monkeypatch.setattr(near_duplicates, "_links_across", spy_links_across)
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)),
        find_near_duplicates_brute_force(rows),
    )
    assert cross_chunk_ids and cross_chunk_ids <= {*range(5), *range(1000, 1005)}


@pytest.mark.parametrize("threshold", [0.5, 0.75, 0.8])
@pytest.mark.parametrize("first", [(1,), (2, 3, 5, 8), tuple(range(1, 10))])
def test_sets_meeting_jaccard_threshold_share_a_probe(threshold, first):
    sets = [
        first,
        *(
            subset
            for size in range(1, 10)
            for subset in itertools.combinations(range(1, 10), size)
        ),
    ]
    shingles = np.concatenate(
        [np.sort(mix64(np.array(subset, np.uint64))) for subset in sets]
    )
    probes, offsets = MinHash(threshold).probes(
        shingles, sizes_to_offsets([len(subset) for subset in sets])
    )
    sets_with_probes = [
        (set(subset), set(part.tolist()))
        for subset, part in zip(sets, np.split(probes, offsets[1:-1]))
    ]
    for (left, left_probes), (right, right_probes) in itertools.combinations(
        sets_with_probes, 2
    ):
        assert (
            left_probes & right_probes
            or len(left & right) / len(left | right) < threshold
        )


def test_keeps_one_unchanged_row_per_cluster(spark, as_if_large):
    text = generate_text("copied", 200)
    expected = [
        (1, text),
        (4, None),
        (5, None),
        (6, generate_text("own")),
        (None, text),
    ]
    docs = add_conflicting_columns(
        documents(
            spark,
            [
                *expected,
                (1, text),
                (2, apply_random_edits(text, 0, 1)),
                *[(3, text)] * 50,
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 2
    )
    assert_same_rows(
        deduplicated_df, add_conflicting_columns(documents(spark, expected))
    )


def test_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs():
    minhash = MinHash()

    def count_candidate_and_retained_pairs(shared_shingles):
        texts = [
            make_numbered_words(f"p{pair}w", 0, stop)
            for pair in range(300)
            for stop in (shared_shingles + 4, 104)
        ]
        signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
        shares_bucket = (
            minhash.buckets(signatures[::2]) == minhash.buckets(signatures[1::2])
        ).any(axis=1)
        return shares_bucket.sum(), len(
            minhash.survivors(signatures, np.arange(0, 600, 2), np.arange(1, 600, 2))[0]
        )

    assert count_candidate_and_retained_pairs(75) == (300, 300)
    num_candidates, num_retained = count_candidate_and_retained_pairs(45)
    assert num_candidates > 100 and num_retained == 0


def test_pruning_bound_matches_posterior_tail():
    minhash = MinHash(miss_probability=1e-3)
    grid = np.linspace(0, 1, 200_001)

    def tail_probability(agreements):
        density = grid**agreements * (1 - grid) ** (64 - agreements)
        return density[grid >= 0.75].sum() / density.sum()

    min_agreements = minhash.fewest_agreements[1]
    assert (
        tail_probability(min_agreements - 1)
        < 1e-3 / len(minhash.fewest_agreements)
        <= tail_probability(min_agreements)
    )
    assert (1 - 0.75**minhash.band_rows) ** minhash.bands <= 1e-3
