import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from starloom.llm import context_tree, counting
from starloom.llm.context_tree import score_texts
from tests.llm.support import (
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    split_into_words,
)
from tests.support import assert_same_rows, collect_dicts


def get_bit_contexts(text, depth):
    """Yield ``(prefix, context, bit)`` for each bit of the text.

    The prefix holds the current byte's earlier bits; the context holds the preceding bytes, most recent first.
    """
    data = b"\xff" * depth + lower(text).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits, context = f"{data[offset]:08b}", data[offset - depth : offset][::-1]
        yield from ((bits[:n], context, int(bits[n])) for n in range(8))


def build_reference_model(texts, depth):
    """Build a reference context tree weighting model that returns a bit's log10 probability.

    The probability is the ratio of the weighted probabilities of the training data with and without that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for (prefix, context, bit), frequency in Counter(
        bit_context for text in texts for bit_context in get_bit_contexts(text, depth)
    ).items():
        for length in range(depth + 1):
            counts[prefix, context[:length]][bit] += frequency
            children[prefix, context[:length]].add(context[: length + 1])

    @cache
    def log_weighted_probability(prefix, node, context=None, bit=None):
        zeros, ones = (
            count + (bit == value) for value, count in enumerate(counts[prefix, node])
        )
        log_estimate = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
        )
        log_estimate -= math.log(math.pi)
        if len(node) == depth:
            return log_estimate
        next_node = context and context[: len(node) + 1]
        log_split = sum(
            log_weighted_probability(prefix, child)
            for child in children[prefix, node] - {next_node}
        )
        log_split += (
            log_weighted_probability(prefix, next_node, context, bit)
            if next_node
            else 0
        )
        return max(log_estimate, log_split) + math.log(
            (1 + math.exp(-abs(log_estimate - log_split))) / 2
        )

    def log10_probability(prefix, context, bit):
        return (
            log_weighted_probability(prefix, b"", context, bit)
            - log_weighted_probability(prefix, b"")
        ) / math.log(10)

    return log10_probability


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_match_reference_across_shards(spark, monkeypatch, depth):
    monkeypatch.setattr(context_tree, "_GRAMS_PER_SHARD", 200)
    monkeypatch.setattr(counting, "_HELD_COUNTS", 100)
    rows = [
        *((100 + n, generate_text(n, 25)) for n in range(20)),
        *(row for row in make_edge_case_rows() if len(row[1] or "") < 500),
    ]
    result_df = score_texts(
        documents(spark, rows), F.col("doc_id") % 3 == 2, depth, broadcast_entries=50
    )
    model = build_reference_model(
        [text for doc_id, text in rows if doc_id is None or doc_id % 3 != 2], depth
    )
    expected = sorted(
        sum(model(*bit_context) for bit_context in get_bit_contexts(text, depth))
        for _, text in rows
    )
    assert sorted(row["score"] for row in collect_dicts(result_df)) == pytest.approx(
        expected, rel=1e-7
    )


def test_unigram_baseline_matches_brute_force(spark):
    rows = [
        (doc_id, text, doc_id in (1, 5, 7, 11))
        for doc_id, text in make_edge_case_rows()
    ]
    counts = Counter(
        token
        for _, text, held_out in rows
        if not held_out
        for token in [*split_into_words(lower(text)), None]
    )
    total = sum(counts.values())

    def build_expected_row(doc_id, text, held_out):
        token_counts = [
            counts[token] for token in [*split_into_words(lower(text)), None]
        ]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        return (
            doc_id,
            held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            score,
        )

    result_df = score_texts(
        add_conflicting_columns(documents(spark, make_edge_case_rows())),
        F.col("doc_id").isin(1, 5, 7, 11),
    )
    assert_same_rows(
        result_df.drop("score", "bits_per_byte"),
        [build_expected_row(*row) for row in rows],
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    result_df = score_texts(documents(spark, [(1, "né"), (2, None)]), F.lit(True))
    expected = [(1, 0, 0, 0.0, 8.0), (2, 0, 0, 0.0, 8.0)]
    assert_same_rows(
        result_df.select(
            "doc_id", "n_known", "train_tokens", "base_score", "bits_per_byte"
        ),
        expected,
    )
