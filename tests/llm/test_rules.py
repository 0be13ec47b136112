import math
import random
from collections import Counter, defaultdict
from functools import partial
from statistics import geometric_mean

import pytest
from pyspark.sql import functions as F

from starloom.llm.frames import IntermediateTables
from starloom.llm.perplexity import NgramModel
from starloom.llm.rules import evaluate_quality
from starloom.operators.sizing import estimate_input_bytes
from tests.llm.support import (
    documents,
    junk,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    split_into_words,
)
from tests.support import assert_same_rows, collect_dicts

SIGNAL_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NUM_SPECIAL_TOKENS = 2


def compute_expected_signals(doc_id, text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def get_ngrams(text, order):
    tokens = ["<s>"] * (order - 1) + split_into_words(text) + ["</s>"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def build_kneser_ney_model(counts, vocab_size, full_counts=None):
    """Return a reference Kneser-Ney n-gram probability function, with discounts estimated from ``full_counts`` if given."""
    if () in counts:
        return lambda ngram: 1 / vocab_size
    lower_order = build_kneser_ney_model(
        Counter(ngram[1:] for ngram in counts),
        vocab_size,
        full_counts and Counter(ngram[1:] for ngram in full_counts),
    )
    n = Counter((full_counts or counts).values())
    discounts = [0.5, 1, 1.5]
    if all(n[frequency] for frequency in (1, 2, 3, 4)):
        estimated = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        discounts = estimated if min(estimated) > 0 else discounts
    counts_by_context = defaultdict(list)
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)

    def discount(count):
        return [0, *discounts][min(count, 3)]

    def probability(ngram):
        context_counts = counts_by_context.get(ngram[:-1])
        if not context_counts:
            return lower_order(ngram[1:])
        return (
            counts[ngram]
            - discount(counts[ngram])
            + sum(map(discount, context_counts)) * lower_order(ngram[1:])
        ) / sum(context_counts)

    return probability


def test_signals_match_brute_force(spark):
    repeated_passage = generate_text("half", 25)
    rows = [*make_edge_case_rows(), *((20 + n, junk(n)) for n in range(3))]
    rows += [
        (30, f"{repeated_passage} {generate_text(1, 50)} {repeated_passage}"),
        (31, "a\na \na"),
    ]
    result = evaluate_quality(add_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        result.select(*SIGNAL_COLUMNS), [compute_expected_signals(*row) for row in rows]
    )
    assert result.filter(
        "kept IS NULL OR (kept AND base_failed) OR NOT perplexity >= 1"
    ).isEmpty()


@pytest.mark.parametrize("order", [1, 3, 5])
def test_perplexity_matches_reference_beyond_broadcast_limit(spark, order):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(60)]
    weights = [1 / rank**1.3 for rank in range(1, 61)]
    rows = [(0, " ".join(vocabulary)), (1, None)]
    rows += [
        (n, " ".join(rng.choices(vocabulary, weights, k=60))) for n in range(2, 50)
    ]
    model = NgramModel(order, broadcast_entries=20, leave_one_out=False)
    result = evaluate_quality(
        documents(spark, rows), model=model, learn_from=F.col("doc_id") < 40
    )
    probability = build_kneser_ney_model(
        Counter(g for _, text in rows[:40] for g in get_ngrams(text, order)),
        60 + NUM_SPECIAL_TOKENS,
    )

    def perplexity(text):
        log_probs = [math.log(probability(ngram)) for ngram in get_ngrams(text, order)]
        return math.exp(-sum(log_probs) / len(log_probs))

    assert_same_rows(
        result.select("doc_id", "perplexity"),
        [(doc_id, perplexity(text)) for doc_id, text in rows],
    )


def test_training_documents_use_leave_one_out_scoring(spark):
    rng = random.Random(7)
    texts = [
        None,
        *(
            " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(30))
            for _ in range(24)
        ),
    ]
    counts = Counter(ngram for text in texts[:20] for ngram in get_ngrams(text, 3))
    vocab_size = (
        len({word for text in texts[:20] for word in split_into_words(text)})
        + NUM_SPECIAL_TOKENS
    )

    def probability(in_training_set, ngram):
        return build_kneser_ney_model(
            counts - Counter([ngram] * in_training_set), vocab_size, counts
        )(ngram)

    docs = documents(spark, list(enumerate(texts)))
    model = NgramModel(broadcast_entries=20)
    result = evaluate_quality(docs, model=model, learn_from=F.col("doc_id") < 20)
    expected = [
        1 / geometric_mean(probability(n < 20, g) for g in get_ngrams(text, 3))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(result.select("doc_id", "perplexity"), list(enumerate(expected)))


def test_perplexity_matches_reference_when_frequent_word_exceeds_cell_limit(spark):
    rng = random.Random(5)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(30))
        for _ in range(20)
    ]
    counts = Counter(ngram for text in texts for ngram in get_ngrams(text, 3))
    vocab_size = (
        len({word for text in texts for word in split_into_words(text)})
        + NUM_SPECIAL_TOKENS
    )

    def probability(ngram):
        return build_kneser_ney_model(counts - Counter([ngram]), vocab_size, counts)(
            ngram
        )

    result = evaluate_quality(
        documents(spark, list(enumerate(texts))), model=NgramModel(cell_ngrams=100)
    )
    expected = [
        1 / geometric_mean(map(probability, get_ngrams(text, 3))) for text in texts
    ]
    assert_same_rows(result.select("doc_id", "perplexity"), list(enumerate(expected)))


def test_does_not_materialize_full_ngram_table(spark, monkeypatch):
    saved_sizes = []
    original_save = IntermediateTables.save
    texts = [generate_text(n, 4000) for n in range(25)]

    def save_and_record_size(self, df):
        saved = original_save(self, df)
        saved_sizes.append(estimate_input_bytes(saved.rows))
        return saved

    monkeypatch.setattr(IntermediateTables, "save", save_and_record_size)
    assert evaluate_quality(documents(spark, list(enumerate(texts)))).count() == len(
        texts
    )
    assert sum(saved_sizes) < sum(map(len, texts))


def test_gibberish_has_higher_perplexity_than_rare_words(spark):
    texts = [generate_text(n, 200) for n in range(200)]
    frequent_words = dict(Counter(split_into_words(" ".join(texts))).most_common(500))
    # Synthetic corruption: replace every rare word in a clean document with gibberish.
    corrupted = " ".join(
        word if word in frequent_words else f"q{n}z"
        for n, word in enumerate(split_into_words(texts[0]))
    )
    result = evaluate_quality(
        documents(spark, [*enumerate(texts), (-1, corrupted)]),
        learn_from=F.col("doc_id") > 0,
    )
    perplexity_by_id = {
        row["doc_id"]: row["perplexity"] for row in collect_dicts(result)
    }
    assert perplexity_by_id[-1] > 1.05 * perplexity_by_id[0]


def random_walk(choice, letter, choices):
    """Generate Markov chain text in which each word has ``choices`` possible successors."""
    word_id, words = choice.randrange(499), []
    for _ in range(100):
        word_id = (7 * word_id + choice.randrange(choices)) % 499
        words.append(f"{letter}{word_id}")
    return " ".join(words)


def test_duplicate_cluster_is_evaluated_as_single_document(spark):
    make_text = partial(random_walk, random.Random(4), "a")
    rows = [(n, make_text(12)) for n in range(300)]
    clean = make_text(12)
    edited = make_text(12)
    noise = make_text(499)
    rows += [(1000 + n, clean) for n in range(300)] + [
        (2000 + n, f"{edited} a{n}") for n in range(300)
    ]
    rows += [(-n, noise) for n in range(1, 41)]
    scored_rows = collect_dicts(
        evaluate_quality(documents(spark, rows), model=NgramModel(2))
    )
    assert {row["doc_id"] for row in scored_rows if not row["kept"]} == set(
        range(-40, 0)
    )


def test_perplexity_bounds_are_computed_per_language(spark):
    make_text = partial(random_walk, random.Random(3))
    rows = [
        *((n, make_text("a", 2), "plain") for n in range(300)),
        *((n, make_text("b", 12), None) for n in range(300, 600)),
    ]
    listing = " ".join(f"item{n} |" for n in range(50))
    rows += [
        (-1, make_text("a", 499), "plain"),
        (-2, make_text("b", 12), "plain"),
        (-3, make_text("a", 2), None),
        (-4, listing, None),
    ]
    scored_rows = collect_dicts(
        evaluate_quality(documents(spark, rows), model=NgramModel(2))
    )
    assert {row["doc_id"] for row in scored_rows if not row["kept"]} == {-1, -2, -3, -4}
    assert {
        row["doc_id"] for row in scored_rows if row["perplexity"] < row["lower_band"]
    } == {-3}
    # The listing has high perplexity because its items appear in no other document.
    assert {
        row["doc_id"] for row in scored_rows if row["perplexity"] > row["upper_band"]
    } == {-1, -2, -4}


def test_rejects_zero_ngram_order():
    with pytest.raises(ValueError, match="at least 1"):
        NgramModel(order=0)
