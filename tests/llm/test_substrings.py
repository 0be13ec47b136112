import random
import re
from collections import Counter

import pytest

from starloom.llm import exchange, substrings
from starloom.llm.substrings import longest_repeats, remove_repeated_passages
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    split_into_words,
)
from tests.support import assert_same_rows, collect_dicts


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(substrings, "_BLOCK_BYTES", 4000)
    monkeypatch.setattr(substrings, "_BUCKET_BYTES", 20_000)


@pytest.fixture
def relays(monkeypatch, small_blocks):
    monkeypatch.setattr(exchange, "_MOST_DIRECT_BUCKETS", 1)


def windows(text, length):
    words = split_into_words(text)
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def deduplicate_substrings_brute_force(rows, length):
    first_doc_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for window in windows(text, length):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, window in enumerate(windows(text, length))
            if first_doc_by_window[window] != doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(length)
        }
        words = split_into_words(text)
        yield doc_id, len(words), len(removed_positions), sorted(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def summary(result):
    for row in collect_dicts(result):
        removed_positions = [
            position
            for span in row["removed"]
            for position in range(span["start"], span["end"])
        ]
        yield row["doc_id"], row["n_words"], row[
            "n_removed"
        ], removed_positions, split_into_words(row["text"])


def generate_overlapping_documents():
    rng = random.Random(1)
    source_words = generate_text("source", 400).split()
    for doc_id in rng.sample(range(1000), 120):
        starts = (rng.randrange(400) for _ in range(4))
        passages = (
            " ".join(source_words[start : start + rng.randrange(30)])
            for start in starts
        )
        yield doc_id, f"\n{generate_text(doc_id, rng.randrange(4))} ".join(passages)


@pytest.mark.parametrize("window, first_length", [(13, 4), (8, 1), (3, 4)])
def test_passage_removal_matches_brute_force(spark, small_blocks, window, first_length):
    rows = [*generate_overlapping_documents(), *make_edge_case_rows()]
    result = remove_repeated_passages(documents(spark, rows), window, first_length)
    assert_same_rows(summary(result), deduplicate_substrings_brute_force(rows, window))


def test_relay_shuffle_preserves_results_without_recomputing_levels(spark, relays):
    rows = [*generate_overlapping_documents(), *make_edge_case_rows()]
    result = remove_repeated_passages(documents(spark, rows))
    assert_same_rows(summary(result), deduplicate_substrings_brute_force(rows, 13))
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    relay_exchanges = re.findall(
        r"(Reused)?Exchange .*hashpartitioning\(relay", final_plan
    )
    assert Counter(relay_exchanges) == {"": 3, "Reused": 3}


def test_rejects_zero_length_windows(spark):
    for operator in (remove_repeated_passages, longest_repeats):
        with pytest.raises(ValueError):
            operator(documents(spark, []), first_length=0)


def test_preserves_whitespace_and_other_columns(spark):
    passage = generate_text("passage", 13)
    rows = [
        (1, f" {passage}\n"),
        (2, f"Title\n\n{passage} and\tmore "),
        (3, None),
        (4, " \n"),
    ]
    result = remove_repeated_passages(add_conflicting_columns(documents(spark, rows)))
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(result)}
    assert [rows_by_id[doc_id]["text"] for doc_id in (1, 2, 3, 4)] == [
        rows[0][1],
        "Title\n\nand\tmore ",
        None,
        " \n",
    ]
    assert (
        rows_by_id[2]["block"],
        rows_by_id[2]["a.b"],
        rows_by_id[2]["lang"],
        rows_by_id[2]["n_words"],
    ) == ("block", "a.b", "en", 16)


def test_heavily_duplicated_row_is_distributed_across_blocks(spark, small_blocks):
    rows = [(1, generate_text("hot")), *[(2, generate_text("hot"))] * 200]
    assigned_df, _ = substrings._assign_blocks(documents(spark, rows))
    assert (
        max(Counter(row["block"] for row in collect_dicts(assigned_df)).values()) < 30
    )
    assert_same_rows(
        summary(remove_repeated_passages(documents(spark, rows))),
        deduplicate_substrings_brute_force(rows, 13),
    )


def test_all_levels_reuse_one_text_shuffle(spark):
    result = remove_repeated_passages(
        documents(spark, generate_overlapping_documents())
    )
    result.collect()
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
        == 3
    )


def test_window_length_doubles_until_no_repeats_remain(spark, small_blocks):
    rows = [
        *list(generate_overlapping_documents())[:12],
        (1, None),
        (2, generate_text("twice", 40)),
        (2, generate_text("twice", 40)),
        (3, "a b c"),
    ]
    window_counts = Counter(
        window
        for _, text in rows
        for length in (4, 8, 16, 32, 64)
        for window in windows(text, length)
    )

    def get_longest_repeat_length(text):
        return max(
            (
                n
                for n in (4, 8, 16, 32, 64)
                if any(window_counts[window] > 1 for window in windows(text, n))
            ),
            default=0,
        )

    assert_same_rows(
        longest_repeats(documents(spark, rows)),
        [(doc_id, get_longest_repeat_length(text)) for doc_id, text in rows],
    )
