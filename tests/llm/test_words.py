import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.arrays import (
    SortedHashIndex,
    sizes_to_offsets,
    pack_rows,
    unpack_rows,
)
from starloom.llm.words import find_words, lowercase_ascii, slice_batches, window_hashes
from tests.llm.support import lower, split_into_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text(" \t\n\x0b\x00\u00a0aAZé😀", max_size=40), max_size=8
)
HASHES_STRATEGY = st.lists(
    st.integers(0, 2**64 - 1) | st.sampled_from([0, 1, 2**64 - 1])
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_find_words_on_sliced_array_matches_regex(texts):
    words = find_words(
        lowercase_ascii(pa.array(["skipped text"] * 9 + texts, pa.string())[9:])
    )
    expected = [split_into_words(lower(text)) for text in texts]
    flattened = sum(expected, [])
    assert words.strings().to_pylist() == flattened
    assert words.counts().tolist() == [len(doc_words) for doc_words in expected]
    assert (
        len(set(zip(flattened, words.hashes())))
        == len(set(flattened))
        == len(set(words.hashes()))
    )


@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 13))
@settings(deadline=None)
def test_window_hashes_are_equal_iff_words_are_equal(words, length):
    hashes = window_hashes(find_words(pa.array([" ".join(words)])).hashes(), length)
    windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@given(HASHES_STRATEGY, HASHES_STRATEGY)
@settings(deadline=None)
def test_sorted_hash_index_finds_only_indexed_values(indexed, queries):
    indexed = sorted(set(indexed))
    positions = SortedHashIndex(np.array(indexed, np.uint64)).find(
        np.array(indexed + queries, np.uint64)
    )
    assert positions.tolist() == [
        indexed.index(value) if value in indexed else len(indexed)
        for value in indexed + queries
    ]


@given(st.lists(HASHES_STRATEGY.filter(len), max_size=5))
@settings(deadline=None)
def test_pack_and_unpack_rows_round_trip(rows):
    values = np.array(sum(rows, []), np.uint64)
    offsets = sizes_to_offsets([len(row) for row in rows])
    unpacked = unpack_rows(pa.chunked_array([pack_rows(values, offsets)]))
    assert [part.tolist() for part in unpacked] == [values.tolist(), offsets.tolist()]


def test_slice_batches_splits_on_row_boundaries():
    texts = ["abc", None, "x" * 50, "", "de", "f"]
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], size=10)
    ]
    assert batches == [texts[:3], texts[3:]]
