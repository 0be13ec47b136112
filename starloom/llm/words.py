"""Vectorized tokenization of text batches into word offsets and hashes, computed directly on the UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    ranges,
    row_sums,
    run_starts,
)

WHITESPACE = " \t\n\x0b\x0c\r"
# Intermediate arrays are tens of times larger than the input, so tasks process this much text at a time.
SLICE_BYTES = 1 << 20
_VARIABLE_WIDTH_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def plain(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the texts as one contiguous array, with nulls replaced by empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the per-text offsets into them."""
    texts = plain(texts)
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lowercase_ascii(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    data, offsets = text_bytes(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    return to_string_array(data + is_upper * np.uint8(ord("a") - ord("A")), offsets)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of string or binary data. Larger values are not split."""
    for batch in batches:
        variable_width_columns = (
            column for column in batch.columns if column.type in _VARIABLE_WIDTH_TYPES
        )
        row_bytes = sum(
            pc.binary_length(column).fill_null(0).to_numpy()
            for column in variable_width_columns
        )
        starts = run_starts(sizes_to_offsets(row_bytes)[:-1] // size)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    chunks = uint64_windows(data)
    lengths = ends - starts
    hashes = (
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_spans] - 1) // 8
    offsets = 8 * ranges(np.ones_like(tail_chunk_counts), tail_chunk_counts)
    span_indices = np.repeat(long_spans, tail_chunk_counts)
    tail_chunks = (
        chunks[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    hashes[long_spans] += row_sums(
        mix64(mix64(tail_chunks) + offsets.astype(np.uint64) * GOLDEN_GAMMA),
        sizes_to_offsets(tail_chunk_counts),
    )
    return hashes


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 32) & ((data < 9) | (data > 13))


class WordSpans(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the words as a string array."""
        words_and_separators = to_string_array(
            self.data,
            np.append(np.column_stack((self.starts, self.ends)), len(self.data)),
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``length``-word window within a text, and the per-text offsets into them."""
        counts = np.maximum(self.counts() - length + 1, 0)
        return ranges(self.bounds[:-1], counts), sizes_to_offsets(counts)


def find_words(texts: pa.Array | pa.ChunkedArray, is_word_byte=is_visible) -> WordSpans:
    """Tokenize texts into maximal runs of bytes that satisfy ``is_word_byte``. A null text has no words."""
    data, text_offsets = text_bytes(texts)
    word_mask = np.concatenate(([False], is_word_byte(data), [False]))
    is_boundary = word_mask[1:] != word_mask[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & word_mask[1:])
    ends = np.flatnonzero(is_boundary & word_mask[:-1])
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and the per-text offsets into them."""
    words = find_words(texts)
    return words.hashes(), words.bounds


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every full sliding window of ``length`` hashes, using prefix doubling."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_length += step
    return hashes


def window_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask over ``size`` words marking those covered by a ``length``-word window at any of ``starts``."""
    window_ends = np.zeros(size, np.int64)
    window_ends[starts] = starts + length
    return np.maximum.accumulate(window_ends) > np.arange(size)
