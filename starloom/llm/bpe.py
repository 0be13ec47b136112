"""Byte-pair encoding and decoding of a corpus, producing the same token ids as the ``tokenizers`` library.

Long texts are encoded by tree concatenation: the text is recursively split at its midpoint and the leaf chunks
are encoded in parallel. Chunks are then merged bottom-up by re-encoding a window around each boundary, which
expands until its tokens match both sides exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import repeat
from pathlib import Path
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.arrays import list_offsets, to_list_array
from starloom.llm.frames import ROW_KEY_TYPE, select_id_and_text, row_key
from starloom.llm.words import WHITESPACE, WordSpans, find_words, plain, slice_batches

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Both limits are in bytes because, in scripts without spaces, a single word can be an entire paragraph.
_REMEMBERED_BYTES = 32 << 20
_BYTES_PER_CALL = 8 << 10
_WORD_SEPARATOR = " \x01 "
# Larger than the default slice size because each slice requires a full scan of the word cache.
ENCODING_SLICE_BYTES = 2 << 20
_INITIAL_WINDOW_SIZE = 128
# Must exceed the character length of any special token, which is the maximum pre-tokenization lookahead.
_MIN_MATCHING_TOKENS = 32


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition (a few megabytes), so executors do not need access to ``path``."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_encoder(tokenizer: Broadcast) -> Encoder:
    """Return the per-process encoder, stored on the broadcast value so its word cache is reused across tasks."""
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    return tokenizer.value["encoder"]


def _split_trailing_punctuation(words: WordSpans) -> WordSpans:
    """Split a trailing period or comma that follows a-z into its own word, to reduce the number of distinct words."""
    last = words.data[words.ends - 1]
    previous = words.data[np.maximum(words.ends - 2, words.starts)]
    to_split = np.flatnonzero(
        ((last == ord(".")) | (last == ord(",")))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )
    offsets = words.ends[to_split] - 1
    bounds = words.bounds + np.searchsorted(to_split, words.bounds)
    return WordSpans(
        words.data,
        np.insert(words.starts, to_split + 1, offsets),
        np.insert(words.ends, to_split, offsets),
        bounds,
    )


class Encoder:
    """Batch tokenizer that caches ids per word if words are encoded independently of whitespace and punctuation."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self._tokens = None
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)
        separate_ids = sum(self.encode_each(["a", ",", "b", "."]), [])
        self._by_word = all(
            ids == separate_ids
            for ids in self.encode_each([f"a,{space}b." for space in WHITESPACE])
        )
        (self._word_end,) = self.encode_each([_WORD_SEPARATOR])

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        """Encode a small list of texts directly with the tokenizer, bypassing the cache."""
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words as one string delimited by a rare token, or individually if any word contains that token."""
        ids = np.array(
            self.encode_each([_WORD_SEPARATOR.join(words) + _WORD_SEPARATOR])[0],
            np.int32,
        )
        separators = np.flatnonzero(np.isin(ids, self._word_end))
        if len(separators) != len(words):
            return pa.array(self.encode_each(words), _TOKEN_IDS_TYPE)
        return to_list_array(
            np.delete(ids, separators),
            np.append(0, separators - np.arange(len(separators))),
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses. ``words`` must be distinct."""
        while self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            self._words, self._word_ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._word_ids)
            )
        cache_indices = np.full(len(words), -1)
        matches = pc.index_in(self._words, words)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        uncached = pa.record_batch({"word": words.take(misses)})
        ids = [
            self._encode_words(batch["word"].to_pylist())
            for batch in slice_batches([uncached], _BYTES_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, uncached["word"]])
        self._word_ids = pa.concat_arrays([self._word_ids, *ids])
        pa.default_memory_pool().release_unused()
        return cache_indices

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text without adding special tokens. Null texts are treated as empty."""
        if not self._by_word:
            return pa.array(self.encode_each(plain(texts).to_pylist()), _TOKEN_IDS_TYPE)
        words = _split_trailing_punctuation(find_words(texts))
        encoded = words.strings().dictionary_encode()
        cache_indices = self._remember(encoded.dictionary)
        ids_per_word = self._word_ids.take(cache_indices).take(encoded.indices)
        return to_list_array(
            ids_per_word.flatten(), list_offsets(ids_per_word)[words.bounds]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, including special tokens. Null lists are treated as empty."""
        values = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(values, 0), pc.less(values, self.size)
        ).fill_null(False)
        bounds = np.searchsorted(
            pc.indices_nonzero(in_vocab).to_numpy().view(np.int64), list_offsets(ids)
        )
        if self._tokenizer.decoder is not None:
            id_lists = to_list_array(values.filter(in_vocab), bounds).to_pylist()
            return pa.array(
                self._tokenizer.decode_batch(id_lists, skip_special_tokens=False),
                pa.string(),
            )
        if self._tokens is None:
            self._tokens = pa.array(
                map(self._tokenizer.id_to_token, range(self.size)), pa.string()
            )
        return pc.binary_join(
            to_list_array(self._tokens.take(values.filter(in_vocab)), bounds), " "
        )


class EncodedChunk(NamedTuple):
    """A text chunk and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def bisect_text(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    return bisect_text(text[: len(text) // 2], leaf_chars) + bisect_text(
        text[len(text) // 2 :], leaf_chars
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


def _is_boundary_stable(window: str, chunk: EncodedChunk, matching_tokens: int) -> bool:
    """Check that tokens outside the window cannot change. Normalization can span any run of combining marks."""
    return len(window) == len(chunk.text) or (
        matching_tokens >= _MIN_MATCHING_TOKENS
        and not all(category(character).startswith("M") for character in window)
    )


def _merge_chunk_pair(
    encoder: Encoder, left: EncodedChunk, right: EncodedChunk
) -> EncodedChunk:
    """Merge adjacent chunks, splicing in re-encoded boundary tokens once enough surrounding tokens match each side.

    A token sequence is a text's encoding if and only if every adjacent pair is the encoding of its own text, so
    encodings that overlap on whole tokens can be spliced.
    """
    window_size = _INITIAL_WINDOW_SIZE
    while True:
        before, after = left.text[-window_size:], right.text[:window_size]
        tail, head, joined = (
            np.array(ids, np.int32)
            for ids in encoder.encode_each([before, after, before + after])
        )
        prefix_length = _common_prefix_length(tail, joined)
        suffix_length = _common_prefix_length(head[::-1], joined[prefix_length:][::-1])
        replaced_left = len(tail) - prefix_length
        replaced_right = len(head) - suffix_length
        matching_left = (
            _common_prefix_length(tail[::-1], left.ids[::-1]) - replaced_left
        )
        matching_right = _common_prefix_length(head, right.ids) - replaced_right
        if _is_boundary_stable(before, left, matching_left) and _is_boundary_stable(
            after, right, matching_right
        ):
            boundary_ids = joined[prefix_length : len(joined) - suffix_length]
            ids = np.concatenate(
                (
                    left.ids[: len(left.ids) - replaced_left],
                    boundary_ids,
                    right.ids[replaced_right:],
                )
            )
            return EncodedChunk(left.text + right.text, ids)
        window_size *= 2


def merge_chunks(encoder: Encoder, chunks: Sequence[EncodedChunk]) -> EncodedChunk:
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    return _merge_chunk_pair(
        encoder,
        merge_chunks(encoder, chunks[:middle]),
        merge_chunks(encoder, chunks[middle:]),
    )


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = 1 << 15,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each text and return ``doc_id, ids``, plus the round-tripped text as ``decoded`` if ``decode`` is set.

    Texts of up to ``leaf_chars`` characters are encoded without a shuffle. Longer texts are chunked and distributed
    across the cluster to avoid straggler tasks; only the boundary merge runs in a single task. Nothing is truncated.

    Returns one row per input row, even for duplicate or null ids. Null or empty texts produce no token ids.
    Other columns are ignored. Empty input returns no rows.
    """
    if leaf_chars < 1:
        raise ValueError("a leaf must hold at least one character")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")

    def build_batch(doc_ids: pa.Array, ids: pa.Array) -> pa.RecordBatch:
        decoded = {"decoded": get_encoder(tokenizer).decode(ids)} if decode else {}
        return pa.record_batch({"doc_id": doc_ids, "ids": ids, **decoded})

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ENCODING_SLICE_BYTES):
            yield build_batch(
                batch["doc_id"], get_encoder(tokenizer).encode(batch["text"])
            )

    def split_long_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            leaves = [
                bisect_text(text, leaf_chars) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch({"key": batch["key"], "leaves": leaves})

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ENCODING_SLICE_BYTES):
            yield batch.append_column(
                "ids", get_encoder(tokenizer).encode(batch["text"])
            )

    def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (leaves, copies) in enumerate(
                zip(batch["leaves"], batch["copies"].to_pylist())
            ):
                chunks = [
                    EncodedChunk(leaf["text"].as_py(), leaf["ids"].values.to_numpy())
                    for leaf in leaves
                ]
                ids = merge_chunks(get_encoder(tokenizer), chunks).ids
                yield from repeat(
                    build_batch(
                        batch["doc_id"][row : row + 1], pa.array([ids], _TOKEN_IDS_TYPE)
                    ),
                    copies,
                )

    texts_df = select_id_and_text(docs)
    is_long = (F.length("text") > leaf_chars).eqNullSafe(True)
    key_field = f"key {ROW_KEY_TYPE}"
    leaves_df = (
        texts_df.filter(is_long)
        .select(row_key().alias("key"), "text")
        .mapInArrow(split_long_texts, f"{key_field}, leaves array<string>")
        .select("key", F.posexplode("leaves").alias("number", "text"))
        .groupBy("key", "number", "text")
        .agg(F.count("*").alias("copies"))
        .mapInArrow(
            encode_leaves,
            f"{key_field}, number int, text string, copies long, ids array<int>",
        )
    )
    sorted_leaves = F.sort_array(F.collect_list(F.struct("number", "text", "ids")))
    grouped_df = (
        leaves_df.groupBy("key", "copies")
        .agg(sorted_leaves.alias("leaves"))
        .select("key.doc_id", "copies", "leaves")
    )
    return (
        texts_df.filter(~is_long)
        .mapInArrow(encode_short_texts, schema)
        .union(grouped_df.mapInArrow(merge_leaves, schema))
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` and return ``doc_id, text``. Null lists are treated as empty; null and unknown ids are skipped."""
    tokenizer = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": get_encoder(tokenizer).decode(batch["ids"]),
                }
            )

    return encoded_df.select(F.col("doc_id").cast("long"), "ids").mapInArrow(
        decode, "doc_id long, text string"
    )
