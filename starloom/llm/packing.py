"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's bag of tokens is reduced to a few dimensions by a hash-based random projection. Documents are
range-sorted by their Hilbert curve index in that space, concatenated, and split at every multiple of the
sequence length, so only the final sequence can be incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    list_offsets,
    mix64,
    ranges,
    offsets_to_row_indices,
    row_sums,
    to_binary_array,
)
from starloom.llm.bpe import ENCODING_SLICE_BYTES, get_encoder, broadcast_tokenizer
from starloom.llm.frames import IntermediateTables, select_id_and_text
from starloom.llm.words import slice_batches
from starloom.operators.timeline import with_running_total

_KEY_BITS = 60
_SORT_COLUMNS = ("curve_key", "doc_id", "text_hash", "row")
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, curve_key long"


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of coordinates, which must be below ``2 ** bits`` (Skilling, 2004)."""
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level) & 1 == 1
            swap_bits = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_bits)
            axis ^= swap_bits
    keys = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # Interleave the bits while decoding their Gray code.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _compute_curve_keys(
    token_ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Sum each document's projected tokens, normalize to unit length, and return the Hilbert curve index."""
    vectors = np.column_stack(
        [row_sums(axis.take(token_ids), offsets) for axis in projection]
    ).astype(float)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    bits = min(_KEY_BITS // len(projection), 30)
    return hilbert_keys(np.rint((vectors + 1) / 2 * ((1 << bits) - 1)), bits)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = 2048,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the documents into pieces at sequence boundaries.

    Each piece has its document's ``doc_id``, ``doc_tokens`` and ``curve_key``; its ``start`` and ``length`` in the
    document; its ``sequence_id`` and ``offset`` in that sequence; and its token ``ids`` as little-endian uint32.
    Only keys and lengths are sorted. Token ids are written once and shuffled at most once.

    Every row is a separate document, regardless of its id. A null or empty text yields only ``eos_id``. A long
    text spans as many sequences as needed. Curve key ties are broken by id, nulls first, so the result does not
    depend on the partitioning. Other columns are ignored. Empty input returns no rows.
    """
    if sequence_length < 1 or not 1 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"sequences need room for a token, and the curve 1 to {_KEY_BITS} dimensions"
        )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    vocabulary_size = get_encoder(tokenizer).size
    storage_dtype = np.min_scalar_type(max(vocabulary_size - 1, eos_id))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = mix64(
            np.arange(1, dimensions * vocabulary_size + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        projection = (hashes.view(np.int64) >> 48).reshape(dimensions, vocabulary_size)
        for batch in slice_batches(batches, ENCODING_SLICE_BYTES):
            token_lists = get_encoder(tokenizer).encode(batch["text"])
            token_ids = token_lists.flatten().to_numpy()
            offsets = list_offsets(token_lists)
            doc_lengths = np.diff(offsets) + 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "doc_tokens": doc_lengths,
                    "curve_key": _compute_curve_keys(
                        token_ids.astype(np.int64), offsets, projection
                    ),
                    "ids": to_binary_array(
                        np.insert(token_ids.astype(storage_dtype), offsets[1:], eos_id),
                        sizes_to_offsets(doc_lengths),
                    ),
                }
            )

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            positions = batch["position"].to_numpy()
            doc_lengths = batch["doc_tokens"].to_numpy()
            piece_counts = (
                (positions + doc_lengths - 1) // sequence_length
                - positions // sequence_length
                + 1
            )
            sequence_ids = ranges(positions // sequence_length, piece_counts)
            doc_indices = offsets_to_row_indices(sizes_to_offsets(piece_counts))
            piece_starts = np.maximum(
                positions[doc_indices], sequence_ids * sequence_length
            )
            piece_lengths = (
                np.minimum(
                    (positions + doc_lengths)[doc_indices],
                    (sequence_ids + 1) * sequence_length,
                )
                - piece_starts
            )
            token_ids = np.frombuffer(
                b"".join(batch["ids"].to_pylist()), storage_dtype
            ).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": piece_starts - positions[doc_indices],
                    "length": piece_lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "sequence_id": sequence_ids,
                    "offset": piece_starts % sequence_length,
                    "curve_key": batch["curve_key"].take(doc_indices),
                    "ids": to_binary_array(token_ids, sizes_to_offsets(piece_lengths)),
                }
            )

    texts = select_id_and_text(docs, F.xxhash64("text").alias("text_hash"))
    encoded = texts.mapInArrow(
        encode,
        "doc_id long, text_hash long, doc_tokens long, curve_key long, ids binary",
    )
    with IntermediateTables(docs.sparkSession) as intermediates:
        encoded = intermediates.result(
            encoded.withColumn("row", F.monotonically_increasing_id())
        )
        end_positions = with_running_total(
            encoded.select(*_SORT_COLUMNS, "doc_tokens"),
            _SORT_COLUMNS,
            "doc_tokens",
            "end",
            intermediates,
        )
        positions = intermediates.result(
            end_positions.select(
                "row", (F.col("end") - F.col("doc_tokens")).alias("position")
            )
        )
    return encoded.join(positions, "row").mapInArrow(
        split_into_pieces, f"{_PIECE_SCHEMA}, ids binary"
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``sequence_id, n_tokens, ids`` rows, padded unless ``n_tokens`` is a power of two."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated_ids.alias("ids")
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    return sequences.withColumn(
        "ids",
        F.rpad(
            "ids", (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
        ),
    )
