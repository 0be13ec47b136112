"""Partition the n-grams of a corpus into cells of roughly equal size, without creating one row per n-gram.

An n-gram is partitioned by its second-to-last word, which it shares with its context and all its longer suffixes.
A word too frequent for one cell is split across several, using the last word as a secondary key. Either way, n-grams
ending in the same two words are co-located. Cells are processed in a few rounds to limit peak disk usage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, ranges, run_starts
from starloom.llm.frames import IntermediateTables
from starloom.llm.words import find_words, slice_batches

_BEGIN, _END = 1, 2
# Number of hash bits that map a word to a slot. This bounds the plan's size regardless of vocabulary size.
_SLOT_BITS = 16
# Texts are scanned repeatedly, which is faster in slices whose working arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 18
# A task flushes its buffer once it holds this many n-grams.
_MAX_BUFFERED_NGRAMS = 1 << 20
# Every round rescans all texts, so use few rounds, each with at least a few full cells of data.
_MOST_ROUNDS, _LEAST_ROUND = 4, 4
# A small corpus is still split into cells to use idle cores, down to this fraction of a full cell.
_MIN_CELL_FRACTION = 1 / 16


def _tokens(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded tokens, the n-gram start index for each word and end token, and each text's n-gram offsets."""
    words = find_words(texts)
    word_counts = words.counts()
    token_offsets = sizes_to_offsets(word_counts + order)
    tokens = np.full(token_offsets[-1], _BEGIN, np.uint64)
    tokens[ranges(token_offsets[:-1] + order - 1, word_counts)] = words.hashes()
    tokens[token_offsets[1:] - 1] = _END
    return (
        tokens,
        ranges(token_offsets[:-1], word_counts + 1),
        sizes_to_offsets(word_counts + 1),
    )


def _hash_to_slots(tokens: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    return (
        tokens[max(order - 2, 0) :].take(starts) * GOLDEN_GAMMA
        >> np.uint64(64 - _SLOT_BITS)
    ).view(np.int64)


def hash_range_partition(
    hashes: np.ndarray, num_partitions: int | np.ndarray
) -> np.ndarray:
    """Return each hash's partition index, splitting the hash space into ``num_partitions`` equal ranges."""
    return (hashes >> np.uint64(32)).view(np.int64) * num_partitions >> 32


def unpack_ngrams(blocks: pa.Table) -> np.ndarray:
    """Decompress a cell's blocks into a matrix with one row per n-gram position, followed by one per label."""
    block_fields = zip(
        blocks["data"], blocks["height"].to_pylist(), blocks["ngrams"].to_pylist()
    )
    codec = pa.Codec("zstd")
    return np.hstack(
        [
            np.frombuffer(
                codec.decompress(data.as_buffer(), 8 * h * n), np.uint64
            ).reshape(h, n)
            for data, h, n in block_fields
        ]
    )


class NgramCellPlan:
    """A plan that partitions the n-grams of ``docs`` into ``count`` cells of up to roughly ``size`` n-grams each.

    ``rounds`` lists the cell ids of each round. Cells with ids below ``divided`` hold skewed words that span cells.
    """

    def __init__(
        self, docs: DataFrame, order: int, size: int, intermediates: IntermediateTables
    ):
        def count_ngrams_by_slot(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slot_counts = np.zeros(1 << _SLOT_BITS, np.int64)
            for batch in slice_batches(batches, _SLICE_BYTES):
                tokens, starts, _ = _tokens(batch["text"], order)
                slot_counts += np.bincount(
                    _hash_to_slots(tokens, starts, order), minlength=len(slot_counts)
                )
            yield pa.record_batch(
                {
                    "slot": np.flatnonzero(slot_counts),
                    "uses": slot_counts[slot_counts > 0],
                }
            )

        partial_counts = docs.select("text").mapInArrow(
            count_ngrams_by_slot, "slot long, uses long"
        )
        slot_totals = intermediates.table(
            partial_counts.groupBy("slot").agg(F.sum("uses").alias("uses"))
        ).toArrow()
        slot_counts = np.zeros(1 << _SLOT_BITS, np.int64)
        slot_counts[slot_totals["slot"].to_numpy()] = slot_totals["uses"].to_numpy()

        total_ngrams = int(slot_counts.sum())
        num_tasks = 2 * docs.sparkSession.sparkContext.defaultParallelism
        num_rounds = min(total_ngrams // (_LEAST_ROUND * size) + 1, _MOST_ROUNDS)
        size = math.ceil(
            min(
                max(total_ngrams / (num_rounds * num_tasks), size * _MIN_CELL_FRACTION),
                size,
            )
        )
        num_splits = np.where(slot_counts > size, -(-slot_counts // size), 0)
        unsplit_counts = np.where(slot_counts > size, 0, slot_counts)
        self.order = order
        self.divided = int(num_splits.sum())
        self._widths = np.maximum(num_splits, 1)
        self._firsts = np.where(
            num_splits,
            sizes_to_offsets(num_splits)[:-1],
            self.divided + (np.cumsum(unsplit_counts) - unsplit_counts // 2) // size,
        )
        self.count = int((self._firsts + self._widths).max())
        self.rounds = [
            range(round_index, self.count, num_rounds)
            for round_index in range(num_rounds)
        ]

    def parcels(
        self, docs: DataFrame, round_cells: range, *label_columns: str
    ) -> DataFrame:
        """Return one round's n-grams as compressed blocks keyed by ``cell``, with their texts' ``label_columns``.

        Label columns must be of type long. Blocks with the same ``sender`` come from the same small set of texts.
        """
        in_round = np.zeros(self.count, bool)
        in_round[round_cells] = True

        def extract_ngrams(batch: pa.RecordBatch) -> np.ndarray:
            tokens, starts, offsets = _tokens(batch["text"], self.order)
            slots = _hash_to_slots(tokens, starts, self.order)
            last_tokens = tokens[self.order - 1 :].take(starts)
            cell_ids = self._firsts.take(slots) + hash_range_partition(
                last_tokens * GOLDEN_GAMMA, self._widths.take(slots)
            )
            selected = np.flatnonzero(in_round.take(cell_ids))
            starts, counts = starts.take(selected), np.diff(
                np.searchsorted(selected, offsets)
            )
            token_rows = (
                tokens[position:].take(starts).view(np.int64)
                for position in range(self.order)
            )
            return np.array(
                [
                    cell_ids.take(selected),
                    *token_rows,
                    *(batch[name].to_numpy().repeat(counts) for name in label_columns),
                ]
            )

        def flush_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
            ngrams = np.hstack(buffer)
            codec = pa.Codec("zstd", 3)
            buffer.clear()
            sort_indices = np.argsort(
                ngrams[0].astype(np.min_scalar_type(self.count)), kind="stable"
            )
            starts = run_starts(ngrams[0].take(sort_indices))
            data = [
                codec.compress(ngrams[1:].take(indices, axis=1), asbytes=True)
                for indices in np.split(sort_indices, starts[1:])
            ]
            return pa.record_batch(
                {
                    "cell": ngrams[0].take(sort_indices[starts]),
                    "sender": np.full(len(starts), ngrams[-1].sum()),
                    "height": np.full(len(starts), len(ngrams) - 1),
                    "ngrams": np.diff(starts, append=len(sort_indices)),
                    "data": data,
                }
            )

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer = []
            for ngrams in map(extract_ngrams, slice_batches(batches, _SLICE_BYTES)):
                if ngrams.size:
                    buffer.append(ngrams)
                if sum(chunk.shape[1] for chunk in buffer) >= _MAX_BUFFERED_NGRAMS:
                    yield flush_buffer(buffer)
            if buffer:
                yield flush_buffer(buffer)

        schema = "cell long, sender long, height long, ngrams long, data binary"
        return docs.select("text", *label_columns).mapInArrow(build_blocks, schema)
