"""Duplicate passage detection by prefix doubling (Karp, Miller and Rosenberg, 1972).

A window can only be a duplicate if both of its halves are. Each level therefore checks only the windows whose halves
were duplicates at the previous level, so the candidate set shrinks as the window length grows.

Documents are partitioned into blocks of a few megabytes. At each level, a block sends its candidate keys through
an ``Exchange`` and receives the duplicate keys. The text is shuffled once, and windows are never exploded into rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.arrays import (
    sizes_to_offsets,
    mix64,
    ranges,
    offsets_to_row_indices,
    row_sums,
    run_starts,
    to_list_array,
)
from starloom.llm.exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    is_in_response,
    min_owner_per_key,
)
from starloom.llm.frames import (
    IntermediateTables,
    restore_passthrough_columns,
    select_id_and_text,
    estimate_partition_count,
    row_key,
    alias_passthrough_columns,
)
from starloom.llm.words import (
    WordSpans,
    to_string_array,
    window_coverage_mask,
    find_words,
    window_hashes,
)

_BLOCK_BYTES = 4 << 20
_BUCKET_BYTES = 6 << 20
_ROW_BYTES = 64
# Candidates only need to be a superset of the duplicates. This key width gives a false positive rate of about 3%.
_FILTER_BITS = 25
_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, end: long>>"
)


def _word_doc_ids(block: pa.Table, words: WordSpans) -> np.ndarray:
    return np.repeat(
        block["doc_id"].cast(pa.int64()).fill_null(2**63 - 1).to_numpy(), words.counts()
    )


class _WindowLevel:
    """Builds a block's requests for ``length``-word windows whose first and last ``half`` words passed the previous level."""

    def __init__(self, exchange: Exchange, half: int, length: int):
        self.exchange = exchange
        self.half = half
        self.length = length

    def _candidates(
        self, words: WordSpans, hashes: np.ndarray, prev_responses: pa.Table | None
    ) -> np.ndarray:
        starts, _ = words.windows(self.length)
        if prev_responses is None:
            return starts
        is_duplicate = is_in_response(
            self.exchange.short_keys(window_hashes(hashes, self.half)), prev_responses
        )
        return starts[
            is_duplicate[starts] & is_duplicate[starts + self.length - self.half]
        ]

    def ask_repeated(
        self, block: pa.Table, prev_responses: pa.Table | None
    ) -> pa.Table:
        words = find_words(block["text"])
        hashes = words.hashes()
        keys = window_hashes(hashes, self.length)[
            self._candidates(words, hashes, prev_responses)
        ]
        return self.exchange.ask_repeated(
            block["block"][0].as_py(), self.exchange.short_keys(keys)
        )

    def ask_owners(self, block: pa.Table, prev_responses: pa.Table | None) -> pa.Table:
        """Build requests with full-width hashes and their document ids, bucketed by a second hash."""
        words = find_words(block["text"])
        hashes = words.hashes()
        starts = self._candidates(words, hashes, prev_responses)
        keys = window_hashes(hashes, self.length)[starts]
        doc_ids = _word_doc_ids(block, words)[starts]
        buckets = window_hashes(mix64(hashes), self.length)[starts] % np.uint64(
            self.exchange.buckets
        )
        return self.exchange.ask_owners(
            block["block"][0].as_py(), keys, doc_ids, buckets
        )


def _remove_duplicate_spans(
    length: int, block: pa.Table, owned_elsewhere: pa.Table
) -> pa.Table:
    """Remove each word covered by a duplicate window, along with its trailing whitespace."""
    words = find_words(block["text"])
    starts, _ = words.windows(length)
    keys = window_hashes(words.hashes(), length)[starts]
    doc_ids = _word_doc_ids(block, words)[starts]
    is_duplicate = is_in_response(keys, owned_elsewhere) | (
        doc_ids > min_owner_per_key(keys, doc_ids)
    )
    removed_indices = np.flatnonzero(
        window_coverage_mask(starts[is_duplicate], length, len(words.starts))
    )

    row_indices = offsets_to_row_indices(words.bounds)[removed_indices]
    run_offsets = run_starts(
        removed_indices - np.arange(len(removed_indices)) + row_indices
    )
    span_starts = removed_indices[run_offsets]
    span_lengths = np.diff(run_offsets, append=len(removed_indices))
    row_indices = row_indices[run_offsets]
    span_offsets = np.searchsorted(row_indices, np.arange(len(block) + 1))
    relative_starts = span_starts - words.bounds[row_indices]
    spans = pa.StructArray.from_arrays(
        [relative_starts, relative_starts + span_lengths], ["start", "end"]
    )

    text_offsets = sizes_to_offsets(
        pc.binary_length(block["text"]).fill_null(0).to_numpy()
    )
    next_word_starts = np.append(words.starts, len(words.data))[
        span_starts + span_lengths
    ]
    removed_bytes = (
        np.minimum(next_word_starts, text_offsets[row_indices + 1])
        - words.starts[span_starts]
    )
    data = np.delete(words.data, ranges(words.starts[span_starts], removed_bytes))
    texts = to_string_array(
        data, text_offsets - sizes_to_offsets(removed_bytes)[span_offsets]
    ).cast(block["text"].type)

    columns = dict(zip(block.column_names, block.columns))
    columns["text"] = pc.if_else(block["text"].is_valid(), texts, None)
    result_columns = {
        "n_words": words.counts(),
        "n_removed": row_sums(span_lengths, span_offsets),
        "removed": to_list_array(spans, span_offsets),
    }
    return pa.table(columns | result_columns)


def _assign_blocks(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a ``block`` column, and a bucket count based on the total text size."""
    spark = rows.sparkSession
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    bytes_by_key = rows.groupBy(row_key()).agg(
        F.sum(row_bytes).alias("bytes"),
        (F.sum(row_bytes) - F.max(row_bytes)).alias("repeated"),
    )
    total_bytes, max_duplicate_bytes = (
        value or 0
        for value in bytes_by_key.agg(F.sum("bytes"), F.max("repeated")).first()
    )
    num_blocks = estimate_partition_count(spark, total_bytes, _BLOCK_BYTES)
    if max_duplicate_bytes > _BLOCK_BYTES:
        # Identical rows differ only by position, which is nondeterministic, so materialize the block assignment.
        salted = rows.withColumn(
            "block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_blocks)
        )
        partitioned = IntermediateTables(spark, "blocks").table(salted)
    else:
        partitioned = rows.withColumn(
            "block", F.pmod(F.xxhash64(row_key()), num_blocks)
        )
    return partitioned, estimate_partition_count(spark, total_bytes, _BUCKET_BYTES)


def _apply_per_block(
    partitioned: DataFrame,
    responses: DataFrame | None,
    func: Callable,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each block and its responses. Calls within one query reuse a single shuffle of the text."""
    blocks = partitioned.groupBy("block")
    if responses is None:
        return blocks.applyInArrow(lambda block: func(block, None), schema)
    return blocks.cogroup(responses.groupBy("sender")).applyInArrow(
        lambda block, block_responses: func(block, block_responses), schema
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, first_length: int = 4
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also occurs in a document with a smaller id.

    Returns ``docs`` with the deduplicated ``text``, plus ``n_words`` (before removal), ``n_removed`` and ``removed``
    (the removed spans, as word indices). Words are split on ASCII whitespace and compared without normalization.
    Duplicates are detected on the original input. A text with nothing to remove is unchanged.

    Doubling starts at ``first_length``, since nearly all shorter windows are duplicates. It ends at ``window``
    with two overlapping halves, since longer duplicates consist of such windows. At that level, the hash
    collision probability is about 1e-13 per window, regardless of corpus size.

    Each input row produces one output row. Null and empty texts are preserved and have no words. Rows with the same
    id are not deduplicated against each other, and null ids sort last. Each text is processed by one task, however long.
    Other columns pass through unless a result column replaces them. Empty input produces no rows.
    """
    if min(window, first_length) < 1:
        raise ValueError("windows must hold at least one word")
    partitioned, num_buckets = _assign_blocks(alias_passthrough_columns(docs))
    exchange = Exchange(num_buckets, _FILTER_BITS)
    responses = None
    half = 0
    length = first_length
    while length < window:
        requests = _apply_per_block(
            partitioned,
            responses,
            _WindowLevel(exchange, half, length).ask_repeated,
            MESSAGE_SCHEMA,
        )
        responses = exchange.answers(requests)
        half = length
        length = 2 * length
    requests = _apply_per_block(
        partitioned,
        responses,
        _WindowLevel(exchange, half, window).ask_owners,
        MESSAGE_SCHEMA,
    )
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    deduplicated = _apply_per_block(
        partitioned,
        exchange.answers(requests),
        partial(_remove_duplicate_spans, window),
        StructType([*partitioned.schema, *result_schema]),
    )
    return restore_passthrough_columns(deduplicated, docs, *result_schema.names)


def longest_repeats(docs: DataFrame, first_length: int = 4) -> DataFrame:
    """Return ``doc_id, repeat_length`` by doubling until no candidates remain. Useful for tuning the window size.

    ``repeat_length`` is the largest tested length at which a window of the document occurs again anywhere, or 0.
    Each row is treated as a separate document, and null text as empty.
    """
    if first_length < 1:
        raise ValueError("windows must hold at least one word")
    partitioned, num_buckets = _assign_blocks(select_id_and_text(docs))
    exchange = Exchange(num_buckets, 64 - num_buckets.bit_length())

    def compute_repeat_lengths(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        words = find_words(block["text"])
        hashes = words.hashes()
        repeat_lengths = np.zeros(len(block), np.int64)
        for window_length in sorted(set(block_responses["length"].to_pylist())):
            starts, offsets = words.windows(window_length)
            keys = exchange.short_keys(window_hashes(hashes, window_length)[starts])
            repeat_lengths[
                row_sums(
                    is_in_response(
                        keys,
                        block_responses.filter(pc.field("length") == window_length),
                    ),
                    offsets,
                )
                > 0
            ] = window_length
        return pa.table({"doc_id": block["doc_id"], "repeat_length": repeat_lengths})

    with IntermediateTables(docs.sparkSession) as intermediates:
        level_responses, responses, num_responses, length = [], None, True, first_length
        while num_responses:
            requests = _apply_per_block(
                partitioned,
                responses,
                _WindowLevel(exchange, length // 2, length).ask_repeated,
                MESSAGE_SCHEMA,
            )
            responses, num_responses = intermediates.save(exchange.answers(requests))
            level_responses.append(responses.withColumn("length", F.lit(length)))
            length *= 2
        all_responses = reduce(DataFrame.union, level_responses)
        return intermediates.result(
            _apply_per_block(
                partitioned,
                all_responses,
                compute_repeat_lengths,
                "doc_id long, repeat_length long",
            )
        )
