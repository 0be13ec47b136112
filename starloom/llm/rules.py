"""Document quality rules: minimum length, maximum repetition, and a per-language perplexity band."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    is_duplicated,
    mix64,
    offsets_to_row_indices,
    row_sums,
)
from starloom.llm.frames import ROW_KEY_TYPE, IntermediateTables, select_id_and_text
from starloom.llm.perplexity import NgramModel, measure_perplexity
from starloom.llm.votes import VoteWeights, with_vote_key
from starloom.llm.words import (
    WordSpans,
    window_coverage_mask,
    hash_spans,
    text_bytes,
    window_hashes,
)

SYMBOLS = "#*$%&|<>"
_SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A language's band extends ``fence`` interquartile ranges of log perplexity beyond its quartiles. Regardless of
    the spread, it includes documents within a factor of ``min_ratio`` of the median, and none beyond ``max_ratio``.
    Unlike fixed percentiles, this rejects nothing from an entirely clean corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_ratio: float = 2.5
    max_ratio: float = 3.0


def _salt_hashes_by_row(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Salt each hash with its row index, so hashes only match within the same document."""
    return mix64(
        hashes + offsets_to_row_indices(offsets).astype(np.uint64) * GOLDEN_GAMMA
    )


def _count_duplicate_lines(words: WordSpans, byte_offsets: np.ndarray) -> np.ndarray:
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate((byte_offsets[:-1], newlines + 1)))
    ends = np.sort(np.concatenate((byte_offsets[1:], newlines)))
    has_words = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_words], ends[has_words]
    line_offsets = np.searchsorted(starts, byte_offsets)
    duplicate_mask = np.ones(len(starts), bool)
    duplicate_mask[
        np.unique(
            _salt_hashes_by_row(
                mix64(hash_spans(words.data, starts, ends)), line_offsets
            ),
            return_index=True,
        )[1]
    ] = False
    return row_sums(duplicate_mask, line_offsets)


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    starts, offsets = words.windows(_REPEAT_WINDOW)
    is_repeated = is_duplicated(
        _salt_hashes_by_row(
            window_hashes(words.hashes(), _REPEAT_WINDOW)[starts], offsets
        )
    )
    return row_sums(
        window_coverage_mask(starts[is_repeated], _REPEAT_WINDOW, len(words.starts)),
        words.bounds,
    )


def _compute_signals(batch: pa.RecordBatch, words: WordSpans) -> dict:
    data, byte_offsets = text_bytes(batch["text"])
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS.encode())] = True

    def count_per_doc(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), byte_offsets))

    return {
        "doc_id": batch["doc_id"],
        "lang": batch["lang"],
        "voter": batch["voter"],
        "n_words": words.counts(),
        "word_chars": row_sums(words.ends - words.starts, words.bounds)
        - count_per_doc(data & 0xC0 == 0x80),
        "n_symbols": count_per_doc(is_symbol.take(data)),
        "n_dup_lines": _count_duplicate_lines(words, byte_offsets),
        "n_repeat_words": _count_repeated_words(words),
    }


def _compute_perplexity_bands(scored_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``language, lower_band, upper_band``. Rounding limits the distinct values buffered for exact quartiles."""
    quartiles = F.percentile(
        F.round(F.log("perplexity"), 3), [0.25, 0.5, 0.75], F.col("weight")
    )
    language_quartiles = (
        scored_docs.filter(~F.col("base_failed"))
        .groupBy("language")
        .agg(quartiles.alias("quartiles"))
    )
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))

    def compute_band_ratio(quartile_distance: Column) -> Column:
        fence_ratio = F.exp(quartile_distance + rules.fence * (q3 - q1))
        return F.least(
            F.greatest(fence_ratio, F.lit(rules.min_ratio)), F.lit(rules.max_ratio)
        )

    lower = F.exp(median) / compute_band_ratio(median - q1)
    upper = F.exp(median) * compute_band_ratio(q3 - median)
    return language_quartiles.select(
        "language", lower.alias("lower_band"), upper.alias("upper_band")
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel = NgramModel(),
    learn_from: Column | None = None,
) -> DataFrame:
    """Compute quality signals and a ``kept`` flag for every document. ``docs`` must also have a ``lang`` column.

    Besides ``doc_id`` and ``lang``, the result has ``n_words``; ``word_chars``, the number of code points in words;
    ``n_symbols``; ``n_dup_lines``, the lines that contain a word and duplicate an earlier line; ``n_repeat_words``,
    the words covered by repeated three-word windows; and ``base_failed``, true if the text is too short or repetitive.
    Any other document is kept if its ``perplexity`` is between its language's ``lower_band`` and ``upper_band``,
    inclusive. Lower values indicate lists and templates; higher values indicate noise. The model is trained on rows
    matching ``learn_from`` (default: all). The bands are computed from all documents that pass the base rules.

    Each input row yields one output row, regardless of its id. A null text is treated as empty and fails as too
    short. Null languages form their own group. Texts are never truncated. Other columns are ignored. Empty input
    returns no rows.

    Exact and near duplicates of a heavily duplicated text have a combined weight of about one document, in both the
    model and the bands (see ``votes``). Otherwise the model would overfit the text and misclassify all its copies.
    """
    is_training = F.lit(True) if learn_from is None else learn_from
    keyed_docs = with_vote_key(
        select_id_and_text(
            docs, F.col("lang").cast("string"), is_training.alias("learn")
        )
    )
    schema = f"doc_id long, lang string, voter {ROW_KEY_TYPE}, " + ", ".join(
        f"{name} long" for name in _SIGNAL_COLUMNS
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    with IntermediateTables(docs.sparkSession) as intermediates:
        vote_weights = VoteWeights(keyed_docs, intermediates, model.broadcast_entries)
        scored_docs = intermediates.result(
            vote_weights.weigh(
                measure_perplexity(
                    keyed_docs,
                    vote_weights,
                    model,
                    _compute_signals,
                    schema,
                    intermediates,
                )
            )
        )
        # Wrap the join key in a struct to make it null-safe: structs compare equal even when their fields are null.
        scored_docs = scored_docs.withColumns(
            {"base_failed": base_failed, "language": F.struct("lang")}
        )
        docs_with_bands = scored_docs.join(
            intermediates.result(_compute_perplexity_bands(scored_docs, rules)),
            "language",
            "left",
        ).drop("language", "weight")
    in_band = F.col("perplexity").between(F.col("lower_band"), F.col("upper_band"))
    return docs_with_bands.withColumn("kept", ~F.col("base_failed") & in_band)
