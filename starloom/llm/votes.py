"""Document weights that keep heavily duplicated texts from skewing corpus statistics.

Each document has one vote, but exact and near duplicates in a cluster share one. A cluster is an LSH bucket of a short
banded MinHash signature with at least two members, regardless of corpus size. Weights are applied through a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import GOLDEN_GAMMA, mix64
from starloom.llm.frames import ROW_KEY_TYPE, IntermediateTables, row_key
from starloom.llm.words import WordSpans, find_words, slice_batches, window_hashes

# Fixed-point units per vote. Integer weights make sums independent of the order of addition.
VOTE_SCALE = 1 << 14
# Broadcast weight tables up to this many rows to avoid shuffling the texts.
BROADCAST_WEIGHTS = 1 << 20
_SHINGLE_WORDS, _BANDS, _BAND_ROWS = 5, 8, 4
_MULTIPLIERS = (
    mix64(np.arange(1, _BANDS * _BAND_ROWS + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
        np.uint32
    )
    | 1
)


def _compute_lsh_buckets(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle count, and the per-band LSH buckets of texts with at least one shingle."""
    starts, offsets = words.windows(_SHINGLE_WORDS)
    shingles = (
        window_hashes(words.hashes(), _SHINGLE_WORDS)[starts].astype(np.uint32) | 1
    )
    shingle_counts = np.diff(offsets)
    signatures = np.array(
        [
            np.minimum.reduceat(shingles * multiplier, offsets[:-1][shingle_counts > 0])
            for multiplier in _MULTIPLIERS
        ]
    )
    buckets = np.arange(_BANDS, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
    for band_row in np.split(signatures, _BAND_ROWS):
        buckets = mix64(buckets + band_row)
    return shingle_counts, buckets.view(np.int64)


def _iter_bucket_memberships(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_counts, buckets = _compute_lsh_buckets(find_words(batch["text"]))
        vote_keys = batch["voter"].take(np.tile(np.flatnonzero(shingle_counts), _BANDS))
        yield pa.record_batch({"bucket": buckets.ravel(), "voter": vote_keys})


def with_vote_key(docs: DataFrame) -> DataFrame:
    """Add ``voter``, the join key for ``VoteWeights``. It includes the id so that duplicates do not create a hot key."""
    return docs.withColumn("voter", row_key())


class VoteWeights:
    """Weights based on the near-duplicate clusters in ``docs``, which must come from ``with_vote_key``."""

    def __init__(
        self,
        docs: DataFrame,
        intermediates: IntermediateTables,
        broadcast_entries: int = BROADCAST_WEIGHTS,
    ):
        with IntermediateTables(intermediates.spark) as scratch:
            memberships = scratch.table(
                docs.select("voter", "text").mapInArrow(
                    _iter_bucket_memberships, f"bucket long, voter {ROW_KEY_TYPE}"
                )
            )
            clusters = scratch.table(
                memberships.groupBy("bucket")
                .agg(F.count("*").alias("members"))
                .filter("members > 1")
            )
            max_cluster_sizes = intermediates.save(
                memberships.join(clusters, "bucket")
                .groupBy("voter")
                .agg(F.max("members").alias("members"))
            )
        self.are_broadcast = max_cluster_sizes.size <= broadcast_entries
        self._sharing = (
            F.broadcast(max_cluster_sizes.rows)
            if self.are_broadcast
            else max_cluster_sizes.rows
        )

    def weigh(self, df: DataFrame) -> DataFrame:
        """Replace ``voter`` with ``weight``: ``VOTE_SCALE`` divided by the row's largest cluster size, if any, and at least 1."""
        weight = F.expr(f"greatest({VOTE_SCALE} div coalesce(members, 1), 1)")
        return (
            df.join(self._sharing, "voter", "left")
            .withColumn("weight", weight)
            .drop("voter", "members")
        )


def weight_to_count(weight: str) -> Column:
    """Convert summed weights to a count, rounding up so that anything that occurs counts at least once."""
    return F.expr(f"({weight} + {VOTE_SCALE - 1}) div {VOTE_SCALE}")
