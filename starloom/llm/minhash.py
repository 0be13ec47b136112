"""MinHash signatures of shingle sets, with sequential Bayesian pruning (Satuluri and Parthasarathy, 2012)."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    SortedHashIndex,
    sizes_to_offsets,
    distinct,
    mix64,
    ranges,
    offsets_to_row_indices,
    row_sums,
)
from starloom.llm.words import find_words, lowercase_ascii, window_hashes

# A document's shared bands are stored as a bitmask in a signed 64-bit integer.
_MAX_BANDS = 63
_HASH_BATCH_SIZE = 32
_WORKING_SET_SIZE = 1 << 18


def _min_matching_hashes(n_hashes: int, threshold: float, epsilon: float) -> int:
    """Return the number of matching hashes below which P(similarity >= ``threshold``) is less than ``epsilon``.

    Under a uniform prior, m matches in n hashes give a Beta(m + 1, n - m + 1) posterior. Its mass above the threshold
    equals the binomial probability of at most m successes in n + 1 trials with success probability ``threshold``.
    """
    trials = n_hashes + 1
    pmf = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(n_hashes)
    )
    return sum(cdf < epsilon for cdf in accumulate(pmf))


class MinHash:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    LSH banding misses a pair at the threshold with probability at most ``miss_probability``. A candidate is pruned
    only if its posterior match probability is below that bound, split across all batches. Matches are verified
    against the full sets.
    """

    def __init__(
        self,
        threshold: float = 0.75,
        shingle_words: int = 5,
        miss_probability: float = 1e-6,
    ):
        if not (0 < threshold < 1 and 0 < miss_probability < 1 and shingle_words > 0):
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1, and shingles hold words"
            )
        min_bands = {
            rows: math.ceil(math.log(miss_probability) / math.log1p(-(threshold**rows)))
            for rows in range(1, 16)
        }
        if min_bands[1] > _MAX_BANDS:
            raise ValueError("the threshold is too low for this miss probability")
        self.band_rows = max(
            rows for rows, bands in min_bands.items() if bands <= _MAX_BANDS
        )
        self.bands = min_bands[self.band_rows]
        self.shingle_words = shingle_words
        self._threshold = Fraction(threshold).limit_denominator()
        n_batches = math.ceil(self.bands * self.band_rows / _HASH_BATCH_SIZE)
        epsilon = miss_probability / n_batches
        self.fewest_agreements = [
            _min_matching_hashes(_HASH_BATCH_SIZE * n, threshold, epsilon)
            for n in range(1, n_batches + 1)
        ]
        self._multipliers = (
            mix64(
                np.arange(1, n_batches * _HASH_BATCH_SIZE + 1, dtype=np.uint64)
                * GOLDEN_GAMMA
            ).astype(np.uint32)
            | 1
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes and their offsets.

        A text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        words = find_words(lowercase_ascii(texts))
        hashes, size = words.hashes(), self.shingle_words
        windows = window_hashes(hashes, size)
        sets = [
            (
                distinct(windows[start : end - size + 1])
                if end - start >= size
                else window_hashes(hashes[start:end], end - start)
                + np.uint64(end - start)
            )
            for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())
        ]
        return np.concatenate(sets), sizes_to_offsets(
            [len(shingles) for shingles in sets]
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum value under each permutation (multiplication by an odd number)."""
        values = shingles.astype(np.uint32) | 1
        nonempty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(self._multipliers), len(offsets) - 1), np.uint32)
        batch_size = max(_WORKING_SET_SIZE // max(len(values), 1), 1)
        for start in range(0, len(min_hashes), batch_size):
            permuted = self._multipliers[start : start + batch_size, None] * values
            min_hashes[start : start + batch_size, nonempty] = np.minimum.reduceat(
                permuted, offsets[nonempty], axis=1
            )
        return min_hashes.T

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's LSH buckets by hashing every band together with its band index."""
        buckets = np.arange(self.bands, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(self.band_rows):
            buckets = mix64(
                buckets + signatures[:, row * self.bands : (row + 1) * self.bands]
            )
        return buckets

    def probes(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's prefix-filter shingles and their offsets. Matching sets always share at least one.

        The prefix follows a fixed order and has one more shingle than a matching set can lack (Chaudhuri, Ganti and
        Kaushik, 2006). Shingles of the first set sort last and are represented by a single sentinel value of 0.
        """
        sizes, (numerator, denominator) = (
            np.diff(offsets),
            self._threshold.as_integer_ratio(),
        )
        prefix_lengths = sizes * (denominator - numerator) // denominator + 1
        not_in_first_set = ~SortedHashIndex(shingles[: offsets[1]]).contains(shingles)
        counts = row_sums(not_in_first_set, offsets)
        n_selected = np.minimum(counts, prefix_lengths)
        needs_sentinel = counts < prefix_lengths
        prefixes = shingles[not_in_first_set][
            ranges(sizes_to_offsets(counts)[:-1], n_selected)
        ]
        return np.insert(
            prefixes, sizes_to_offsets(n_selected)[1:][needs_sentinel], 0
        ), sizes_to_offsets(n_selected + needs_sentinel)

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare candidate pairs one batch of hashes at a time, pruning each as soon as a match is too unlikely."""
        match_counts = np.zeros(len(left), np.int64)
        for batch_idx, min_matches in enumerate(self.fewest_agreements):
            batch = signatures[
                :, batch_idx * _HASH_BATCH_SIZE : (batch_idx + 1) * _HASH_BATCH_SIZE
            ]
            match_counts += np.count_nonzero(batch[left] == batch[right], axis=1)
            is_candidate = match_counts >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            match_counts = match_counts[is_candidate]
        return left, right

    def confirmed(
        self,
        bitsets: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the ``build_bitsets`` row pairs that meet the threshold, using integer arithmetic."""
        overlap = np.zeros(len(left), np.int64)
        batch_size = max(_WORKING_SET_SIZE // bitsets.shape[1], 1)
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            overlap[batch] = np.bitwise_count(
                bitsets[left[batch]] & bitsets[right[batch]]
            ).sum(axis=1)
        return self._threshold.denominator * overlap >= self._threshold.numerator * (
            sizes[left] + sizes[right] - overlap
        )


def build_bitsets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset, with one bit per shingle that occurs in at least two sets."""
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    bit_positions = np.cumsum(counts > 1)
    bits = bit_positions[shingle_ids[is_shared]]
    bitsets = np.zeros((len(offsets) - 1, bit_positions[-1] // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (offsets_to_row_indices(offsets)[is_shared], bits // 64),
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitsets
