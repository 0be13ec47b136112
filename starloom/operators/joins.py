"""Equi-joins that handle skewed join keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which
is not the case when one side has just been grouped by the join key. Large joins therefore salt their hot keys.

The ``like`` parameter is profiled instead of the input rows. It is either a cheaper DataFrame containing
all of their keys, or the profile of one. A profile may cover only a subset of the key columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.sizing import (
    get_broadcast_threshold,
    fits_broadcast,
    fits_one_task,
    estimate_input_bytes,
    is_larger,
)
from starloom.operators.skew import KeyProfile, get_key_profile

ProfileSource = DataFrame | KeyProfile | None

_SALT = "_salt"
# Allow broadcasts up to this multiple of the session threshold to avoid shuffling a whole table.
_KEY_BROADCAST_FACTOR = 8
# Assume keys are at least this fraction of an input's stored size, so huge inputs are ruled out without profiling.
_MIN_KEY_SHARE = 0.05

# The Bloom filter has 64 words per row. Each key sets a few bits in one word, and four keys per word give a
# false positive rate of about 0.5%. Its size is capped at 128 MiB, after which more keys gradually saturate it.
_FILTER_WORDS, _FILTER_BITS = 64, 5
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 24
_MOST_FILTER_ROWS = 1 << 18


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys, including null, that have too much data for one task."""
    return list(get_key_profile(rows, keys).hot())


def is_hot_key(keys: Sequence[str], hot_hashes: Sequence[int]) -> Column:
    return F.xxhash64(*keys).isin(list(hot_hashes))


def with_salt(
    rows: DataFrame,
    other: DataFrame,
    profile: KeyProfile,
    salt_col: str,
    salt_source: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column to both sides, splitting hot keys in ``rows`` and replicating their matches in ``other``."""
    salt_count = profile.salt_count()
    replicated = other.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        rows.withColumn(salt_col, F.pmod(salt_source, salt_count).cast("int")),
        replicated,
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    profile: KeyProfile,
) -> DataFrame:
    """Join on ``keys``, spreading each hot key across tasks in proportion to its size.

    ``how`` must be inner, left, left_semi or left_anti. The salt is derived from the source partition
    id, so it also splits identical rows and is stable across task retries.
    """
    if not profile.hot():
        return rows.join(other, list(keys), how)
    salted, replicated = with_salt(rows, other, profile, _SALT, F.spark_partition_id())
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def skew_aware_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    like: ProfileSource = None,
) -> DataFrame:
    """Join ``rows`` to ``other``, salting hot keys in ``rows`` unless Spark can broadcast ``other``."""
    if fits_broadcast(other):
        return rows.join(other, list(keys), how)
    return salted_join(
        rows, other, keys, how, get_key_profile(rows if like is None else like, keys)
    )


def bloom_filter_by_profile(existing: DataFrame, profile: KeyProfile) -> DataFrame:
    """Filter ``existing`` to the profiled keys without shuffling it. The result may include false positives.

    The keys are broadcast as a Bloom filter of bounded size. If they exceed its capacity, all rows are returned.
    """
    keys_per_word_index = profile.measures().rows / _FILTER_WORDS
    if keys_per_word_index > _MOST_FILTER_ROWS * _MOST_KEYS_PER_WORD:
        return existing
    num_filter_rows = min(
        int(keys_per_word_index / _KEYS_PER_WORD) + 1, _MOST_FILTER_ROWS
    )
    key_hash = F.xxhash64(*profile.keys.columns)
    word_idx, *bits = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_FILTER_BITS + 1)
    )
    row_idx = F.shiftrightunsigned(key_hash, 6 * (_FILTER_BITS + 1)) % num_filter_rows
    mask = F.lit(0)
    for bit in bits:
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
        )

    words = profile.keys.groupBy(row_idx.alias("_row"), word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    sparse = words.groupBy("_row").agg(
        F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_words")
    )
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(_FILTER_WORDS - 1)),
        lambda i: F.try_element_at("_words", i),
    )
    bloom = F.broadcast(sparse.select("_row", dense.alias("_words")))
    return existing.join(
        bloom,
        (row_idx == F.col("_row"))
        & (F.get("_words", word_idx).bitwiseAND(mask) == mask),
        "left_semi",
    )


def prefilter_by_keys(
    existing: DataFrame, rows: DataFrame | KeyProfile, keys: Sequence[str]
) -> DataFrame:
    """Apply ``bloom_filter_by_profile`` with the keys of ``rows`` if ``existing`` is large enough to benefit."""
    return (
        existing
        if fits_one_task(existing)
        else bloom_filter_by_profile(existing, get_key_profile(rows, keys))
    )


def _has_few_keys(profile: KeyProfile) -> bool:
    """Return whether the profiled keys are small enough to broadcast."""
    max_bytes = _KEY_BROADCAST_FACTOR * get_broadcast_threshold(profile.keys)
    return (
        estimate_input_bytes(profile.keys) * _MIN_KEY_SHARE <= max_bytes
        and profile.measures().key_bytes <= max_bytes
    )


def find_matching_keys(known: DataFrame, profile: KeyProfile) -> DataFrame:
    """Return the distinct ``known`` keys found in the profile, or a superset if its keys are too large to broadcast."""
    if _has_few_keys(profile):
        known = known.join(
            F.broadcast(profile.keys.distinct()), profile.keys.columns, "left_semi"
        )
    # Hashes only match for identical types, and a Bloom filter only helps when built from the smaller side.
    elif set(profile.keys.dtypes) <= set(known.dtypes) and is_larger(
        known, profile.keys
    ):
        known = bloom_filter_by_profile(known, profile)
    return known.distinct()


def anti_join_existing(
    rows: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    *,
    like: ProfileSource = None,
) -> DataFrame:
    """Return the rows whose key is not in ``existing``, i.e. those an insert-only merge would insert.

    If ``existing`` is large, its key columns are scanned but only matches are shuffled, so shuffle cost scales with
    ``rows``. The incoming keys are broadcast to the scan, directly if small enough and otherwise as a Bloom filter.
    """
    keys, existing_keys = list(keys), existing.select(*keys)
    if fits_broadcast(existing):
        return rows.join(existing_keys, keys, "left_anti").to(rows.schema)
    profile = get_key_profile(rows if like is None else like, keys)
    matching_keys = find_matching_keys(existing_keys, profile)
    if _has_few_keys(profile):
        return rows.join(F.broadcast(matching_keys), keys, "left_anti").to(rows.schema)
    return salted_join(rows, matching_keys, keys, "left_anti", profile).to(rows.schema)
