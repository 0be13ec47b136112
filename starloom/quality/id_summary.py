"""A Bloom filter of loaded event ids, stored as a table so that it does not have to fit on a single node.

An id hashes to one block of four 64-bit words and sets two bits in each word. At 18 ids per block,
the table takes about two bytes per id and has a false positive rate of about 0.3%.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IDS_PER_BLOCK = 18
_WORD_COLUMNS = [f"word_{position}" for position in range(4)]
_SCHEMA = ", ".join(f"{name} bigint" for name in ("block", *_WORD_COLUMNS, "blocks"))


def _block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("event_id"), F.lit(num_blocks)).alias("block")


def _bit_mask(position: int) -> Column:
    id_hash = F.xxhash64(F.lit("bits"), "event_id")
    offsets = (12 * position, 12 * position + 6)
    first_bit, second_bit = (
        F.shiftrightunsigned(id_hash, offset).bitwiseAND(63).cast("int")
        for offset in offsets
    )
    one = F.lit(1).cast("bigint")
    return F.call_function("shiftleft", one, first_bit).bitwiseOR(
        F.call_function("shiftleft", one, second_bit)
    )


def write_id_bloom_filter(facts: DataFrame, path: str) -> None:
    """Write a Bloom filter of the facts' event ids, sized by their approximate distinct count."""
    approx_id_count = facts.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("event_id"))
    ).first()[0]
    num_blocks = max(math.ceil(approx_id_count / _IDS_PER_BLOCK), 1)
    words = (
        F.bit_or(_bit_mask(position)).alias(name)
        for position, name in enumerate(_WORD_COLUMNS)
    )
    bloom_filter = (
        facts.groupBy(_block_index(num_blocks))
        .agg(*words)
        .withColumn("blocks", F.lit(num_blocks).cast("bigint"))
    )
    bloom_filter.sortWithinPartitions("block").write.parquet(path)


def probe_id_bloom_filter(ids: DataFrame, path: str) -> DataFrame:
    """Return ``event_id, maybe_loaded`` per distinct id, using only the stored filter. False means definitely new."""
    bloom_filter = ids.sparkSession.read.schema(_SCHEMA).parquet(path)
    (num_blocks,) = bloom_filter.select("blocks").first() or (1,)
    probes = (
        ids.select("event_id")
        .dropna()
        .distinct()
        .select("event_id", _block_index(num_blocks))
    )
    masks = {name: _bit_mask(position) for position, name in enumerate(_WORD_COLUMNS)}
    mask_matches = (
        F.col(name).bitwiseAND(mask).eqNullSafe(mask) for name, mask in masks.items()
    )
    return probes.join(bloom_filter, "block", "left").select(
        "event_id", F.least(*mask_matches).alias("maybe_loaded")
    )
