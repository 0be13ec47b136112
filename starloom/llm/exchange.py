"""Detect duplicate 64-bit keys across corpus blocks without shuffling one row per key.

Keys are partitioned into buckets. Each block sends one compressed array of keys per bucket, and each bucket responds
with the keys that are duplicated or that also have a smaller owner. A sender includes each key at most twice, so a
key that appears in every document does not become a hot key.

The bucket count grows with the corpus, until a block has barely one key per bucket. Messages are then routed through
relays, with identical results. Each relay serves a range of buckets and a group of blocks, both about the square root
of the bucket count in size, and combines those blocks' requests as a single sender. A relay holds as many keys as one
block. At 100 TB, this reduces a sender's fan-out from 16 million addresses to about 4,000.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    SortedHashIndex,
    sizes_to_offsets,
    is_duplicated,
    mix64,
    pack_rows,
    row_sums,
    run_starts,
    unpack_rows,
)

# Above this bucket count, the per-row overhead of many small messages exceeds the cost of shuffling the keys twice.
_MOST_DIRECT_BUCKETS = 1 << 14
_ARRAY_COLUMNS = ("keys", "owners", "buckets")
MESSAGE_SCHEMA = "sender long, address long, " + ", ".join(
    f"{name} binary" for name in _ARRAY_COLUMNS
)
_RESPONSE_SCHEMA = "sender long, keys binary"


def min_owner_per_key(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Return the minimum owner across all occurrences of each key, aligned with the input."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    min_owners = np.empty_like(owners)
    min_owners[order] = np.repeat(
        np.minimum.reduceat(owners[order], starts), np.diff(starts, append=len(keys))
    )
    return min_owners


def is_in_response(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return a boolean mask of the sender's keys that appear in ``responses``."""
    return SortedHashIndex(np.sort(mix64(unpack_rows(responses["keys"])[0]))).contains(
        mix64(keys)
    )


def _unpack_owners(messages: pa.Table) -> np.ndarray | None:
    return (
        None
        if messages["owners"].null_count
        else unpack_rows(messages["owners"])[0].view(np.int64)
    )


def _build_responses(messages: pa.Table, bucket_responses: pa.Table | None) -> pa.Table:
    """Return each sender's duplicate keys, found within ``messages`` or, for a relay, listed in ``bucket_responses``."""
    (keys, bounds), owners = unpack_rows(messages["keys"]), _unpack_owners(messages)
    is_match = (
        is_duplicated(mix64(keys))
        if owners is None
        else owners > min_owner_per_key(keys, owners)
    )
    if bucket_responses is not None:
        is_match |= is_in_response(keys, bucket_responses)
    counts = row_sums(is_match, bounds)
    packed = pack_rows(keys[is_match], sizes_to_offsets(counts[counts > 0]))
    return pa.table({"sender": messages["sender"].filter(counts > 0), "keys": packed})


class Exchange:
    """Route key requests to ``buckets`` buckets, with ``span`` buckets per address. A span of 1 disables relays."""

    def __init__(self, buckets: int, bits: int, span: int | None = None):
        self.buckets, self.bits = buckets, bits
        self.span = span or (
            1 if buckets <= _MOST_DIRECT_BUCKETS else math.isqrt(buckets)
        )

    def short_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Reduce each hash to a bucket id followed by ``bits`` additional bits."""
        return hashes % np.uint64(self.buckets << self.bits)

    def ask_repeated(self, sender: int, keys: np.ndarray) -> pa.Table:
        """Build requests to find the ``short_keys`` that are duplicated within or across senders."""
        keys = np.sort(keys)
        keys = np.concatenate((keys[:2], keys[2:][keys[2:] != keys[:-2]]))
        return self._messages(sender, keys >> np.uint64(self.bits), keys=keys)

    def ask_owners(
        self, sender: int, keys: np.ndarray, owners: np.ndarray, buckets: np.ndarray
    ) -> pa.Table:
        """Build requests to find keys for which another sender has a smaller owner. Equal keys must share a bucket."""
        order = np.unique(keys, return_index=True)[1]
        order = order[np.argsort(buckets[order], kind="stable")]
        arrays = {"keys": keys[order], "owners": min_owner_per_key(keys, owners)[order]}
        if self.span > 1:
            arrays["buckets"] = buckets[order]
        return self._messages(sender, buckets[order], **arrays)

    def _messages(
        self, sender: int, sorted_buckets: np.ndarray, **arrays: np.ndarray
    ) -> pa.Table:
        addresses = sorted_buckets // np.uint64(self.span)
        starts = run_starts(addresses)
        bounds = np.append(starts, len(addresses))
        nulls = pa.nulls(len(starts), pa.binary())
        packed = {
            name: pack_rows(arrays[name], bounds) if name in arrays else nulls
            for name in _ARRAY_COLUMNS
        }
        return pa.table(
            {
                "sender": np.full(len(starts), sender),
                "address": addresses[starts].view(np.int64),
                **packed,
            }
        )

    def _forward(self, messages: pa.Table) -> pa.Table:
        direct_exchange = Exchange(self.buckets, self.bits, span=1)
        relay_id = messages["relay"][0].as_py()
        keys = unpack_rows(messages["keys"])[0]
        owners = _unpack_owners(messages)
        if owners is None:
            return direct_exchange.ask_repeated(relay_id, keys)
        return direct_exchange.ask_owners(
            relay_id, keys, owners, unpack_rows(messages["buckets"])[0]
        )

    def answers(self, messages: DataFrame) -> DataFrame:
        """Return ``sender, keys`` with each sender's matching keys. All messages must have the same request type."""

        def query_buckets(requests_df: DataFrame) -> DataFrame:
            return requests_df.groupBy("address").applyInArrow(
                lambda bucket: _build_responses(bucket, None), _RESPONSE_SCHEMA
            )

        if self.span == 1:
            return query_buckets(messages)
        group_start = F.col("sender") - F.col("sender") % math.ceil(
            self.buckets / self.span
        )
        relays = messages.withColumn("relay", group_start + F.col("address")).groupBy(
            "relay"
        )
        responses_df = query_buckets(
            relays.applyInArrow(
                lambda requests: self._forward(requests), MESSAGE_SCHEMA
            )
        )
        return relays.cogroup(responses_df.groupBy("sender")).applyInArrow(
            lambda requests, responses: _build_responses(requests, responses),
            _RESPONSE_SCHEMA,
        )
