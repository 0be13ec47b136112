from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from starloom.llm.arrays import mix64
from starloom.llm.exchange import Exchange, is_in_response

BUCKETS, SENDERS = 23, 17


def make_sender_hashes(sender):
    """Return a sender's hashes and their owner IDs. All senders share the first hash, except one that is empty."""
    rng = np.random.default_rng(sender)
    size = 0 if sender == 5 else 200
    values = rng.integers(1, 4000, size).astype(np.uint64)
    values[:20] = 1
    return mix64(values), rng.integers(-50, 50, size)


def run_exchange(spark, exchange, messages, keys_by_sender):
    requests_df = spark.createDataFrame(pa.concat_tables(messages).combine_chunks())
    assert requests_df.count() == sum(map(len, messages))
    responses = exchange.answers(requests_df).toArrow()
    return [
        is_in_response(keys, responses.filter(pc.field("sender") == sender)).tolist()
        for sender, keys in enumerate(keys_by_sender)
    ]


@pytest.mark.parametrize("span", [1, 4, BUCKETS])
def test_returns_duplicate_keys(spark, span):
    exchange = Exchange(BUCKETS, 40, span)
    keys_by_sender = [
        exchange.short_keys(make_sender_hashes(sender)[0]) for sender in range(SENDERS)
    ]
    key_counts = Counter(np.concatenate(keys_by_sender).tolist())
    messages = [
        exchange.ask_repeated(sender, keys)
        for sender, keys in enumerate(keys_by_sender)
    ]
    assert run_exchange(spark, exchange, messages, keys_by_sender) == [
        [key_counts[key] > 1 for key in keys.tolist()] for keys in keys_by_sender
    ]


@pytest.mark.parametrize("span", [1, 4, BUCKETS])
def test_returns_keys_with_lower_owner_id_in_another_sender(spark, span):
    exchange = Exchange(BUCKETS, 40, span)
    sender_data = [make_sender_hashes(sender) for sender in range(SENDERS)]
    all_keys, all_owners = map(np.concatenate, zip(*sender_data))
    expected = [
        [all_owners[all_keys == key].min() < owners[keys == key].min() for key in keys]
        for keys, owners in sender_data
    ]
    messages = [
        exchange.ask_owners(sender, keys, owners, keys % BUCKETS)
        for sender, (keys, owners) in enumerate(sender_data)
    ]
    assert (
        run_exchange(spark, exchange, messages, [keys for keys, _ in sender_data])
        == expected
    )


def test_messages_stay_batched_with_millions_of_buckets():
    exchange = Exchange(16_000_000, 25)
    hashes = mix64(np.arange(600_000, dtype=np.uint64))
    messages = exchange.ask_repeated(0, exchange.short_keys(hashes))
    assert len(messages) == 4000
    assert messages.nbytes < 6 * len(hashes)
