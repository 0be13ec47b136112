"""FarmHash Fingerprint64, used to generate the warehouse's surrogate keys.

Spark SQL has no built-in equivalent. This implementation is vectorized over Arrow batches: strings are grouped
by the length ranges of the published algorithm, and each step is one NumPy operation per group.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# Multipliers and seed defined by FarmHash.
_K0 = np.uint64(0xC3A5C85C97CB3127)
_K1 = np.uint64(0xB492B66FBE98F273)
_K2 = np.uint64(0x9AE16A3B2F90404F)
_SEED = 81


def _rotate_right(value, bits):
    return (value >> bits) | (value << (64 - bits))


def _shift_mix(value):
    return value ^ (value >> 47)


def _combine(first, second, mul):
    return _shift_mix((second ^ _shift_mix((first ^ second) * mul)) * mul) * mul


# In the functions below, words[i] is the little-endian 64-bit word that begins at byte i.


def _hash_len_1_to_3(words, start, size):
    first, middle, last = (
        words[start + offset] & 0xFF for offset in (0, size >> 1, size - 1)
    )
    return _shift_mix((first + (middle << 8)) * _K2 ^ (size + (last << 2)) * _K0) * _K2


def _hash_len_4_to_7(words, start, size):
    head = words[start] & 0xFFFFFFFF
    tail = words[start + size - 4] & 0xFFFFFFFF
    return _combine(size + (head << 3), tail, _K2 + size * 2)


def _hash_len_8_to_16(words, start, size):
    mul = _K2 + size * 2
    head = words[start] + _K2
    tail = words[start + size - 8]
    return _combine(
        _rotate_right(tail, 37) * mul + head,
        (_rotate_right(head, 25) + tail) * mul,
        mul,
    )


def _hash_four_words(a, b, c, d, offset, mul):
    """Reduce four words to an intermediate sum and a hash."""
    total = _rotate_right(a + b, 43) + _rotate_right(c, 30) + d
    return total, _combine(total, a + _rotate_right(b + offset, 18) + c, mul)


def _hash_len_17_to_32(words, start, size):
    mul, end = _K2 + size * 2, start + size
    return _hash_four_words(
        words[start] * _K1,
        words[start + 8],
        words[end - 8] * mul,
        words[end - 16] * _K2,
        _K2,
        mul,
    )[1]


def _hash_len_33_to_64(words, start, size):
    mul = _K2 + size * 2
    end = start + size
    head = words[start] * _K2
    total, outer_hash = _hash_four_words(
        head, words[start + 8], words[end - 8] * mul, words[end - 16] * _K2, _K2, mul
    )
    third = (total + words[end - 32]) * mul
    fourth = (outer_hash + words[end - 24]) * mul
    return _hash_four_words(
        words[start + 16] * mul, words[start + 24], third, fourth, head, mul
    )[1]


def _weak_hash_32(words, offset, a, b):
    a, last = a + words[offset], words[offset + 24]
    total = a + words[offset + 8] + words[offset + 16]
    return total + last, _rotate_right(b + a + last, 21) + _rotate_right(total, 44) + a


def _update_state_64(words, offset, state, mul, weight):
    x, y, z, v0, v1, w0, w1 = state
    x = (_rotate_right(x + y + v0 + words[offset + 8], 37) * mul) ^ (w1 * weight)
    y = (
        _rotate_right(y + v1 + words[offset + 48], 42) * mul
        + v0 * weight
        + words[offset + 40]
    )
    z = _rotate_right(z + w0, 33) * mul
    v = _weak_hash_32(words, offset, v1 * mul, x + w0)
    w = _weak_hash_32(words, offset + 32, z + w1, y + words[offset + 16])
    return z, y, x, *v, *w


def _hash_len_over_64(words, start, size):
    seed = np.full_like(start, _SEED)
    state = np.zeros((7, len(start)), np.uint64)
    state[0] = seed * _K2 + words[start]
    state[1] = seed * _K1 + 113
    state[2] = _shift_mix(state[1] * _K2 + 113) * _K2
    pending = np.arange(len(start))
    for offset in range(0, int(size.max()) - 64, 64):
        pending = pending[size[pending] > offset + 64]
        state[:, pending] = _update_state_64(
            words, start[pending] + offset, state[:, pending], _K1, 1
        )
    mul = _K1 + ((state[2] & 0xFF) << 1)
    state[5] += (size - 1) & 63
    state[3] += state[5]
    state[5] += state[3]
    x, y, z, v0, v1, w0, w1 = _update_state_64(words, start + size - 64, state, mul, 9)
    return _combine(
        _combine(v0, w0, mul) + _shift_mix(y) * _K0 + z, _combine(v1, w1, mul) + x, mul
    )


_HASHERS_BY_LENGTH = (
    (1, 3, _hash_len_1_to_3),
    (4, 7, _hash_len_4_to_7),
    (8, 16, _hash_len_8_to_16),
    (17, 32, _hash_len_17_to_32),
    (33, 64, _hash_len_33_to_64),
    (65, np.inf, _hash_len_over_64),
)


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.uint64, len(texts) + 1, texts.offset * 8)
    start, size = offsets[:-1], np.diff(offsets)
    padded = bytes(data or b"") + bytes(8)
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = np.full(len(texts), _K2)
    for min_len, max_len, hasher in _HASHERS_BY_LENGTH:
        in_range = (size >= min_len) & (size <= max_len)
        if in_range.any():
            hashes[in_range] = hasher(words, start[in_range], size[in_range])
    return pa.array(
        hashes.view(np.int64), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )


def fingerprint(text: Column) -> Column:
    """Return the signed 64-bit fingerprint of a string's UTF-8 bytes, or null for null input."""
    return F.arrow_udf(_compute_fingerprints, LongType())(text)
