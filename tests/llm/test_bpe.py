import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starloom.llm import bpe
from starloom.llm.bpe import (
    Encoder,
    EncodedChunk,
    merge_chunks,
    decode_documents,
    encode_documents,
    bisect_text,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = (
    *("a.", "s,", ".", ","),
    *(
        "a",
        "the",
        "ing",
        "Σ",
        "İ",
        "7",
        "!",
        "'",
        "'s",
        "'ll",
        " ",
        "\n",
        "\u00a0",
        "\x1c",
        "\x01",
        "日本",
        "😀",
    ),
    *(
        "\u0301",
        "\u0316",
        "\u0338",
        "\u1100",
        "\u1161",
        "\u11a8",
        "<|",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ),
)


@cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_with_reference(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def load_encoder(name):
    return Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))


def leaves(encoder, text, leaf_chars):
    chunks = bisect_text(text, leaf_chars)
    return [
        EncodedChunk(chunk, ids.values.to_numpy())
        for chunk, ids in zip(chunks, encoder.encode(pa.array(chunks)))
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_merge_chunks_matches_reference_at_any_boundary(name):
    encoder = load_encoder(name)
    rng = random.Random(4)
    texts = [
        "a" * 3001,
        "a" + "\u0316" * 2000 + "\u0301",
        "x" + " " * 3000 + "y",
        "!" + "'s" * 900,
    ]
    for _ in range(150):
        texts.append(
            "".join(
                rng.choice(EDGE_CASE_FRAGMENTS) * rng.choice((1, 1, 1, 2, 3, 150))
                for _ in range(40)
            )
        )
    for text in texts:
        chunks = leaves(encoder, text, rng.choice((70, 300, 900)))
        assert merge_chunks(encoder, chunks).ids.tolist() == encode_with_reference(
            name, text
        )


def test_text_without_spaces_is_reencoded_only_near_chunk_boundaries(monkeypatch):
    encoder = load_encoder(TOKENIZER_FILES[0])
    text = generate_text("unspaced", 10_000).replace(" ", "")
    chunks = leaves(encoder, text, 8000)
    original_encode = encoder.encode_each
    reencoded_texts = []
    monkeypatch.setattr(
        encoder,
        "encode_each",
        lambda texts: reencoded_texts.extend(texts) or original_encode(texts),
    )
    assert merge_chunks(encoder, chunks).ids.tolist() == encode_with_reference(
        TOKENIZER_FILES[0], text
    )
    assert max(map(len, reencoded_texts)) <= 1024


def test_word_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 2000)
    encoder = load_encoder(TOKENIZER_FILES[0])
    for seed in range(6):
        assert encoder.encode(pa.array([generate_text(seed)])).to_pylist() == [
            encode_with_reference(TOKENIZER_FILES[0], generate_text(seed))
        ]
    assert encoder._words.nbytes < 2000


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_document_encoding_and_decoding_match_reference(spark, name):
    docs_df = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    encoded = [
        (doc_id, encode_with_reference(name, text))
        for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, ids, library(name).decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert_same_rows(
        encode_documents(
            docs_df, get_tokenizer_path(name), leaf_chars=150, decode=True
        ),
        expected,
    )


def test_byte_level_round_trip_is_lossless(spark):
    path = get_tokenizer_path(TOKENIZER_FILES[1])
    decoded_df = decode_documents(
        encode_documents(documents(spark, make_edge_case_rows()), path), path
    )
    assert_same_rows(
        decoded_df, [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    )


def test_null_and_unknown_ids_are_skipped(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [None, 256, -1, 49_408, 49_407])], "doc_id long, ids array<int>"
    )
    assert_same_rows(
        decode_documents(encoded_df, get_tokenizer_path()),
        [(1, ""), (2, "!</w> <|endoftext|>")],
    )
