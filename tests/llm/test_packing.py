import itertools
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm import corpus
from starloom.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts


def unpack_token_ids(row):
    return np.frombuffer(row["ids"], "<u4").tolist()


def collect_sorted_pieces(pieces_df):
    return sorted(
        collect_dicts(pieces_df),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_every_token_once_without_gaps(spark, as_if_large):
    rows = [
        *make_edge_case_rows(),
        *((100 + n, generate_text(n, 7 * n)) for n in range(40)),
    ]
    packed_df = pack_documents(
        add_conflicting_columns(documents(spark, rows)),
        get_tokenizer_path(),
        1,
        sequence_length=256,
    )
    pieces = collect_sorted_pieces(packed_df)
    reconstructed = []
    position = 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 256)
        assert (
            0 < piece["length"] == len(unpack_token_ids(piece)) <= 256 - piece["offset"]
        )
        position += piece["length"]
        if piece["start"] == 0:
            reconstructed.append((piece["doc_id"], piece["doc_tokens"], []))
        assert (piece["doc_id"], piece["start"]) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(unpack_token_ids(piece))

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert_same_rows(
        reconstructed, [(doc_id, len(ids), ids) for doc_id, ids in encoded]
    )
    assert [piece["curve_key"] for piece in pieces] == sorted(
        piece["curve_key"] for piece in pieces
    )


def test_checksum_is_crc32_of_little_endian_token_ids(spark):
    (piece,) = collect_dicts(corpus.pack_corpus(documents(spark, [(1, "A a")])))
    assert piece["ids_crc32"] == zlib.crc32(np.array([320, 320, 1], "<u4").tobytes())


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark):
    topics = ("cat dog horse", "tax bank loan", "sun rain wind")
    rows = [(n, f"{topics[n % 3]} " * 30 + generate_text(n, 2)) for n in range(90)]
    packed_df = pack_documents(documents(spark, rows), get_tokenizer_path(), 1)
    assert (
        len(
            list(
                itertools.groupby(
                    piece["doc_id"] % 3 for piece in collect_sorted_pieces(packed_df)
                )
            )
        )
        <= 8
    )
    assert_same_rows(
        pack_documents(
            documents(spark, rows[::-1]).repartition(5), get_tokenizer_path(), 1
        ),
        packed_df,
    )


@pytest.mark.parametrize(
    "words, last", [(10, [320, 320, 1, 9, 9, 9, 9, 9]), (11, [320, 320, 320, 1])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, last):
    pieces_df = pack_documents(
        documents(spark, [(1, "a " * words)]),
        get_tokenizer_path(),
        1,
        sequence_length=8,
    )
    sequences = {
        row["sequence_id"]: unpack_token_ids(row)
        for row in collect_dicts(assemble_sequences(pieces_df, 8, pad_id=9))
    }
    assert sequences == {0: [320] * 8, 1: last}
