"""Small synthetic corpora for testing the corpus operators."""

import os
import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "block",
    "row",
    "count",
    "score",
    "kept",
    "n_words",
    "n_lines",
    "lines",
    "ids",
    "learn",
    "_0",
    "a.b",
)

_SYLLABLES = (
    "an",
    "ber",
    "co",
    "dé",
    "el",
    "fi",
    "gu",
    "ha",
    "in",
    "jo",
    "ñu",
    "ße",
    "ti",
    "ul",
)
_VOCABULARY = [
    *_SYLLABLES,
    *(a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES),
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]
_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def get_tokenizer_path(filename="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words=80):
    return " ".join(
        random.Random(seed).choices(_VOCABULARY, _ZIPF_WEIGHTS, k=num_words)
    )


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def junk(seed):
    """Generate synthetic low-quality text with all-caps words, symbol noise or repeated words."""
    words = generate_text(seed).split()
    if seed % 3 == 2:
        return " ".join(word for word in words[:4] for _ in range(20))
    return " ".join(f"{word.upper()}!!" if seed % 3 else f"{word}###" for word in words)


def make_edge_case_rows():
    """Return ``(doc_id, text)`` rows with nulls, empty and very long texts, duplicate rows and IDs, and unusual characters."""
    shared_text = generate_text("shared", 40)
    long_text = generate_text("long", 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "oNE\n"),
        (6, shared_text),
        (6, shared_text),
        (7, shared_text.upper()),
        (7, generate_text("other", 60)),
        (None, shared_text),
        (None, None),
        (
            -(2**63),
            f"{generate_text('first', 20)}\n{shared_text}\n\n {shared_text}\t\n{shared_text}",
        ),
        (2**62, f"{shared_text}\r\n{generate_text('last', 20)}"),
        (8, long_text),
        (9, f"{generate_text('lead', 7)} {long_text}"),
        (10, "x" * 70_000),
        (
            11,
            "no\u00a0break\u2003space \x00 \x1f İÉ 日本語 😀 e\u0301 <|endoftext|> it's #*$%&|<>",
        ),
    ]


def make_documents_table(rows):
    """Build an Arrow documents table from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    full_rows = [
        (*(*row, "en")[:3], None, None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )


def documents(spark, rows):
    return spark.createDataFrame(make_documents_table(rows))


def add_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def write_corpus(output_dir, rows, labels=(), embeddings=()):
    tables = {
        "documents": make_documents_table(rows),
        "labels": pa.Table.from_pylist(
            [dict(zip(LABELS_SCHEMA.names, row)) for row in labels], LABELS_SCHEMA
        ),
        "embeddings": pa.Table.from_pylist(
            [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in embeddings],
            EMBEDDINGS_SCHEMA,
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
