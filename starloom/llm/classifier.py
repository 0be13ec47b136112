"""A text classifier based on averaged subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017).

A document vector is the mean of the learned embeddings of its hashed words and their character n-grams. A
softmax layer converts it to class probabilities. The model is fitted on a bounded sample and is only a few
megabytes, so scoring takes one pass over the corpus with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import sizes_to_offsets, ranges, row_sums
from starloom.llm.frames import IntermediateTables, select_id_and_text
from starloom.llm.words import find_words, hash_spans, slice_batches, text_bytes

# Replaces a word that repeats the previous one, because a bag of words cannot detect consecutive duplicates.
_REPEAT_MARKER = "\N{DITTO MARK}"


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters.

    The sample is collected to the driver and is limited to ``max_examples`` documents and ``max_bytes`` of text.
    """

    max_examples: int = 4000
    max_bytes: int = 24 << 20
    buckets: int = 1 << 19
    dimensions: int = 8
    gram_lengths: tuple[int, ...] = (3, 4)
    epochs: int = 5
    learning_rate: float = 0.2
    seed: int = 0


def _hash_subwords(
    words: pa.Array, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each space-padded word and its character n-grams, with per-word offsets."""
    space, separator = (pa.scalar(text, words.type) for text in (" ", ""))
    data, byte_offsets = text_bytes(
        pc.binary_join_element_wise(space, words, space, separator)
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_starts = np.searchsorted(char_offsets, byte_offsets)
    word_lengths = np.diff(word_starts)
    lengths = np.column_stack(
        [
            word_lengths,
            *(np.full_like(word_lengths, length) for length in config.gram_lengths),
        ]
    )
    counts = np.maximum(word_lengths[:, None] - lengths + 1, 0)
    starts = ranges(np.repeat(word_starts[:-1], lengths.shape[1]), counts.ravel())
    hashes = hash_spans(
        data,
        char_offsets[starts],
        char_offsets[starts + np.repeat(lengths.ravel(), counts.ravel())],
    )
    return (hashes % np.uint64(config.buckets)).astype(np.int32), sizes_to_offsets(
        counts.sum(axis=1)
    )


class _Features:
    """Hashed subword features for a batch of texts, computed once per distinct word."""

    def __init__(self, texts: pa.Array, config: TrainingConfig):
        words = find_words(texts)
        encoded = words.strings().dictionary_encode()
        self.words = encoded.indices.to_numpy().copy()
        self.word_bounds = words.bounds
        bigram_starts, _ = words.windows(2)
        self.words[
            bigram_starts[self.words[bigram_starts] == self.words[bigram_starts + 1]]
            + 1
        ] = len(encoded.dictionary)
        vocabulary = pa.concat_arrays(
            [encoded.dictionary, pa.array([_REPEAT_MARKER], encoded.dictionary.type)]
        )
        self.buckets, self.bucket_bounds = _hash_subwords(vocabulary, config)
        self.sizes = np.diff(self.bucket_bounds)

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return the mean bucket value for each text, or 0 for texts with no words."""
        sums = row_sums(
            row_sums(values[self.buckets], self.bucket_bounds)[self.words],
            self.word_bounds,
        )
        return sums / np.maximum(row_sums(self.sizes[self.words], self.word_bounds), 1)

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their relative frequencies."""
        for words in np.split(self.words, self.word_bounds[1:-1]):
            text_buckets = self.buckets[
                ranges(self.bucket_bounds[words], self.sizes[words])
            ]
            buckets, counts = np.unique(text_buckets, return_counts=True)
            yield buckets, (counts / max(len(text_buckets), 1)).astype(np.float32)


@dataclass(frozen=True)
class Classifier:
    """A fitted model with one embedding per bucket and a softmax layer over the labels 0 and 1."""

    training: TrainingConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probability(
        self, spark: SparkSession, text_col: Column | str = "text"
    ) -> Column:
        """Return the probability of label 1 for the full text. Texts that are null or have no words use only the bias."""
        # A two-class softmax depends only on the difference between the logits, which is linear in the embeddings.
        margins = spark.sparkContext.broadcast(
            (self.embeddings @ (self.output[1] - self.output[0])).astype(float)
        )
        config = self.training
        intercept = float(self.bias[1] - self.bias[0])

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            means = [
                _Features(batch["text"], config).means(margins.value)
                for batch in batches
            ]
            return pa.array(
                (1 + np.tanh((np.concatenate([[], *means]) + intercept) / 2)) / 2
            )

        return score(text_col)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect ``text, label`` for a bounded sample of labelled documents, taken in seeded hash order."""
    sort_keys = [F.xxhash64(F.lit(config.seed), "doc_id"), F.col("label")]
    texts_df = select_id_and_text(docs)
    valid_labels_df = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("label").isin(0, 1))
        .distinct()
    )
    sampled_df = (
        valid_labels_df.join(texts_df.select("doc_id").distinct(), "doc_id")
        .orderBy(*sort_keys)
        .limit(config.max_examples)
    )
    text_size = F.coalesce(F.octet_length("text"), F.lit(0))
    with IntermediateTables(docs.sparkSession) as intermediates:
        examples_df = (
            texts_df.join(F.broadcast(sampled_df), "doc_id")
            .filter(text_size <= config.max_bytes)
            .distinct()
        )
        examples_df = intermediates.table(
            examples_df.withColumn("turn", F.xxhash64(*sort_keys, "text"))
        )
        sizes_df = (
            examples_df.select("turn", text_size.alias("bytes"))
            .orderBy("turn")
            .limit(config.max_examples)
        )
        cumulative_df = sizes_df.withColumn(
            "bytes", F.sum("bytes").over(Window.orderBy("turn"))
        )
        cutoff = (
            cumulative_df.filter(F.col("bytes") <= config.max_bytes)
            .agg(F.max("turn"))
            .first()[0]
        )
        return (
            examples_df.filter(F.col("turn") <= F.lit(cutoff))
            .toArrow()
            .sort_by("turn")
            .select(["text", "label"])
        )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Fit a classifier using stochastic gradient descent. ``labels`` must have ``doc_id`` and ``label`` (0 or 1).

    Text is the only feature. Labels that are null, invalid or match no document are ignored. Duplicate rows
    count once, and a document with both labels counts once per label. Null texts are treated as empty, and
    texts larger than ``config.max_bytes`` are not sampled. With no examples, every text scores 0.5. The model
    is deterministic and independent of row order. Other columns are ignored.
    """
    sample = _sample_training_data(docs, labels, config)
    bags = [
        bag
        for batch in slice_batches(sample.to_batches())
        for bag in _Features(batch["text"], config).bags()
    ]
    targets = np.eye(2, dtype=np.float32)[sample["label"].to_numpy()]

    rng = np.random.default_rng(config.seed)
    embeddings = (
        rng.random((config.buckets, config.dimensions), np.float32) - 0.5
    ) / config.dimensions
    output = np.zeros((2, config.dimensions), np.float32)
    bias = np.zeros(2, np.float32)
    example_order = [
        example for _ in range(config.epochs) for example in rng.permutation(len(bags))
    ]
    for step, example in enumerate(example_order):
        learning_rate = config.learning_rate * (1 - step / len(example_order))
        buckets, weights = bags[example]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = output @ hidden + bias
        exp_logits = np.exp(logits - logits.max())
        error = learning_rate * (targets[example] - exp_logits / exp_logits.sum())
        # Scale the update so the mean embedding moves by the same amount regardless of text length.
        embeddings[buckets] = vectors + np.outer(
            weights / (weights @ weights), error @ output
        )
        output += np.outer(error, hidden)
        bias += error
    return Classifier(config, embeddings, output, bias)


def filter_by_probability(
    docs: DataFrame, classifier: Classifier, threshold: float
) -> DataFrame:
    """Return the rows, unchanged, whose predicted probability of label 1 is at least ``threshold``.

    Each row is scored on its full text only, so duplicates get the same result and other columns have no effect.
    """
    return docs.filter(classifier.probability(docs.sparkSession) >= threshold)
