"""Jobs that run the corpus operators on a folder containing the ``documents``, ``labels`` and ``embeddings`` tables.

When an operator returns text or ids, its job outputs their digests so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import corpus
from starloom.llm.bpe import encode_documents
from starloom.llm.context_tree import score_texts
from starloom.llm.frames import select_id_and_text, in_fold
from starloom.llm.license_templates import LICENSE_PHRASES, TEMPLATES
from starloom.llm.licenses import scan_licenses
from starloom.llm.lines import drop_shared_lines
from starloom.llm.near_duplicates import find_near_duplicates
from starloom.llm.rules import evaluate_quality
from starloom.llm.search import quantize, find_top_matches
from starloom.llm.substrings import remove_repeated_passages


def repeated_passages(spark: SparkSession, folder: str, window: int = 13) -> DataFrame:
    """Count each document's words in passages repeated from an earlier document, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        select_id_and_text(corpus.documents(spark, folder)), window
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = corpus.QUALITY_THRESHOLD
) -> DataFrame:
    """Predict each document's probability of being high quality. Held-out labels are excluded from training."""
    score = corpus.quality_classifier(spark, folder).probability(spark)
    scored = corpus.documents(spark, folder).select(
        "doc_id", corpus.held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def shared_lines(
    spark: SparkSession, folder: str, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Count each document's boilerplate lines and hash the remaining text."""
    cleaned = drop_shared_lines(
        select_id_and_text(corpus.documents(spark, folder)), min_documents, min_length
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and perplexity, and whether it passes the quality rules."""
    return evaluate_quality(corpus.documents(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("perplexity", "lower_band", "upper_band"),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the license phrases (the ``base`` columns) and license templates that each document matches.

    The score is the document's highest template match score, or 0 if no template matches.
    """

    def is_phrase(match: Column) -> Column:
        return match["label"].isin([label for label, _ in LICENSE_PHRASES])

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    phrases = F.filter("matches", is_phrase)
    licenses = F.filter("matches", lambda match: ~is_phrase(match))
    return scan_licenses(
        corpus.documents(spark, folder), LICENSE_PHRASES + TEMPLATES
    ).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(licenses["score"]), F.lit(0.0)).alias("score"),
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = encode_documents(
        corpus.documents(spark, folder),
        tokenizer_path or corpus.tokenizer_path(),
        decode=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    return corpus.pack_corpus(corpus.documents(spark, folder), tokenizer_path).drop(
        "ids"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicates(corpus.documents(spark, folder))


def nearest_vectors(
    spark: SparkSession, folder: str, every: int = 20, k: int = 20, scale: int = 64
) -> DataFrame:
    """For each vector with an id divisible by ``every``, find the top ``k`` others by quantized inner product."""
    vectors = quantize(corpus.embeddings(spark, folder), scale)
    return find_top_matches(vectors.filter(F.col("vec_id") % every == 0), vectors, k)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log probability under context tree and unigram models trained on 6/7 of the corpus."""
    return score_texts(corpus.documents(spark, folder), held_out=in_fold(7, 2))
