import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import classifier
from starloom.llm.classifier import (
    TrainingConfig,
    fit_classifier,
    filter_by_probability,
)
from starloom.llm.jobs import quality_scores
from tests.llm.support import (
    documents,
    junk,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_dicts

ROWS = [(100 + n, junk(n) if n % 4 == 0 else generate_text(n)) for n in range(400)]
LABELS = [(100 + n, int(n % 4 != 0)) for n in range(300)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    return fit_classifier(documents(spark, ROWS), labels(spark, LABELS))


def test_classifies_unseen_documents(spark, model):
    unseen_df = add_conflicting_columns(documents(spark, ROWS[300:]))
    filtered_df = filter_by_probability(unseen_df, model, 0.3)
    assert filtered_df.columns == unseen_df.columns
    assert {row["doc_id"] for row in collect_dicts(filtered_df)} == {
        doc_id for doc_id, _ in ROWS[300:] if doc_id % 4
    }


def test_scores_match_softmax_of_mean_embedding(spark, model):
    scored_df = documents(spark, make_edge_case_rows()).select(
        "text", model.probability(spark).alias("score")
    )
    for row in collect_dicts(scored_df):
        ((buckets, weights),) = classifier._Features(
            pa.array([row["text"]], pa.string()), model.training
        ).bags()
        exp_logits = np.exp(
            (model.output @ (weights @ model.embeddings[buckets]) + model.bias).astype(
                float
            )
        )
        assert row["score"] == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_features_include_word_and_character_ngrams():
    _, offsets = classifier._hash_subwords(
        pa.array(["é", "日本語"], pa.large_string()),
        TrainingConfig(gram_lengths=(3, 4)),
    )
    assert np.diff(offsets).tolist() == [1 + 1 + 0, 1 + 3 + 2]


def test_training_ignores_row_order_duplicates_and_invalid_labels(spark, model):
    docs_df = add_conflicting_columns(
        documents(spark, [*ROWS[::-1], *ROWS[:50], (None, "no id")])
    ).repartition(3)
    retrained_model = fit_classifier(
        docs_df,
        labels(
            spark, [*LABELS, *LABELS[:9], (None, 1), (450, None), (451, 7), (9999, 0)]
        ),
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_training_sample_respects_example_and_byte_limits(spark):
    docs_df = documents(spark, ROWS)
    labels_df = labels(spark, LABELS)
    assert (
        len(
            classifier._sample_training_data(
                docs_df, labels_df, TrainingConfig(max_examples=17)
            )
        )
        == 17
    )
    texts = classifier._sample_training_data(
        docs_df, labels_df, TrainingConfig(max_bytes=5000)
    )["text"].to_pylist()
    assert 4000 < sum(len(text.encode()) for text in texts) <= 5000


def test_probability_is_one_half_without_labels(spark):
    untrained_model = fit_classifier(documents(spark, ROWS), labels(spark, []))
    assert {
        row[0]
        for row in documents(spark, make_edge_case_rows())
        .select(untrained_model.probability(spark))
        .collect()
    } == {0.5}


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    predictions_df = (
        quality_scores(spark, corpus_dir).filter("held_out").join(labels_df, "doc_id")
    )
    accuracy_by_class = dict(
        predictions_df.groupBy("quality")
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
        .collect()
    )
    assert accuracy_by_class[1] > 0.98 and accuracy_by_class[0] > 0.75
