"""Predict click probability with logistic regression on banner, page, location and time features."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import is_event
from starloom.functions.numbers import finite_or_null
from starloom.functions.times import time_bucket, utc_day
from starloom.operators.dimensions import with_attributes
from starloom.schema import BANNER, CONTENT, EVENT_DATE, FACTS, LOCATION, Table

IMPRESSION_KEY = [EVENT_DATE, "user_sk", "content_sk", "banner_sk"]

_ATTRIBUTES = {
    LOCATION: ["country"],
    CONTENT: ["category_l1", "sentiment"],
    BANNER: ["banner_name", "banner_size"],
}
_FEATURES = [
    "banner_name",
    "banner_size",
    "category_l1",
    "sentiment",
    "country",
    "part_of_day",
    "is_weekend",
]
# Feature hashing keeps the model size fixed regardless of banner and location cardinality.
_NUM_HASHED_FEATURES = 1 << 14
# Variance of the zero-mean Gaussian prior on the weights: an L2 penalty that decreases with training set size.
_PRIOR_VARIANCE = 0.1
_MIN_PROBABILITY = 1e-6


def exposures(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Build the features and ``clicked`` label for each day, user, page and banner with an impression.

    Location and time come from impression events only, to prevent label leakage from clicks.
    """
    facts = tables[FACTS]
    is_impression = is_event("impression")
    impressions = (
        facts.filter(is_event("impression", "click"))
        .withColumn(EVENT_DATE, utc_day(F.col("event_timestamp")))
        .dropna(subset=IMPRESSION_KEY)
        .groupBy(*IMPRESSION_KEY)
        .agg(
            F.bool_or(is_event("click")).alias("clicked"),
            F.min(F.when(is_impression, F.col("event_timestamp"))).alias("shown_at"),
            F.min(F.when(is_impression, F.col("location_sk"))).alias("location_sk"),
        )
        .filter(F.isnotnull("shown_at"))
    )
    for dimension, columns in _ATTRIBUTES.items():
        impressions = with_attributes(
            impressions, tables[dimension.table], dimension, columns, like=facts
        )
    sentiment = F.coalesce(finite_or_null(F.col("sentiment")), F.lit(0.0))
    derived_features = {
        "sentiment": F.greatest(F.least(sentiment, F.lit(1.0)), F.lit(-1.0)),
        "part_of_day": F.pmod(
            time_bucket(F.col("shown_at"), timedelta(hours=6)), 4
        ).cast("string"),
        "is_weekend": F.weekday(EVENT_DATE) >= 5,
    }
    return impressions.withColumns(derived_features).select(
        *IMPRESSION_KEY, "clicked", *_FEATURES
    )


def fit(training: DataFrame, path: str) -> None:
    """Train the model on labelled impressions and save it to ``path``.

    One row with null features is added per class, as in Laplace smoothing, so that the
    coefficients stay finite even when the training data has no clicks.
    """
    smoothing = training.sparkSession.range(0, 2, numPartitions=1).select(
        (F.col("id") == 1).alias("clicked")
    )
    smoothed = training.unionByName(smoothing, allowMissingColumns=True)
    labelled = smoothed.withColumn("label", F.col("clicked").cast("double"))
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    reg_param = 1 / (_PRIOR_VARIANCE * labelled.count())
    regression = LogisticRegression(
        regParam=reg_param, standardization=False, tol=1e-4, probabilityCol="outcomes"
    )
    PipelineModel([hasher, regression.fit(hasher.transform(labelled))]).save(path)


def score(df: DataFrame, path: str) -> DataFrame:
    """Score impressions with the model at ``path``, clipping the click ``probability`` to exclude 0 and 1."""
    probability = vector_to_array("outcomes")[1]
    clipped = F.greatest(
        F.least(probability, F.lit(1 - _MIN_PROBABILITY)), F.lit(_MIN_PROBABILITY)
    )
    return (
        PipelineModel.load(path)
        .transform(df)
        .select(*IMPRESSION_KEY, "clicked", clipped.alias("probability"))
    )


def quality(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with ROC AUC, log loss and the baseline log loss of always predicting the training click rate."""
    labelled = scored.withColumn("label", F.col("clicked").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = None if scored.isEmpty() else evaluator.evaluate(labelled)
    base_rate = training.agg(F.avg(F.col("clicked").cast("double"))).first()[0]
    probabilities = {
        "log_loss": F.col("probability"),
        "baseline_log_loss": F.lit(base_rate).cast("double"),
    }
    return scored.agg(
        F.count("*").alias("exposures"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        *(
            F.avg(-F.log(F.when(F.col("clicked"), p).otherwise(1 - p))).alias(name)
            for name, p in probabilities.items()
        ),
    )
