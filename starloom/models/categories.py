"""Predict a page's top-level category from its named entities.

Each entity votes for categories, weighted by its share of mentions in each category's labelled pages.
The model is a DataFrame of those weights, so it scales with the number of entities and categories.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.fields import entity_names
from starloom.operators.dimensions import deduplicate_by_surrogate_key
from starloom.operators.joins import skew_aware_join
from starloom.schema import CONTENT

# Smoothing pseudocount added to each entity's total mentions to down-weight rare entities.
_PRIOR_MENTIONS = 1


def get_labelled_pages(content: DataFrame) -> DataFrame:
    """Return ``content_sk``, an ``entities`` array and ``known_category`` (null if missing or empty) per page."""
    return deduplicate_by_surrogate_key(content, CONTENT).select(
        "content_sk",
        entity_names(F.col("entities")).alias("entities"),
        F.nullif("category_l1", F.lit("")).alias("known_category"),
    )


def fit(training: DataFrame) -> DataFrame:
    """Fit ``entity, category, weight`` rows. The null-entity row holds the most frequent category as a fallback."""
    pages = training.select("entities", F.col("known_category").alias("category"))
    mentions = (
        pages.select(F.explode("entities").alias("entity"), "category")
        .groupBy("entity", "category")
        .count()
    )
    entity_totals = mentions.groupBy("entity").agg(
        (F.sum("count") + _PRIOR_MENTIONS).alias("overall")
    )
    weight = F.col("count") / F.col("overall")
    weights = mentions.join(entity_totals, "entity").select(
        "entity", "category", weight.alias("weight")
    )
    fallback = (
        pages.groupBy("category")
        .count()
        .orderBy(F.desc("count"), "category")
        .limit(1)
        .select("category")
    )
    return weights.unionByName(fallback, allowMissingColumns=True)


def predict(model: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``content_sk, known_category, predicted_category``, using the top-scoring category or the fallback."""
    page_columns = ["content_sk", "known_category"]
    mentions = pages.select(*page_columns, F.explode_outer("entities").alias("entity"))
    weighted_mentions = skew_aware_join(mentions, model, ["entity"], "left")
    votes = weighted_mentions.groupBy(*page_columns, "category").agg(
        F.sum("weight").alias("votes")
    )
    # Round to nine decimal places so that floating-point summation order cannot decide a tie.
    top_category = F.max(F.struct(F.round("votes", 9), "category"))["category"]
    fallback = model.filter(F.isnull("entity")).agg(F.min("category")).scalar()
    predictions = votes.groupBy(*page_columns).agg(top_category.alias("winner"))
    return predictions.select(
        *page_columns, F.coalesce("winner", fallback).alias("predicted_category")
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled ``pages`` and the prediction ``accuracy`` on them."""
    is_correct = (F.col("predicted_category").eqNullSafe(F.col("known_category"))).cast(
        "double"
    )
    labelled = predictions.filter(F.isnotnull("known_category"))
    return labelled.agg(
        F.count("*").alias("pages"), F.avg(is_correct).alias("accuracy")
    )
