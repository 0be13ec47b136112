"""Training and scoring jobs that read from a folder of tables.

Each job writes its model, results and holdout metrics under ``target``, which defaults to a new path
in the shared folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import utc_day
from starloom.models import categories, clicks, recommendations, segments
from starloom.schema import DIM_BANNER, DIM_CONTENT, DIM_LOCATION, EVENT_DATE, FACTS
from starloom.sources.tables import read_table
from starloom.storage import Scratch, StoragePath, new_output_path, save

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START_DATE = date(2025, 7, 15)
# Labelled pages whose surrogate key is divisible by this value are held out.
HOLDOUT_MODULUS = 5


def predict_clicks(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    holdout_start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train the click probability model and score the impressions in the holdout period."""
    output = StoragePath(spark, target or new_output_path(spark, "click-model"))
    tables = {
        table: read_table(spark, folder, table)
        for table in (FACTS, DIM_BANNER, DIM_CONTENT, DIM_LOCATION)
    }
    with Scratch(spark) as scratch:
        impressions = scratch.save(clicks.exposures(tables)).rows
        training = impressions.filter(F.col(EVENT_DATE) < holdout_start)
        holdout = impressions.filter(F.col(EVENT_DATE) >= holdout_start)
        clicks.fit(training, (output / "model").uri)
        scored = save(
            clicks.score(holdout, (output / "model").uri), output / "scores"
        ).rows
        save(clicks.quality(scored, training), output / "quality")
    return scored


def segment_users(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Cluster users into four segments by how they interact with banners."""
    output = StoragePath(spark, target or new_output_path(spark, "segments"))
    user_profiles = save(
        segments.profiles(read_table(spark, folder, FACTS)), output / "profiles"
    ).rows
    segmented = segments.assign_segments(user_profiles, segments.fit(user_profiles))
    save(segments.compute_segment_profiles(segmented), output / "segments")
    return segmented


def predict_page_category(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Train on named entities and predict the top-level category of unlabelled and holdout pages."""
    output = StoragePath(spark, target or new_output_path(spark, "category-model"))
    is_training = F.isnotnull("known_category") & (
        F.col("content_sk") % HOLDOUT_MODULUS != 0
    )
    with Scratch(spark) as scratch:
        pages = scratch.save(
            categories.get_labelled_pages(read_table(spark, folder, DIM_CONTENT))
        ).rows
        model = save(categories.fit(pages.filter(is_training)), output / "model").rows
        predictions = save(
            categories.predict(model, pages.filter(~is_training)),
            output / "predictions",
        ).rows
    save(categories.accuracy(predictions), output / "quality")
    return predictions


def recommend_banners(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    holdout_start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Recommend five new banners to each user based on past engagement."""
    output = StoragePath(spark, target or new_output_path(spark, "recommendations"))
    engagements = recommendations.get_engagements(read_table(spark, folder, FACTS))
    is_training = utc_day(F.col("event_timestamp")) < holdout_start
    with Scratch(spark) as scratch:
        histories = scratch.save(
            recommendations.build_user_histories(engagements.filter(is_training))
        ).rows
        users = scratch.save(recommendations.with_taste_cluster(histories)).rows
        ranked_banners = save(recommendations.rankings(users), output / "rankings").rows
        recommended = save(
            recommendations.recommend(users, ranked_banners), output / "recommendations"
        ).rows
        save(
            recommendations.hits(recommended, users, engagements.filter(~is_training)),
            output / "quality",
        )
    return recommended
