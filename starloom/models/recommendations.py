"""Recommend the banners that are most popular among users with similar engagement histories.

Users are clustered by the banners they engaged with, and all banners are ranked once per cluster.
Each user gets the top-ranked banners they have not engaged with. This keeps every banner a
candidate without scoring every user-banner pair.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import ENGAGEMENT_EVENTS, is_event
from starloom.operators.joins import skew_aware_join

NUM_RECOMMENDATIONS = 5
NUM_TASTE_CLUSTERS = 16

# Feature hashing keeps the centroid size fixed regardless of the number of banners.
_NUM_BANNER_FEATURES = 1 << 12
# Prevents a zero weight for a banner that every user engaged with.
_MIN_IDF = 0.01
# Smooths each cluster's scores towards global popularity, equivalent to adding this many average users.
_PRIOR_USERS = 20


def get_engagements(facts: DataFrame) -> DataFrame:
    """Return ``user_sk, banner_sk, event_timestamp`` for hover, scroll, dwell and click events."""
    return (
        facts.filter(is_event(*ENGAGEMENT_EVENTS, "click"))
        .select("user_sk", "banner_sk", "event_timestamp")
        .dropna()
    )


def build_user_histories(engagements: DataFrame) -> DataFrame:
    """Collect each user's distinct ``banners``. Array size is bounded by the banner count, not by user activity."""
    return engagements.groupBy("user_sk").agg(
        F.collect_set("banner_sk").alias("banners")
    )


def with_taste_cluster(
    users: DataFrame, num_clusters: int = NUM_TASTE_CLUSTERS
) -> DataFrame:
    """Add a ``taste`` cluster id using cosine k-means, giving more weight to rare banners and long histories."""
    hasher = HashingTF(
        inputCol="banners",
        outputCol="hashed",
        numFeatures=_NUM_BANNER_FEATURES,
        binary=True,
    )
    hashed = hasher.transform(users)
    histories_differ = hashed.agg(
        F.min(F.xxhash64("hashed")) < F.max(F.xxhash64("hashed"))
    ).first()[0]
    if not histories_differ:
        return users.withColumn("taste", F.lit(0))
    idf_weights = IDF(inputCol="hashed", outputCol="unused").fit(hashed).idf + _MIN_IDF
    weighted = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="hashed", outputCol="features"
    ).transform(hashed)
    kmeans = KMeans(
        k=num_clusters,
        seed=1,
        distanceMeasure="cosine",
        weightCol="weight",
        predictionCol="taste",
    )
    model = kmeans.fit(weighted.withColumn("weight", F.size("banners")))
    return model.transform(weighted).select(*users.columns, "taste")


def rankings(users: DataFrame) -> DataFrame:
    """Rank banners by the smoothed share of engaged users per cluster, returning ``banner_sk, taste, score, rank``."""
    # Safe to collect: one count per cluster.
    cluster_sizes = dict(users.groupBy("taste").count().collect()) or {0: 1}
    engaged_counts = (
        F.count_if(F.col("taste") == cluster_id) for cluster_id in cluster_sizes
    )
    prior = F.count("*") * (_PRIOR_USERS / sum(cluster_sizes.values()))
    scores = (
        F.struct(
            F.lit(cluster_id).alias("taste"),
            ((engaged_count + prior) / (size + _PRIOR_USERS)).alias("score"),
        )
        for (cluster_id, size), engaged_count in zip(
            cluster_sizes.items(), engaged_counts
        )
    )
    by_banner = users.select("taste", F.explode("banners").alias("banner_sk")).groupBy(
        "banner_sk"
    )
    scored = by_banner.agg(F.array(*scores).alias("scores")).select(
        "banner_sk", F.inline("scores")
    )
    rank_window = Window.partitionBy("taste").orderBy(F.desc("score"), "banner_sk")
    return scored.withColumn("rank", F.row_number().over(rank_window))


def recommend(
    users: DataFrame, ranked_banners: DataFrame, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return ``user_sk, place, banner_sk, score`` for the cluster's top banners each user has not engaged with."""
    engagements = users.select(
        "user_sk", "taste", F.explode("banners").alias("banner_sk")
    )
    ranked_engagements = skew_aware_join(
        engagements, ranked_banners, ["taste", "banner_sk"]
    )
    engaged_ranks = ranked_engagements.groupBy("user_sk", "taste").agg(
        F.collect_list("rank").alias("used")
    )
    candidate_ranks = F.slice(
        F.array_except(F.sequence(F.lit(1), F.size("used") + top_k), "used"), 1, top_k
    )
    candidates = engaged_ranks.select(
        "user_sk", "taste", F.posexplode(candidate_ranks).alias("position", "rank")
    )
    recommended = skew_aware_join(candidates, ranked_banners, ["taste", "rank"])
    return recommended.select(
        "user_sk", (F.col("position") + 1).alias("place"), "banner_sk", "score"
    )


def hits(recommended: DataFrame, users: DataFrame, holdout: DataFrame) -> DataFrame:
    """Count ``judged_users``, who engaged with a known banner new to them in ``holdout``, and ``hits`` among them."""
    keys = ["user_sk", "banner_sk"]
    history = users.select("user_sk", F.explode("banners").alias("banner_sk"))
    eligible = skew_aware_join(
        holdout, history.select("banner_sk").distinct(), ["banner_sk"], "left_semi"
    )
    new_pairs = (
        eligible.select(*keys)
        .distinct()
        .join(history, keys, "left_anti")
        .join(users, "user_sk", "left_semi")
    )
    match_counts = (
        new_pairs.join(recommended, keys, "left")
        .groupBy("user_sk")
        .agg(F.count("place").alias("matches"))
    )
    return match_counts.agg(
        F.count("*").alias("judged_users"),
        F.count_if(F.col("matches") > 0).alias("hits"),
    )
