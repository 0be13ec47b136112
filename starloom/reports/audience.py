"""Audience reports: impression frequency, overlap, retention, active users and clustering by IP address."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import clicks, impressions, is_event
from starloom.functions.times import utc_day
from starloom.operators.calendar import CALENDAR_START_DATE, CALENDAR_END_DATE
from starloom.operators.graph import connected_components
from starloom.operators.joins import skew_aware_join
from starloom.schema import EVENT_DATE
from starloom.storage import Scratch

_WEEK, _FOUR_WEEKS = 7, 28


def compute_frequency_distribution(facts: DataFrame) -> DataFrame:
    """Count users, clicking users and cumulative users per banner and impression ``frequency``.

    Each window partition holds a banner's distinct frequencies, so its size is O(sqrt(impressions)).
    """
    banner_events = facts.filter(
        is_event("impression", "click")
        & F.isnotnull("user_sk")
        & F.isnotnull("banner_sk")
    )
    user_counts = (
        banner_events.distinct()
        .groupBy("banner_sk", "user_sk")
        .agg(impressions().alias("frequency"), clicks())
    )
    frequency_window = Window.partitionBy("banner_sk").orderBy(F.desc("frequency"))
    return (
        user_counts.filter(F.col("frequency") > 0)
        .groupBy("banner_sk", "frequency")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("clicks") > 0).alias("clicking_users"),
        )
        .withColumn("users_at_least", F.sum("users").over(frequency_window))
    )


def _intersect_audiences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count shared users per pair of banner names in each batch by intersecting their user bitsets."""
    for batch in batches:
        name_lists = batch.column("names")
        flat_names = pc.list_flatten(name_lists)
        names = flat_names.unique().sort()
        name_idx = pc.index_in(flat_names, names).to_numpy()
        user_idx = pc.list_parent_indices(name_lists).to_numpy().astype(np.uint64)
        bitsets = np.zeros((len(names), len(name_lists) // 64 + 1), np.uint64)
        np.bitwise_or.at(bitsets, (name_idx, user_idx // 64), 1 << (user_idx % 64))
        for i in range(len(names)):
            shared_counts = np.bitwise_count(bitsets[i] & bitsets[i:]).sum(
                axis=1, dtype=np.int64
            )
            offsets = np.flatnonzero(shared_counts)
            columns = [
                pa.repeat(names[i], len(offsets)),
                names.take(i + offsets),
                shared_counts[offsets],
            ]
            yield pa.record_batch(columns, ["name_a", "name_b", "users"])


def overlaps(facts: DataFrame, banners: DataFrame) -> DataFrame:
    """Compute audience sizes, shared users and the Jaccard index for each pair of banner names with a common user.

    Each user is aggregated to one row, bounded by the number of banner names. To avoid exploding pairs per
    user, tasks intersect bitsets of thousands of users at a time and shuffle only the counts.
    """
    user_banners = facts.select("user_sk", "banner_sk").dropna()
    with_names = skew_aware_join(
        user_banners,
        banners.select("banner_sk", "banner_name").distinct(),
        ["banner_sk"],
    )
    per_user = (
        with_names.groupBy("user_sk")
        .agg(F.collect_set("banner_name").alias("names"))
        .select("names")
    )
    partial_counts = per_user.mapInArrow(
        _intersect_audiences, "name_a string, name_b string, users bigint"
    )
    total_counts = partial_counts.groupBy("name_a", "name_b").agg(
        F.sum("users").alias("shared_users")
    )
    pairs = Scratch(facts.sparkSession, "overlaps").save(total_counts).rows
    is_self_pair = F.col("name_a") == F.col("name_b")
    audience_sizes = pairs.filter(is_self_pair).select("name_a", "shared_users")
    union_size = F.col("users_a") + F.col("users_b") - F.col("shared_users")
    return (
        pairs.filter(~is_self_pair)
        .join(audience_sizes.toDF("name_a", "users_a"), "name_a")
        .join(audience_sizes.toDF("name_b", "users_b"), "name_b")
        .select("name_a", "name_b", "users_a", "users_b", "shared_users")
        .withColumn("jaccard", F.col("shared_users") / union_size)
    )


def _get_active_user_days(facts: DataFrame) -> DataFrame:
    """Return ``user_sk, day`` within the calendar range, which excludes bad timestamps and bounds the days per user."""
    user_days = facts.filter(F.isnotnull("user_sk")).select(
        "user_sk", utc_day(F.col("event_timestamp")).alias("day")
    )
    return user_days.filter(
        F.col("day").between(CALENDAR_START_DATE, CALENDAR_END_DATE)
    )


def retention(facts: DataFrame) -> DataFrame:
    """Compute the share of each weekly user cohort that is active in each later week. Weeks start on Sunday."""
    week_start = F.date_sub("day", F.dayofweek("day") - 1)
    per_user = (
        _get_active_user_days(facts)
        .groupBy("user_sk")
        .agg(F.collect_set(week_start).alias("weeks"))
    )
    user_weeks = per_user.select(
        F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / _WEEK).cast("int").alias("weeks_since")
    )
    active_counts = user_weeks.groupBy("cohort_week", weeks_since).agg(
        F.count("*").alias("active_users")
    )
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return active_counts.select(
        "cohort_week",
        "weeks_since",
        cohort_users.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_users).alias("retention"),
    )


def active_users(facts: DataFrame) -> DataFrame:
    """Compute exact new, daily, 7-day and 28-day active user counts for every day with activity.

    To count users once per window, each active day covers only the days until that user's next one.
    This allows exploding aggregated counts over the window instead of individual users.
    """
    user_window = Window.partitionBy("user_sk").orderBy("day")
    user_days = (
        _get_active_user_days(facts)
        .distinct()
        .withColumn("is_new", F.lag("day").over(user_window).isNull())
        .withColumn(
            "reach",
            F.least(
                F.datediff(F.lead("day").over(user_window), "day"), F.lit(_FOUR_WEEKS)
            ),
        )
    )
    counts = user_days.groupBy("day", "reach").agg(
        F.count("*").alias("users"), F.count_if("is_new").alias("newcomers")
    )
    age = F.col("age")
    return (
        counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
        .groupBy(F.date_add("day", age).alias(EVENT_DATE))
        .agg(
            F.sum(F.when(age == 0, F.col("newcomers"))).alias("new_users"),
            F.sum(F.when(age == 0, F.col("users"))).alias("daily_users"),
            F.sum(F.when(age < _WEEK, F.col("users"))).alias("users_7d"),
            F.sum("users").alias("users_28d"),
        )
        .filter(F.isnotnull("daily_users"))
    )


def cluster_users_by_address(facts: DataFrame) -> DataFrame:
    """Cluster users into connected components by shared IP address, using the minimum ``user_sk`` as cluster ID.

    Users of an address are linked to its minimum ``user_sk`` rather than pairwise, so a gateway with
    a million users adds only a million edges.
    """
    spark = facts.sparkSession
    with Scratch(spark) as scratch:
        user_locations = scratch.save(
            facts.select("user_sk", "location_sk").dropna(subset="user_sk").distinct()
        ).rows
        min_users = (
            user_locations.dropna()
            .groupBy("location_sk")
            .agg(F.min("user_sk").alias("target"))
        )
        edges = skew_aware_join(
            user_locations.dropna(), min_users, ["location_sk"]
        ).withColumnRenamed("user_sk", "source")
        components = connected_components(edges, scratch).toDF("user_sk", "component")
        address_counts = min_users.groupBy(F.col("target").alias("user_sk")).agg(
            F.count("*").alias("addresses")
        )
        all_users = user_locations.select("user_sk").distinct()
        all_users = all_users.join(address_counts, "user_sk", "left").join(
            components, "user_sk", "left"
        )
        members = scratch.save(
            all_users.withColumn("component", F.coalesce("component", "user_sk"))
        ).rows
        clusters = members.groupBy("component").agg(
            F.min("user_sk").alias("cluster_id"),
            F.count("*").alias("cluster_users"),
            F.coalesce(F.sum("addresses"), F.lit(0)).alias("cluster_addresses"),
        )
        user_clusters = skew_aware_join(members, clusters, ["component"]).drop(
            "component", "addresses"
        )
        return Scratch(spark, "clusters").save(user_clusters).rows
