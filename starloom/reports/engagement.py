"""Engagement metrics by banner, page, location and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.fields import entity_names
from starloom.functions.measures import (
    click_rate,
    clicks,
    dwell_seconds,
    events,
    sum_finite,
    impressions,
    is_event,
    sum_counts,
    users,
    value_in_unit,
)
from starloom.functions.numbers import finite_or_null
from starloom.functions.times import utc_day
from starloom.operators.dimensions import deduplicate_by_surrogate_key, with_attributes
from starloom.operators.joins import skew_aware_join
from starloom.schema import BANNER, CATEGORY_LEVELS, CONTENT, EVENT_DATE, LOCATION


def aggregate_daily_banner_metrics(facts: DataFrame, banners: DataFrame) -> DataFrame:
    """Aggregate impressions, clicks, reach, dwell time and scroll distance per UTC day and banner."""
    grouped = facts.distinct().groupBy(
        utc_day(F.col("event_timestamp")).alias(EVENT_DATE), "banner_sk"
    )
    scroll_pixels = sum_finite(value_in_unit("pixels")).alias("scroll_pixels")
    metrics = grouped.agg(
        events(),
        impressions(),
        clicks(),
        users(),
        click_rate(),
        dwell_seconds(),
        scroll_pixels,
    )
    enriched = metrics.join(
        deduplicate_by_surrogate_key(banners, BANNER), "banner_sk", "left"
    )
    return enriched.select(EVENT_DATE, *BANNER.table.columns, *metrics.columns[2:])


def rollup_categories(facts: DataFrame, pages: DataFrame) -> DataFrame:
    """Count events, clicks, users and pages at every ``depth`` of the category tree, from 0 (grand total) to 3.

    Facts are pre-aggregated to one row per leaf category and user, and one per page, before the rollup
    expands the rows.
    """
    enriched = with_attributes(
        facts.distinct(), pages, CONTENT, CATEGORY_LEVELS, like=facts
    )
    per_user = enriched.groupBy(*CATEGORY_LEVELS, "user_sk").agg(events(), clicks())
    visited_pages = (
        facts.select("content_sk")
        .dropna()
        .distinct()
        .join(deduplicate_by_surrogate_key(pages, CONTENT), "content_sk", "left")
    )
    per_leaf = visited_pages.groupBy(*CATEGORY_LEVELS).agg(F.count("*").alias("pages"))
    depth = (len(CATEGORY_LEVELS) - F.bit_count(F.grouping_id())).alias("depth")
    return (
        per_user.unionByName(per_leaf, allowMissingColumns=True)
        .rollup(*CATEGORY_LEVELS)
        .agg(depth, users(), *sum_counts("events", "clicks", "pages"))
        .select("depth", *CATEGORY_LEVELS, "events", "clicks", "users", "pages")
    )


def aggregate_by_location(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute audience size and click rate per country and city, with each city's share of its country's events."""
    enriched = with_attributes(
        facts.distinct(), locations, LOCATION, LOCATION.attributes, like=facts
    )
    per_city = enriched.groupBy("country", "city").agg(
        events(), impressions(), clicks(), users(), click_rate()
    )
    return per_city.withColumn(
        "country_share",
        F.col("events") / F.sum("events").over(Window.partitionBy("country")),
    )


def aggregate_by_weekday(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate activity and average daily events for all seven days of the week in every month that has facts."""
    daily = (
        facts.filter(F.isnotnull("time_sk"))
        .distinct()
        .groupBy("time_sk")
        .agg(events(), impressions(), clicks())
    )
    per_weekday = (
        calendar.join(daily, "time_sk", "left")
        .groupBy("year", "month", "day_of_week", "is_weekend")
        .agg(
            F.count("*").alias("calendar_days"),
            *sum_counts("events", "impressions", "clicks"),
        )
        .withColumn(
            "month_events", F.sum("events").over(Window.partitionBy("year", "month"))
        )
    )
    rates = {
        "events_per_day": F.col("events") / F.col("calendar_days"),
        "click_rate": F.try_divide("clicks", "impressions"),
    }
    return (
        per_weekday.filter(F.col("month_events") > 0)
        .drop("month_events")
        .withColumns(rates)
    )


def aggregate_by_sentiment(facts: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute click rate and mean dwell time per top-level category and page sentiment label."""
    dwell = finite_or_null(value_in_unit("seconds"))
    per_page = (
        facts.distinct()
        .groupBy("content_sk")
        .agg(
            events(),
            impressions(),
            clicks(),
            F.sum(dwell).alias("seconds"),
            F.count(dwell).alias("dwells"),
        )
    )
    sentiment = finite_or_null(F.col("sentiment"))
    label = (
        F.when(sentiment < 0, "negative")
        .when(sentiment == 0, "neutral")
        .when(sentiment > 0, "positive")
    )
    return (
        per_page.join(deduplicate_by_surrogate_key(pages, CONTENT), "content_sk")
        .groupBy("category_l1", label.otherwise("unknown").alias("tone"))
        .agg(
            *sum_counts("events", "impressions", "clicks"),
            F.try_divide(F.sum("clicks"), F.sum("impressions")).alias("click_rate"),
            F.try_divide(F.sum("seconds"), F.sum("dwells")).alias("mean_dwell_seconds"),
        )
    )


def entities(facts: DataFrame, pages: DataFrame) -> DataFrame:
    """Count pages, events, clicks and users for every entity listed in any of a page's dimension rows."""
    page_entities = pages.select(
        "content_sk", F.explode(entity_names(F.col("entities"))).alias("entity")
    ).distinct()
    page_activity = (
        facts.distinct().groupBy("content_sk", "user_sk").agg(events(), clicks())
    )
    entity_activity = skew_aware_join(
        page_activity, page_entities, ["content_sk"], like=facts
    )
    return (
        entity_activity.unionByName(
            page_entities.withColumn("pages", F.lit(1)), allowMissingColumns=True
        )
        .groupBy("entity")
        .agg(*sum_counts("pages", "events", "clicks"), users())
    )


def compute_element_click_shares(facts: DataFrame) -> DataFrame:
    """Compute each element's clicks, users, click share and rank in its banner. A null element is the banner itself.

    Element IDs are free text and may have high cardinality, so the ranking window runs over a banner's
    few distinct click counts instead of all its elements.
    """
    click_events = facts.filter(is_event("click") & F.isnotnull("banner_sk")).distinct()
    elements = click_events.groupBy("banner_sk", "element_id").agg(
        F.count("*").alias("clicks"), users()
    )
    banner_window = Window.partitionBy("banner_sk")
    tie_count = F.col("count")
    ranks = (
        elements.groupBy("banner_sk", "clicks")
        .count()
        .withColumn(
            "share",
            F.col("clicks") / F.sum(F.col("clicks") * tie_count).over(banner_window),
        )
        .withColumn(
            "click_rank",
            (
                F.sum(tie_count).over(banner_window.orderBy(F.desc("clicks")))
                - tie_count
                + 1
            ).cast("int"),
        )
    )
    return elements.join(ranks, ["banner_sk", "clicks"]).select(
        *elements.columns, "share", "click_rank"
    )


def get_top_pages(facts: DataFrame, pages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` pages by clicks per top-level category. Spark applies the limit per task before the shuffle."""
    per_page = facts.distinct().groupBy("content_sk").agg(clicks(), events())
    rank_window = Window.partitionBy("category_l1").orderBy(
        F.desc("clicks"), F.desc("events"), "content_sk"
    )
    return (
        per_page.join(deduplicate_by_surrogate_key(pages, CONTENT), "content_sk")
        .select(
            "category_l1",
            F.row_number().over(rank_window).alias("place"),
            "content_sk",
            "url",
            "clicks",
            "events",
        )
        .filter(F.col("place") <= top_n)
    )
