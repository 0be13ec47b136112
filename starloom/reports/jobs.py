"""Job entry points that build reports from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from starloom.reports import audience, engagement, journeys, sketches
from starloom.schema import DIM_BANNER, DIM_CONTENT, DIM_LOCATION, DIM_TIME, FACTS
from starloom.sources.tables import read_table
from starloom.storage import Scratch


def banner_daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Report impressions, clicks, reach, dwell time and scroll distance per banner and day."""
    return engagement.aggregate_daily_banner_metrics(
        read_table(spark, folder, FACTS), read_table(spark, folder, DIM_BANNER)
    )


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Report activity at every level of the category tree, with subtotals and a grand total."""
    return engagement.rollup_categories(
        read_table(spark, folder, FACTS), read_table(spark, folder, DIM_CONTENT)
    )


def geo_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Report audience size and click rate per country and city."""
    return engagement.aggregate_by_location(
        read_table(spark, folder, FACTS), read_table(spark, folder, DIM_LOCATION)
    )


def calendar_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekday and weekend engagement by month."""
    return engagement.aggregate_by_weekday(
        read_table(spark, folder, FACTS), read_table(spark, folder, DIM_TIME)
    )


def sentiment_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Report banner performance by page sentiment within each top-level category."""
    return engagement.aggregate_by_sentiment(
        read_table(spark, folder, FACTS), read_table(spark, folder, DIM_CONTENT)
    )


def entity_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Report pages, audience size and clicks for every entity mentioned on a page."""
    return engagement.entities(
        read_table(spark, folder, FACTS), read_table(spark, folder, DIM_CONTENT)
    )


def element_click_share(spark: SparkSession, folder: str) -> DataFrame:
    """Report each element's share of its banner's clicks."""
    return engagement.compute_element_click_shares(read_table(spark, folder, FACTS))


def top_pages_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """List the top ten pages by clicks in each top-level category."""
    return engagement.get_top_pages(
        read_table(spark, folder, FACTS), read_table(spark, folder, DIM_CONTENT)
    )


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's events and report metrics per session."""
    return journeys.sessions(read_table(spark, folder, FACTS))


def banner_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count users per banner at each funnel stage: impression, engagement, then click."""
    return journeys.compute_funnel(read_table(spark, folder, FACTS))


def click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each click to the user's latest impression of that banner in the preceding 30 minutes."""
    return journeys.attribute_clicks(read_table(spark, folder, FACTS))


def click_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag IP addresses with click bursts as likely invalid traffic."""
    return journeys.detect_click_bursts(
        read_table(spark, folder, FACTS), read_table(spark, folder, DIM_LOCATION)
    )


def rank_pages_by_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Rank pages by PageRank over the page transition graph."""
    return journeys.compute_page_centrality(read_table(spark, folder, FACTS))


def banner_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Report each banner's impression frequency distribution and how many users clicked at each frequency."""
    return audience.compute_frequency_distribution(read_table(spark, folder, FACTS))


def banner_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users shared by each pair of banners, across all banner sizes."""
    return audience.overlaps(
        read_table(spark, folder, FACTS), read_table(spark, folder, DIM_BANNER)
    )


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report the share of each weekly user cohort that returns in later weeks."""
    return audience.retention(read_table(spark, folder, FACTS))


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, daily, 7-day and 28-day active users for every day."""
    return audience.active_users(read_table(spark, folder, FACTS))


def link_users_by_address(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users linked by shared IP addresses, such as the devices of one household."""
    return audience.cluster_users_by_address(read_table(spark, folder, FACTS))


def approx_banner_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily audience sketches per banner and use them to estimate daily, monthly and all-time reach."""
    daily_sketches = Scratch(spark, "audiences").save(
        sketches.build_daily_audience_sketches(read_table(spark, folder, FACTS))
    )
    return sketches.reach(daily_sketches.rows)


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of dwell time and scroll distance per banner."""
    return sketches.estimate_measure_quantiles(read_table(spark, folder, FACTS))
