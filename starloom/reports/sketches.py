"""Approximate distinct counts and quantiles from bounded-size sketches, where exact results would need every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import finite_or_null
from starloom.functions.times import utc_day
from starloom.schema import EVENT_DATE

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def build_daily_audience_sketches(facts: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of users, as ``audience``, per banner and ``event_date``.

    Sketches from later loads can be appended to the same table, since merging them does not double-count users.
    """
    valid_events = facts.dropna(subset=["banner_sk", "user_sk", "event_timestamp"])
    grouped = valid_events.groupBy(
        "banner_sk", utc_day(F.col("event_timestamp")).alias(EVENT_DATE)
    )
    return grouped.agg(F.hll_sketch_agg("user_sk", _REGISTER_BITS).alias("audience"))


def reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per banner for each day, each month and ``all`` time by merging daily sketches."""
    day = F.col(EVENT_DATE).cast("string")
    periods = daily_sketches.withColumn(
        "period", F.explode(F.array(day, F.substring_index(day, "-", 2), F.lit("all")))
    )
    return periods.groupBy("banner_sk", "period").agg(
        F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("reach")
    )


def estimate_measure_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of finite dwell times and scroll distances per banner."""
    measurements = facts.filter(
        F.col("unit_name").isin("seconds", "pixels")
        & finite_or_null(F.col("unit_value")).isNotNull()
    )
    estimates = F.percentile_approx(
        "unit_value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    grouped = measurements.distinct().groupBy("banner_sk", "unit_name")
    return grouped.agg(
        F.count("*").alias("measures"),
        *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )
