"""Aggregate measures over fact rows, shared by the reports. Event and unit names must match exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.numbers import finite_or_null

# Non-click events that indicate interest in a banner.
ENGAGEMENT_EVENTS = ("hover", "scroll", "dwell")


def is_event(*names: str) -> Column:
    return F.col("event_name").isin(*names)


def events() -> Column:
    return F.count("*").alias("events")


def impressions() -> Column:
    return F.count_if(is_event("impression")).alias("impressions")


def clicks() -> Column:
    return F.count_if(is_event("click")).alias("clicks")


def users() -> Column:
    return F.count_distinct("user_sk").alias("users")


def click_rate() -> Column:
    """Return the click-through rate (clicks per impression), or null if there are no impressions."""
    return F.try_divide(clicks(), impressions()).alias("click_rate")


def value_in_unit(unit: str) -> Column:
    """Return a fact's value if it is measured in ``unit``, otherwise null."""
    return F.when(F.col("unit_name") == unit, F.col("unit_value"))


def sum_finite(value: Column) -> Column:
    """Sum the finite values, returning 0 if there are none."""
    return F.coalesce(F.sum(finite_or_null(value)), F.lit(0.0))


def dwell_seconds() -> Column:
    return sum_finite(value_in_unit("seconds")).alias("dwell_seconds")


def sum_counts(*names: str) -> list[Column]:
    """Roll up count columns from a finer grain, keeping their names and defaulting to 0."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]
