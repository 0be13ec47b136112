"""The calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import date_key, utc_day
from starloom.operators.cleaning import conform_to_schema
from starloom.operators.sizing import broadcast_if_tiny
from starloom.schema import DIM_TIME

CALENDAR_START_DATE = date(2020, 1, 1)
CALENDAR_END_DATE = date(2030, 12, 31)
_SUNDAY, _SATURDAY = 1, 7


def date_spine(
    spark: SparkSession,
    start: date = CALENDAR_START_DATE,
    end: date = CALENDAR_END_DATE,
) -> DataFrame:
    """Generate one ``date`` row per day from ``start`` to ``end``, inclusive."""
    offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    )


def with_date_attributes(dates: DataFrame) -> DataFrame:
    """Derive the ``dim_time`` columns for each ``date``."""
    date_col = F.col("date")
    attributes = {
        "time_sk": date_key(date_col),
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "month_name": F.date_format(date_col, "MMMM"),
        "day": F.dayofmonth(date_col),
        "day_of_week": F.dayofweek(date_col),
        "day_name": F.date_format(date_col, "EEEE"),
        "is_weekend": F.dayofweek(date_col).isin(_SUNDAY, _SATURDAY),
    }
    return conform_to_schema(dates.withColumns(attributes), DIM_TIME.schema)


def build_calendar(
    spark: SparkSession,
    start: date = CALENDAR_START_DATE,
    end: date = CALENDAR_END_DATE,
) -> DataFrame:
    return with_date_attributes(date_spine(spark, start, end))


def with_time_key(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the ``time_sk`` for ``event_timestamp``, or null if its date is not in the calendar."""
    date_lookup = broadcast_if_tiny(
        calendar.select(F.col("time_sk").alias("_day"), "time_sk")
    )
    keyed_events = events.withColumn(
        "_day", date_key(utc_day(F.col("event_timestamp")))
    )
    return keyed_events.join(date_lookup, "_day", "left").drop("_day")
