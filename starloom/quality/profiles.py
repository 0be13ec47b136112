"""Feed profiling: field statistics, schema drift, arrival lag and hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.numbers import to_double, to_long
from starloom.functions.times import micros_between, parse_event_time, utc_day
from starloom.operators.frequent import find_frequent_values
from starloom.schema import EVENT_DATE, FEED_FIELDS
from starloom.sources.documents import count_key_types
from starloom.sources.feed import is_successful_response

_FIELD_PARSERS = {
    "id": to_long,
    "amount": to_double,
    "sentiment": to_double,
    "issue_date": parse_event_time,
}
_KEY_FIELDS = ("user_guid", "ip", "url", "banner_id")


def profile_fields(records: DataFrame) -> DataFrame:
    """Return null, empty, distinct and unparseable value counts and the maximum length per ``batch_id`` and field."""
    field = F.col("field")
    value = F.col("value")
    row_count = F.col("count")
    value_counts = (
        records.unpivot("batch_id", list(FEED_FIELDS), "field", "value")
        .groupBy("batch_id", field, value)
        .count()
    )
    is_unparseable = F.coalesce(
        *(
            F.when(field == name, parse(value).isNull())
            for name, parse in _FIELD_PARSERS.items()
        )
    )
    return value_counts.groupBy("batch_id", "field").agg(
        F.sum(row_count).alias("records"),
        F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_values"),
        F.sum(F.when(value == "", row_count).otherwise(0)).alias("empty_values"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).cast("bigint").alias("max_length"),
        F.sum(F.when(value.isNotNull() & is_unparseable, row_count).otherwise(0)).alias(
            "unreadable_values"
        ),
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count records and responses per fetch date, JSON key and value type, and flag whether the key is declared."""
    key_type_counts = responses.filter(is_successful_response()).select(
        utc_day(F.col("fetched_at")).alias("fetch_date"),
        count_key_types(F.col("body")).alias("keys"),
    )
    return (
        key_type_counts.select("fetch_date", F.inline("keys"))
        .groupBy(
            "fetch_date",
            "field",
            "json_type",
            F.col("field").isin(*FEED_FIELDS).alias("declared"),
        )
        .agg(F.sum("records").alias("records"), F.count("*").alias("responses"))
    )


def measure_arrival_lag(records: DataFrame) -> DataFrame:
    """Return the record count, share of the batch, and mean and maximum arrival lag per ``batch_id`` and event date."""
    event_times = records.select(
        "batch_id",
        "fetched_at",
        parse_event_time(F.col("issue_date")).alias("happened"),
    )
    lag_micros = micros_between(F.col("happened"), F.col("fetched_at"))
    daily_stats = event_times.groupBy(
        "batch_id", utc_day(F.col("happened")).alias(EVENT_DATE)
    ).agg(
        F.count("*").alias("records"),
        (F.avg(lag_micros) / 1e6).alias("mean_lag_seconds"),
        (F.max(lag_micros) / 1e6).alias("max_lag_seconds"),
    )
    share = F.col("records") / F.sum("records").over(Window.partitionBy("batch_id"))
    return daily_stats.select(
        "batch_id",
        EVENT_DATE,
        "records",
        share.alias("share"),
        "mean_lag_seconds",
        "max_lag_seconds",
    )


def find_heavy_hitters(
    records: DataFrame, fields: Sequence[str] = _KEY_FIELDS, min_share: float = 0.004
) -> DataFrame:
    """Return non-null values that occur in roughly ``min_share`` of the records or more, with estimated row counts."""
    return find_frequent_values(records, fields, min_share).filter(F.isnotnull("value"))
