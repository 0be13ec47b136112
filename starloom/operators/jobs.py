"""Jobs that each apply one cleaning or lookup rule to a folder of tables and show its input next to its output.

These jobs are read-only. Use them to preview a rule's effect on incoming data before loading it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import date_key, parse_event_time, utc_day
from starloom.operators import cleaning
from starloom.operators.calendar import with_time_key
from starloom.operators.dimensions import extract_staged_members, with_dimension_key
from starloom.operators.facts import exclude_loaded
from starloom.operators.joins import anti_join_existing
from starloom.operators.keys import surrogate_key, with_surrogate_keys
from starloom.schema import (
    BANNER,
    CATEGORY_LEVELS,
    CONTENT,
    DIM_TIME,
    FACTS,
    LOCATION,
    RAW_EVENTS,
    STAGING,
    USER,
)
from starloom.sources.tables import read_table


def _read_with_raw_columns(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    return read_table(spark, folder, RAW_EVENTS).withColumns(
        {f"raw_{name}": F.col(name) for name in columns}
    )


def _with_event_time(df: DataFrame) -> DataFrame:
    parsed = df.withColumn("event_timestamp", parse_event_time(F.col("issue_date")))
    return parsed.withColumn("date_key", date_key(utc_day(F.col("event_timestamp"))))


def preprocess_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw records and convert them to the staging schema."""
    return cleaning.clean_events(read_table(spark, folder, RAW_EVENTS))


def derive_units(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a unit of measure and a numeric value for each raw record."""
    records = cleaning.with_units(read_table(spark, folder, RAW_EVENTS))
    return records.select("id", "event", "amount", "unit_name", "unit_value")


def split_banner_id(spark: SparkSession, folder: str) -> DataFrame:
    """Split each banner id into a name and a size."""
    records = cleaning.with_banner_parts(read_table(spark, folder, RAW_EVENTS))
    return records.select("id", "banner_id", "banner_name", "banner_size")


def split_category_path(spark: SparkSession, folder: str) -> DataFrame:
    """Split each category path into three levels."""
    records = cleaning.with_category_levels(read_table(spark, folder, RAW_EVENTS))
    return records.select("id", "category", *CATEGORY_LEVELS)


def standardize_country(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the spelling of country names."""
    records = cleaning.with_standard_places(
        _read_with_raw_columns(spark, folder, "country")
    )
    return records.select("id", "raw_country", "country")


def standardize_city(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the spelling of city names."""
    records = cleaning.with_standard_places(
        _read_with_raw_columns(spark, folder, "city")
    )
    return records.select("id", "raw_city", "city")


def coerce_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse ids, sentiments and amounts as numbers. Invalid values become null."""
    records = cleaning.with_units(
        cleaning.with_numbers(
            _read_with_raw_columns(spark, folder, "id", "sentiment", "amount")
        )
    )
    return records.select(
        "raw_id", "raw_sentiment", "raw_amount", "id", "sentiment", "unit_value"
    )


def parse_event_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw event time, classify it as valid, missing or malformed, and look up its time dimension key."""
    parsed = _with_event_time(read_table(spark, folder, RAW_EVENTS))
    state = (
        F.when(F.isnull("issue_date"), "missing")
        .when(F.isnull("event_timestamp"), "malformed")
        .otherwise("valid")
    )
    return with_time_key(parsed, read_table(spark, folder, DIM_TIME)).select(
        "id",
        "issue_date",
        state.alias("state"),
        "event_timestamp",
        "date_key",
        "time_sk",
    )


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign surrogate keys to staged events by hashing their natural keys, without a dimension lookup."""
    events = with_surrogate_keys(read_table(spark, folder, STAGING))
    return events.select("id", "user_sk", "content_sk", "location_sk", "banner_sk")


def assign_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return both the concatenated and the unambiguous, delimited banner key for each staged event."""
    return read_table(spark, folder, STAGING).select(
        "id",
        *BANNER.natural_key,
        surrogate_key(BANNER.natural_key).alias("banner_sk"),
        surrogate_key(BANNER.natural_key, delimited=True).alias("delimited_banner_sk"),
    )


def filter_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged events that have an IP address, with their location attributes."""
    return extract_staged_members(read_table(spark, folder, STAGING), LOCATION, ["id"])


def distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct combinations of staged pages and their attributes."""
    return extract_staged_members(
        read_table(spark, folder, STAGING), CONTENT
    ).distinct()


def merge_insert_only(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged pages that an insert-only merge would add to the content dimension."""
    return anti_join_existing(
        distinct_members(spark, folder),
        read_table(spark, folder, CONTENT.table),
        CONTENT.natural_key,
    )


def exclude_loaded_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged rows with a non-null id that is not yet in the fact table."""
    return exclude_loaded(
        read_table(spark, folder, STAGING), read_table(spark, folder, FACTS)
    )


def lookup_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the user, location and content dimension keys for each staged event."""
    events = staged = read_table(spark, folder, STAGING)
    for dimension in (USER, LOCATION, CONTENT):
        events = with_dimension_key(
            events, read_table(spark, folder, dimension.table), dimension, like=staged
        )
    return events.select(
        "id", "user_guid", "user_sk", "ip", "location_sk", "url", "content_sk"
    )


def lookup_banner_key(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the banner dimension key for each staged event. A null size matches an empty string."""
    events = with_dimension_key(
        read_table(spark, folder, STAGING),
        read_table(spark, folder, BANNER.table),
        BANNER,
    )
    return events.select("id", *BANNER.natural_key, "banner_sk")


def lookup_time_key(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the time dimension key for each staged event. Dates outside the calendar get a null key."""
    parsed = _with_event_time(read_table(spark, folder, STAGING))
    return with_time_key(parsed, read_table(spark, folder, DIM_TIME)).select(
        "id", "issue_date", "date_key", "time_sk"
    )
