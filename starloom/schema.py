"""Table definitions for the banner-event star schema, and staging-to-dimension column mappings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "binary": BinaryType(),
    "array<bigint>": ArrayType(LongType()),
}

# The partition column of every date-partitioned table.
EVENT_DATE = "event_date"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, description, schema and storage layout.

    ``partition`` is the partition column, derived at write time. A table with ``clustering`` is
    partitioned by UTC event date and sorted by the clustering columns within each partition.
    """

    name: str
    description: str
    fields: tuple[StructField, ...]
    partition: StructField | None = None
    clustering: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.fields if not column.nullable]


@dataclass(frozen=True, eq=False)
class Dimension:
    """An insert-only dimension whose first column is a surrogate key hashed from its natural key.

    A staged row identifies a member only if the first ``natural_key`` column is not null. In the other key
    columns, null matches the empty string. ``staged_as`` maps columns to their staging names where they differ.
    """

    table: Table
    natural_key: tuple[str, ...]
    staged_as: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def surrogate_key(self) -> str:
        return self.table.columns[0]

    @property
    def member_columns(self) -> list[str]:
        return self.table.columns[1:]

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.member_columns if name not in self.natural_key]

    @property
    def staged_key(self) -> list[str]:
        return [self.staged_name(name) for name in self.natural_key]

    def staged_name(self, column: str) -> str:
        return self.staged_as.get(column, column)


def _column(name: str, type_name: str, comment: str) -> StructField:
    return StructField(name, _TYPES[type_name], True, {"comment": comment})


def _key_column(name: str, comment: str) -> StructField:
    return StructField(name, LongType(), False, {"comment": comment})


# The fields of a feed record. All are read as strings and cast during cleaning.
FEED_FIELDS = (
    "id",
    "url",
    "element_id",
    "event",
    "amount",
    "sentiment",
    "user_guid",
    "entities",
    "ip",
    "country",
    "city",
    "issue_date",
    "banner_id",
    "category",
)
FEED_RECORD_SCHEMA = StructType(
    [StructField(name, StringType()) for name in FEED_FIELDS]
)

_EVENT_DATE_COLUMN = _column(
    EVENT_DATE, "date", "UTC day of the event; null if it is undated."
)
_FETCHED_AT_COLUMN = _column("fetched_at", "timestamp", "When the feed was asked.")
_URL_COLUMN = _column(
    "url", "string", "Page that showed the banner, exactly as reported."
)
_ELEMENT_COLUMN = _column(
    "element_id",
    "string",
    "Part of the banner that was touched; null for the whole banner.",
)
_SENTIMENT_COLUMN = _column(
    "sentiment", "double", "Tone of the page, normally from -1 to 1."
)
_ENTITIES_COLUMN = _column(
    "entities", "string", "Names found on the page, joined by commas."
)
_LOCATION_COLUMNS = (
    _column("country", "string", "Country of the address, in its standard spelling."),
    _column("city", "string", "City of the address, in its standard spelling."),
)
_BANNER_COLUMNS = (
    _column("banner_name", "string", "Banner id without its trailing size."),
    _column("banner_size", "string", "First WIDTHxHEIGHT in the banner id, if any."),
)
_MEASURE_COLUMNS = (
    _column("unit_name", "string", "What unit_value counts: seconds, pixels or count."),
    _column("unit_value", "double", "Amount reported with the event."),
)
_CATEGORY_COLUMNS = (
    _column("category_l1", "string", "Top level of the page's category path."),
    _column("category_l2", "string", "Middle level of the page's category path."),
    _column("category_l3", "string", "Lowest kept level of the page's category path."),
)
CATEGORY_LEVELS = [column.name for column in _CATEGORY_COLUMNS]

RAW_EVENTS = Table(
    "raw_events",
    "Feed records as delivered, labelled with their batch.",
    (
        _key_column("batch_id", "Delivery number; batches load in ascending order."),
        _FETCHED_AT_COLUMN,
        *FEED_RECORD_SCHEMA.fields,
    ),
)

FEED_RESPONSES = Table(
    "feed_responses",
    "What the feed answered to each request.",
    (
        _key_column("response_id", "Number of the request."),
        _FETCHED_AT_COLUMN,
        _column("http_status", "int", "Status of the answer; null if none came."),
        _column("body", "string", "Text of the answer."),
    ),
)

STAGING = Table(
    "staging_raw_events",
    "The latest non-empty batch, cleaned. Every load replaces it.",
    (
        _column(
            "id", "bigint", "Event number given by the source; null if unreadable."
        ),
        _URL_COLUMN,
        _ELEMENT_COLUMN,
        _column("event", "string", "Kind of interaction, such as impression or click."),
        _SENTIMENT_COLUMN,
        _column("user_guid", "string", "Identifier that the source gives the user."),
        _ENTITIES_COLUMN,
        _column("ip", "string", "Network address the event came from."),
        *_LOCATION_COLUMNS,
        _column("issue_date", "string", "Event time as text, not yet checked."),
        *_BANNER_COLUMNS,
        *_MEASURE_COLUMNS,
        *_CATEGORY_COLUMNS,
    ),
    partition=_column(
        "delivery",
        "string",
        "Always 'latest': the one partition, which a load swaps as a whole.",
    ),
)

DIM_USER = Table(
    "dim_user",
    "Every user seen so far.",
    (
        _key_column("user_sk", "Hash of user_id."),
        _column("user_id", "string", "Identifier that the source gives the user."),
    ),
)

DIM_LOCATION = Table(
    "dim_location",
    "Every network address seen so far, with the places it first came with.",
    (
        _key_column("location_sk", "Hash of ip_address."),
        _column("ip_address", "string", "IPv4 or IPv6 address, exactly as reported."),
        *_LOCATION_COLUMNS,
    ),
)

DIM_BANNER = Table(
    "dim_banner",
    "Every pair of banner name and size seen so far.",
    (
        _key_column("banner_sk", "Hash of banner_name and banner_size."),
        *_BANNER_COLUMNS,
    ),
)

DIM_CONTENT = Table(
    "dim_content",
    "Every page seen so far, with the attributes it first came with.",
    (
        _key_column("content_sk", "Hash of url."),
        _URL_COLUMN,
        _SENTIMENT_COLUMN,
        _ENTITIES_COLUMN,
        *_CATEGORY_COLUMNS,
    ),
)

DIM_TIME = Table(
    "dim_time",
    "The calendar, one row per day.",
    (
        _key_column("time_sk", "The day as the number YYYYMMDD."),
        _column("date", "date", "The day."),
        _column("year", "bigint", "Calendar year."),
        _column("quarter", "bigint", "Quarter, 1 to 4."),
        _column("month", "bigint", "Month, 1 to 12."),
        _column("month_name", "string", "Month in English."),
        _column("day", "bigint", "Day within the month."),
        _column("day_of_week", "bigint", "Weekday, from Sunday as 1 to Saturday as 7."),
        _column("day_name", "string", "Weekday in English."),
        _column("is_weekend", "boolean", "True on Saturday and Sunday."),
    ),
)

FACTS = Table(
    "fact_events",
    "Loaded interactions with banners, stored by UTC event day.",
    (
        _key_column("event_id", "Event number given by the source."),
        _column(
            "event_timestamp",
            "timestamp",
            "When the event happened; null if the feed did not say.",
        ),
        _column("time_sk", "bigint", "Row of dim_time; null outside the calendar."),
        _column("user_sk", "bigint", "Row of dim_user."),
        _column("content_sk", "bigint", "Row of dim_content."),
        _column("banner_sk", "bigint", "Row of dim_banner."),
        _column("location_sk", "bigint", "Row of dim_location."),
        _column(
            "event_name", "string", "Kind of interaction, such as impression or click."
        ),
        _ELEMENT_COLUMN,
        *_MEASURE_COLUMNS,
    ),
    partition=_EVENT_DATE_COLUMN,
    clustering=("user_sk", "content_sk", "banner_sk"),
)

QUARANTINE = Table(
    "quarantined_events",
    "Staged rows that could not become facts.",
    (*STAGING.fields, _column("verdict", "string", "Why the row was set aside.")),
)

EXPIRED_EVENTS = Table(
    "expired_events",
    "Events whose facts were removed for their age. Loads count them as stored.",
    (_key_column("event_id", "Event number given by the source."),),
)

FAILED_RUNS = Table(
    "failed_runs",
    "Every answer of the feed that could not be loaded, as it came.",
    (
        *FEED_RESPONSES.fields[:-1],
        _column("body", "binary", "Bytes of the answer."),
        _column(
            "status",
            "string",
            "How the run ended: fetch_error, bad_payload or transform_error.",
        ),
        _column("stage", "string", "What the run was doing when it failed."),
        _column(
            "cause",
            "string",
            "Kind of failure, such as timeout, unknown_host or invalid_json.",
        ),
        _column("error", "string", "What went wrong, in words."),
        _column(
            "bad_value",
            "string",
            "The first malformed time of an event, if that was the cause.",
        ),
        _column(
            "event_ids",
            "array<bigint>",
            "The distinct ids in a batch that was refused.",
        ),
    ),
)

DAILY_SUMMARY = Table(
    "daily_summary",
    "Distinct facts per UTC event day, event name and unit.",
    (
        _EVENT_DATE_COLUMN,
        _column(
            "event_name", "string", "Kind of interaction, such as impression or click."
        ),
        _column("unit_name", "string", "What total_value counts."),
        _column("events", "bigint", "Number of distinct facts."),
        _column("users", "bigint", "Number of distinct users."),
        _column("total_value", "double", "Sum of the finite amounts."),
    ),
    partition=_EVENT_DATE_COLUMN,
    clustering=("event_name", "unit_name"),
)

USER = Dimension(DIM_USER, ("user_id",), {"user_id": "user_guid"})
LOCATION = Dimension(DIM_LOCATION, ("ip_address",), {"ip_address": "ip"})
BANNER = Dimension(DIM_BANNER, ("banner_name", "banner_size"))
CONTENT = Dimension(DIM_CONTENT, ("url",))

# Dimensions loaded from staging, in write order.
DIMENSIONS = (USER, LOCATION, BANNER, CONTENT)
LOADED_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACTS)
STAR_SCHEMA = (STAGING, DIM_TIME, *LOADED_TABLES)
