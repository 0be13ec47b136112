"""Clean feed records into staging rows in a single projection, with no shuffle or Python UDFs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.fields import banner_name, banner_size, category_path, unit_name
from starloom.functions.numbers import to_double, to_long
from starloom.functions.places import (
    CITY_ALIASES,
    COUNTRY_ALIASES,
    standard_city,
    standard_country,
)
from starloom.schema import CATEGORY_LEVELS, FEED_RECORD_SCHEMA, STAGING


def conform_to_schema(
    df: DataFrame, schema: StructType, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Select the ``passthrough`` columns, then those in ``schema``. Missing columns are null; extras are dropped."""
    return df.to(
        StructType([*(df.schema[name] for name in passthrough), *schema]).toNullable()
    )


def with_units(records: DataFrame) -> DataFrame:
    """Derive ``unit_name`` and ``unit_value`` from ``event`` and ``amount``."""
    return records.withColumns(
        {
            "unit_name": unit_name(F.col("event")),
            "unit_value": to_double(F.col("amount")),
        }
    )


def with_banner_parts(records: DataFrame) -> DataFrame:
    """Parse ``banner_name`` and ``banner_size`` from ``banner_id``."""
    banner_id = F.col("banner_id")
    return records.withColumns(
        {"banner_name": banner_name(banner_id), "banner_size": banner_size(banner_id)}
    )


def with_category_levels(records: DataFrame) -> DataFrame:
    """Add the first three levels of ``category``; missing levels are null."""
    path = category_path(F.col("category"))
    return records.withColumns(
        {name: F.get(path, depth) for depth, name in enumerate(CATEGORY_LEVELS)}
    )


def with_numbers(records: DataFrame) -> DataFrame:
    """Cast ``id`` and ``sentiment`` from strings to numeric types."""
    return records.withColumns(
        {"id": to_long(F.col("id")), "sentiment": to_double(F.col("sentiment"))}
    )


def with_standard_places(
    records: DataFrame,
    countries: Mapping[str, str] = COUNTRY_ALIASES,
    cities: Mapping[str, str] = CITY_ALIASES,
) -> DataFrame:
    """Standardize the spelling of ``country`` and ``city``."""
    return records.withColumns(
        {
            "country": standard_country(F.col("country"), countries),
            "city": standard_city(F.col("city"), cities),
        }
    )


def clean_events(
    records: DataFrame,
    passthrough: Sequence[str] = (),
    *,
    countries: Mapping[str, str] = COUNTRY_ALIASES,
    cities: Mapping[str, str] = CITY_ALIASES,
) -> DataFrame:
    """Return the ``passthrough`` columns, then the staging columns. No rows are added or dropped, even if invalid."""
    return (
        conform_to_schema(records, FEED_RECORD_SCHEMA, passthrough)
        .transform(with_numbers)
        .transform(with_standard_places, countries, cities)
        .transform(with_banner_parts)
        .transform(with_units)
        .transform(with_category_levels)
        .select(*passthrough, *STAGING.columns)
    )
