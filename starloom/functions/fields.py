"""Column expressions for parsing the feed's compound fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a banner size such as 300x600, allowing any Unicode digits.
_SIZE_PATTERN = r"(?<!\p{Nd})\p{Nd}++x\p{Nd}++"


def unit_name(event: Column) -> Column:
    """Return the unit of measure for an event's amount. Event names must match exactly."""
    return (
        F.when(event == "dwell", "seconds")
        .when(event == "scroll", "pixels")
        .otherwise("count")
    )


def banner_size(banner_id: Column) -> Column:
    """Extract the first size found in a banner id, or null if there is none."""
    return F.regexp_substr(banner_id, F.lit(_SIZE_PATTERN))


def banner_name(banner_id: Column) -> Column:
    """Strip one ``_WIDTHxHEIGHT`` suffix from a banner id. Only a trailing newline may follow the suffix."""
    return F.regexp_replace(banner_id, rf"_{_SIZE_PATTERN}(?=\n?\z)", "")


def category_path(category: Column) -> Column:
    """Split a path such as ``/Money/Guides/`` into levels, keeping empty inner levels."""
    return F.split(F.btrim(category, F.lit("/")), "/")


def entity_names(entities: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, lowercase names."""
    items = F.split(F.trim(F.lower(entities)), " *, *")
    return F.array_distinct(F.array_remove(items, ""))
