"""Normalization of country and city names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import strip, title_case

# Canonical country names, keyed by lowercase alias.
COUNTRY_ALIASES = {
    "usa": "United States",
    "u.s.a.": "United States",
    "united states of america": "United States",
    "uk": "United Kingdom",
    "great britain": "United Kingdom",
    "england": "United Kingdom",
    "türkiye": "Turkey",
    "deutschland": "Germany",
    "españa": "Spain",
    "brasil": "Brazil",
    "the netherlands": "Netherlands",
    "south korea": "South Korea",
    "new zealand": "New Zealand",
}

# Canonical city names, keyed by lowercase alias with spaces removed.
CITY_ALIASES = {
    "newyork": "New York",
    "nyc": "New York",
    "stpetersburg": "Saint Petersburg",
    "frankfurtammain": "Frankfurt",
    "sf": "San Francisco",
    "sanfran": "San Francisco",
    "la": "Los Angeles",
    "losangeles": "Los Angeles",
    "saopaulo": "São Paulo",
}


def _lookup_alias(key: Column, aliases: Mapping[str, str]) -> Column:
    lookup = F.create_map(*(F.lit(text) for pair in aliases.items() for text in pair))
    return F.try_element_at(lookup.cast("map<string,string>"), strip(key))


def standard_country(
    country: Column, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> Column:
    """Look up the canonical country name, ignoring case and surrounding whitespace. Title-case unmatched values."""
    return F.coalesce(_lookup_alias(F.lower(country), aliases), title_case(country))


def standard_city(city: Column, aliases: Mapping[str, str] = CITY_ALIASES) -> Column:
    """Look up the canonical city name, ignoring case and all spaces. Title-case unmatched values."""
    return F.coalesce(
        _lookup_alias(F.replace(F.lower(city), F.lit(" ")), aliases), title_case(city)
    )
