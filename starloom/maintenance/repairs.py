"""Repairs for issues that insert-only loads accumulate: duplicate, missing and colliding keys, and stale attributes.

Each function returns the repaired rows with audit columns describing the changes. Nothing is modified in place:
write the result to a new folder with ``write_table``, validate it, and then point readers at it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import utc_day
from starloom.operators.calendar import with_date_attributes, with_time_key
from starloom.operators.dimensions import extract_staged_members
from starloom.operators.joins import skew_aware_join
from starloom.operators.keys import normalize_key_parts, surrogate_key
from starloom.operators.picking import deduplicate_by_key
from starloom.schema import BANNER, Dimension


def find_duplicate_events(facts: DataFrame) -> DataFrame:
    """Return ``event_id, removed_rows``: each duplicated event id and its number of extra rows."""
    return (
        facts.groupBy("event_id")
        .agg((F.count("*") - 1).alias("removed_rows"))
        .filter("removed_rows > 0")
    )


def deduplicate_facts(facts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Keep the earliest row per event id. Only the few rows with ids from ``find_duplicate_events`` are ranked."""
    flagged = skew_aware_join(facts, duplicates, ["event_id"], "left")
    unique_facts, duplicate_facts = (
        flagged.filter(predicate("removed_rows")).drop("removed_rows")
        for predicate in (F.isnull, F.isnotnull)
    )
    return unique_facts.unionByName(
        deduplicate_by_key(duplicate_facts, ["event_id"], ["event_timestamp"])
    )


def deduplicate_members(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Keep the row that sorts first for each natural key, and add a ``removed_rows`` count."""
    return deduplicate_by_key(members, dimension.natural_key, others_as="removed_rows")


def extend_calendar(calendar: DataFrame, facts: DataFrame) -> DataFrame:
    """Extend the calendar to fully cover every month that has facts, so that monthly reports count all days."""
    months = (
        facts.select(F.trunc(utc_day(F.col("event_timestamp")), "month").alias("first"))
        .dropna()
        .distinct()
    )
    days = with_date_attributes(
        months.select(F.explode(F.sequence("first", F.last_day("first"))).alias("date"))
    )
    return calendar.unionByName(days.join(calendar, "time_sk", "left_anti"))


def fill_time_keys(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Backfill a missing ``time_sk`` on dated facts and flag them as ``backfilled``. Existing keys never change."""
    keyed_facts = with_time_key(facts.withColumnRenamed("time_sk", "stored"), calendar)
    backfill_columns = {
        "backfilled": F.isnull("stored") & F.isnotnull("time_sk"),
        "time_sk": F.coalesce("stored", "time_sk"),
    }
    return keyed_facts.withColumns(backfill_columns).drop("stored")


def banner_key_mapping(banners: DataFrame) -> DataFrame:
    """Return the ``old_banner_sk``, name, size and ``new_banner_sk`` of every banner.

    The new keys match those generated by subsequent loads with the ``delimited_keys`` option.
    """
    key_columns = (
        part.alias(name)
        for part, name in zip(
            normalize_key_parts(BANNER.natural_key), BANNER.natural_key
        )
    )
    distinct_banners = banners.select(
        F.col("banner_sk").alias("old_banner_sk"), *key_columns
    ).distinct()
    return distinct_banners.withColumn(
        "new_banner_sk", surrogate_key(BANNER.natural_key, delimited=True)
    )


def rekey_facts(facts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap each fact's ``banner_sk``, and add the mapping columns and a ``state``.

    Only ``moved`` facts get a new key. The rest had a null key (``no_banner``), a key that matches no banner
    (``orphan``) or a key shared by several banners (``ambiguous``), which cannot be resolved from the fact.
    """
    banner = F.struct(*BANNER.natural_key, "new_banner_sk")
    banners_by_old_key = mapping.groupBy("old_banner_sk").agg(
        F.count("*").alias("holders"), F.min(banner).alias("banner")
    )
    joined = skew_aware_join(
        facts.withColumnRenamed("banner_sk", "old_banner_sk"),
        banners_by_old_key,
        ["old_banner_sk"],
        "left",
    )
    state = (
        F.when(F.isnull("old_banner_sk"), "no_banner")
        .when(F.isnull("holders"), "orphan")
        .when(F.col("holders") > 1, "ambiguous")
        .otherwise("moved")
    )
    classified = joined.withColumns(
        {"state": state, "banner": F.when(F.col("holders") == 1, F.col("banner"))}
    )
    rekeyed = classified.withColumn("banner_sk", F.col("banner.new_banner_sk"))
    return rekeyed.select(*facts.columns, "old_banner_sk", "state", "banner.*")


def upsert_members(
    staged: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Upsert one row per staged member into the dimension, using the attributes from its highest event id.

    Existing members keep their surrogate keys. ``action`` is ``inserted``, ``updated`` or ``unchanged``.
    """
    (natural_key,), sk_column = dimension.natural_key, dimension.surrogate_key
    attributes = F.struct(*dimension.attributes)
    # Bitwise NOT reverses the sort order of ids and, unlike negation, cannot overflow.
    staged_members = extract_staged_members(staged, dimension, ["id"]).withColumn(
        "id", F.bitwise_not("id")
    )
    latest = deduplicate_by_key(staged_members, [natural_key], ["id"])
    staged_keys = staged_members.select(natural_key).distinct()
    existing = (
        skew_aware_join(members, staged_keys, [natural_key], "left_semi")
        .groupBy(natural_key)
        .agg(
            F.min(sk_column).alias(sk_column),
            F.when(F.count("*") == 1, F.min(attributes)).alias("only_row"),
        )
    )
    action = (
        F.when(F.isnull(sk_column), "inserted")
        .when(F.col("only_row") == attributes, "unchanged")
        .otherwise("updated")
    )
    merged = latest.join(existing, natural_key, "left").select(
        F.coalesce(sk_column, surrogate_key([natural_key])).alias(sk_column),
        *dimension.member_columns,
        action.alias("action"),
    )
    unmatched = skew_aware_join(members, staged_keys, [natural_key], "left_anti")
    return merged.unionByName(unmatched.withColumn("action", F.lit("unchanged")))
