"""Audits for unenforced key constraints and for inconsistencies caused by insert-only loads."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import fold
from starloom.functions.times import utc_day
from starloom.operators.dimensions import extract_staged_members
from starloom.operators.joins import skew_aware_join
from starloom.operators.keys import normalize_key_parts
from starloom.schema import FACTS, LOCATION, Dimension


def check_foreign_keys(
    facts: DataFrame, dimensions_by_key: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null, resolved and orphan rows, and unused keys, for each foreign key and the dimension it references.

    Facts and dimensions are unioned and aggregated rather than joined. This scans the facts once for
    all keys and is unaffected by key skew or duplicate dimension rows.
    """
    spark = facts.sparkSession
    fact_keys = facts.unpivot(
        [], list(dimensions_by_key), "foreign_key", "key"
    ).withColumn("fact_rows", F.lit(1))
    dim_keys = (
        table.select(
            F.lit(name).alias("foreign_key"),
            F.col(name).alias("key"),
            F.lit(True).alias("held"),
        )
        for name, table in dimensions_by_key.items()
    )
    key_names = spark.range(1).select(
        F.explode(F.lit(list(dimensions_by_key))).alias("foreign_key")
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [fact_keys, *dim_keys, key_names],
    )
    key_stats = combined.groupBy("foreign_key", "key").agg(
        F.count("fact_rows").alias("rows"), (F.count("held") > 0).alias("held")
    )
    row_count = F.col("rows")
    is_null = F.isnull("key")
    is_resolved = ~is_null & F.col("held")
    is_orphan = ~is_null & ~F.col("held")
    return key_stats.groupBy("foreign_key").agg(
        F.sum(F.when(is_null, row_count).otherwise(0)).alias("null_rows"),
        F.sum(F.when(is_resolved, row_count).otherwise(0)).alias("resolved_rows"),
        F.sum(F.when(is_orphan, row_count).otherwise(0)).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        F.count_if(is_resolved & (row_count == 0)).alias("unused_keys"),
    )


def find_duplicate_surrogate_keys(
    members: DataFrame, facts: DataFrame, dimension: Dimension
) -> DataFrame:
    """Find duplicate surrogate keys in a dimension, and count the facts that would fan out in a join.

    ``problem`` is ``collision`` if different natural keys share the key, or ``conflict`` if one member has several rows.
    """
    key = dimension.surrogate_key
    duplicate_keys = (
        members.groupBy(key)
        .agg(
            F.count("*").alias("dimension_rows"),
            F.count_distinct(*normalize_key_parts(dimension.natural_key)).alias(
                "natural_keys"
            ),
        )
        .filter(F.col("dimension_rows") > 1)
    )
    affected_facts = skew_aware_join(facts, duplicate_keys, [key], "left_semi").groupBy(
        key
    )
    fact_counts = affected_facts.agg(
        F.count("*").alias("fact_rows"), F.count_distinct("event_id").alias("events")
    )
    return duplicate_keys.join(fact_counts, key, "left").select(
        F.lit(dimension.name).alias("dimension"),
        F.col(key).alias("surrogate_key"),
        F.when(F.col("natural_keys") > 1, "collision")
        .otherwise("conflict")
        .alias("problem"),
        "dimension_rows",
        "natural_keys",
        *(
            F.coalesce(column, F.lit(0)).alias(column)
            for column in ("fact_rows", "events")
        ),
    )


def find_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Find duplicate event ids, with the number of distinct versions and their timestamp range.

    Duplicates are detected by id first, so full rows are compared only for those events.
    """
    duplicate_ids = facts.groupBy("event_id").count().filter(F.col("count") > 1)
    versions = (
        skew_aware_join(facts, duplicate_ids, ["event_id"], "left_semi")
        .groupBy(*FACTS.columns)
        .count()
    )
    daily_stats = versions.groupBy(
        "event_id", utc_day(F.col("event_timestamp")).alias("day")
    ).agg(
        F.sum("count").alias("stored_rows"),
        F.count("*").alias("versions"),
        F.min("event_timestamp").alias("first_timestamp"),
        F.max("event_timestamp").alias("last_timestamp"),
    )
    return daily_stats.groupBy("event_id").agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.sum("versions").alias("versions"),
        F.count("day").alias("event_days"),
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
    )


def detect_attribute_drift(
    staged: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Count staged values that match no stored row, per existing member and attribute. A load would ignore them."""
    (key,) = dimension.natural_key
    incoming = extract_staged_members(staged, dimension)
    existing = skew_aware_join(
        members, incoming.select(key).distinct(), [key], "left_semi"
    ).select(*incoming.columns)
    variants = (
        incoming.withColumn("stored", F.lit(False))
        .unionByName(existing.withColumn("stored", F.lit(True)))
        .groupBy(*incoming.columns)
        .agg(
            F.count_if(~F.col("stored")).alias("rows"),
            F.bool_or("stored").alias("stored"),
        )
    )
    stringified = variants.withColumns(
        {name: F.col(name).cast("string") for name in dimension.attributes}
    )
    value_counts = (
        stringified.unpivot(
            [key, "rows", "stored"], dimension.attributes, "attribute", "value"
        )
        .groupBy(key, "attribute", "value")
        .agg(F.sum("rows").alias("rows"), F.bool_or("stored").alias("stored"))
    )
    member_cols = F.lit(dimension.name).alias("dimension"), F.col(key).alias(
        "natural_key"
    )
    attribute_stats = value_counts.groupBy(*member_cols, "attribute").agg(
        F.sum("rows").alias("staged_rows"),
        F.sum(F.when(~F.col("stored"), F.col("rows"))).alias("differing_rows"),
        F.count_if(~F.col("stored")).alias("new_values"),
        F.bool_or("stored").alias("is_member"),
    )
    return attribute_stats.filter(F.col("is_member") & (F.col("new_values") > 0)).drop(
        "is_member"
    )


def find_spelling_variants(locations: DataFrame) -> DataFrame:
    """Find place names that differ only in accents, punctuation or case, with the most common as ``suggested``."""
    spellings = (
        locations.unpivot("ip_address", LOCATION.attributes, "field", "spelling")
        .filter(F.isnotnull("spelling"))
        .groupBy("field", "spelling")
        .agg(F.count_distinct("ip_address").alias("addresses"))
        .withColumn("folded", fold(F.col("spelling")))
    )
    variant_window = Window.partitionBy("field", "folded")
    most_common = F.min(F.struct(-F.col("addresses"), "spelling")).over(variant_window)[
        "spelling"
    ]
    variant_count = F.count_if(F.col("folded") != "").over(variant_window)
    suggestions = spellings.withColumns(
        {"suggested": most_common, "variants": variant_count}
    )
    return suggestions.filter(F.col("variants") > 1).select(
        "field", "spelling", "addresses", "suggested"
    )
