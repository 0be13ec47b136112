"""Find new dimension members and look up members by natural or surrogate key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import ProfileSource, anti_join_existing, skew_aware_join
from starloom.operators.keys import normalize_key_parts, surrogate_key
from starloom.operators.picking import select_earliest_new_rows, deduplicate_by_key
from starloom.operators.sizing import is_larger
from starloom.operators.skew import KeyProfile
from starloom.schema import Dimension


def _join_key_names(natural_key: Sequence[str]) -> list[str]:
    return [f"_match_{position}" for position in range(len(natural_key))]


def join_key_columns(natural_key: Sequence[str]) -> dict[str, Column]:
    """Return the normalized natural key columns under join key names shared by staging and dimension tables."""
    return dict(zip(_join_key_names(natural_key), normalize_key_parts(natural_key)))


def _with_join_keys(df: DataFrame, natural_key: Sequence[str]) -> DataFrame:
    return df.withColumns(join_key_columns(natural_key))


def extract_staged_members(
    staged: DataFrame, dimension: Dimension, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Select and rename staging columns to match a dimension, dropping rows with a null key."""
    columns = (
        F.col(dimension.staged_name(name)).alias(name)
        for name in dimension.member_columns
    )
    return staged.filter(F.col(dimension.staged_key[0]).isNotNull()).select(
        *passthrough, *columns
    )


def new_members(
    staged: DataFrame,
    existing: DataFrame,
    dimension: Dimension,
    *,
    unique_keys: bool = False,
    delimited_keys: bool = False,
    batch: str | None = None,
    like: KeyProfile | None = None,
) -> DataFrame:
    """Return the dimension rows to insert from ``staged``, with surrogate keys. Existing members are never updated.

    A new key gets one row per distinct set of attributes. With ``unique_keys``, only the attributes
    from its lowest event id are kept. If ``batch`` names a column that orders the batches,
    only each key's earliest batch is used, and the result includes that column.
    """
    batch_cols = [batch] if batch else []
    join_keys = _join_key_names(dimension.natural_key)
    source = _with_join_keys(
        extract_staged_members(staged, dimension, [*batch_cols, "id"]),
        dimension.natural_key,
    )
    deduped = (
        deduplicate_by_key(source, join_keys, [*batch_cols, "id"])
        if unique_keys
        else source.drop("id").distinct()
    )
    target = _with_join_keys(existing, dimension.natural_key)
    if batch and not unique_keys:
        members = select_earliest_new_rows(
            deduped, target, join_keys, batch, like=like or source
        )
    elif is_larger(existing, staged):
        members = anti_join_existing(deduped, target, join_keys, like=like or source)
    else:
        # Prefiltering the dimension by the keys of a larger batch would cost more than joining all of it.
        members = skew_aware_join(
            deduped,
            target.select(*join_keys),
            join_keys,
            "left_anti",
            like=like or source,
        )
    key = surrogate_key(dimension.natural_key, delimited=delimited_keys)
    return members.select(
        *batch_cols, key.alias(dimension.surrogate_key), *dimension.member_columns
    )


def with_dimension_key(
    staged: DataFrame,
    members: DataFrame,
    dimension: Dimension,
    *,
    unique_keys: bool = False,
    like: ProfileSource = None,
) -> DataFrame:
    """Add a dimension's surrogate key to staged rows; it is null for a null or unmatched natural key.

    The join yields one row per matching dimension row unless ``unique_keys`` is set, in which case
    the lowest surrogate key is used. See ``skew_aware_join`` for ``like``.
    """
    join_keys = _join_key_names(dimension.natural_key)
    key = dimension.surrogate_key
    lookup = _with_join_keys(members, dimension.natural_key).select(*join_keys, key)
    if unique_keys:
        lookup = lookup.groupBy(*join_keys).agg(F.min(key).alias(key))
    if isinstance(like, DataFrame):
        like = _with_join_keys(like, dimension.staged_key)
    return skew_aware_join(
        _with_join_keys(staged, dimension.staged_key),
        lookup,
        join_keys,
        "left",
        like=like,
    ).drop(*join_keys)


def deduplicate_by_surrogate_key(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Keep the first row per surrogate key, ordered by the dimension's columns, to prevent join fan-out."""
    return deduplicate_by_key(
        members.select(*dimension.table.columns), [dimension.surrogate_key]
    )


def with_attributes(
    df: DataFrame,
    members: DataFrame,
    dimension: Dimension,
    columns: Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join dimension attributes to ``df`` on the surrogate key without duplicating rows."""
    key = dimension.surrogate_key
    return skew_aware_join(
        df,
        deduplicate_by_surrogate_key(members, dimension).select(key, *columns),
        [key],
        how,
        like=like,
    )
