"""Surrogate keys computed as hashes of natural keys, so tasks can generate them without coordination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.fingerprint import fingerprint
from starloom.schema import DIMENSIONS, Dimension


def normalize_key_parts(columns: Sequence[str]) -> list[Column]:
    """Normalize a natural key for comparison and hashing. Nulls after the first part become empty strings."""
    first, *rest = columns
    return [F.col(first), *(F.coalesce(name, F.lit("")) for name in rest)]


def surrogate_key(columns: Sequence[str], *, delimited: bool = False) -> Column:
    """Return the fingerprint of a natural key, or null if its first part is null.

    By default, parts are concatenated to match existing warehouses, so (``ad1``, ``20x600``) and
    (``ad``, ``120x600``) collide. ``delimited`` prevents this by length-prefixing every part except
    the last. Single-column keys are the same in both modes.
    """
    *leading, last = normalize_key_parts(columns)
    if delimited:
        leading = [
            F.concat(F.length(part).cast("string"), F.lit(":"), part)
            for part in leading
        ]
    return fingerprint(F.concat(*leading, last))


def with_surrogate_keys(
    staged: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Add each dimension's surrogate key to staged rows by hashing, without a dimension lookup."""
    return staged.withColumns(
        {dim.surrogate_key: surrogate_key(dim.staged_key) for dim in dimensions}
    )
