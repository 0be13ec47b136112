"""Find a column's frequent values (heavy hitters) in one pass with bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch of this size has a count error below 0.025% of the total row count.
_MAX_TRACKED_VALUES = 10_000
# Per-partition sketches are combined into this many groups before the final merge.
MERGE_GROUPS = 256


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return ``field, value, estimated_rows`` for values whose estimated row fraction is at least ``min_support``.

    All columns must have the same type. Null counts as a value.
    """
    capacity = F.lit(_MAX_TRACKED_VALUES)
    top_k = F.lit(min(int(2 / min_support), _MAX_TRACKED_VALUES))
    partial_sketches = df.groupBy(
        (F.spark_partition_id() % MERGE_GROUPS).alias("_group")
    ).agg(
        F.count("*").alias("_rows"),
        *(
            F.call_function("approx_top_k_accumulate", F.col(name), capacity).alias(
                name
            )
            for name in columns
        ),
    )
    merged_sketches = (
        partial_sketches.unpivot("_rows", list(columns), "field", "sketch")
        .groupBy("field")
        .agg(
            F.sum("_rows").alias("_rows"),
            F.call_function("approx_top_k_combine", "sketch", capacity).alias("sketch"),
        )
    )
    return (
        merged_sketches.select(
            "_rows",
            "field",
            F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k)),
        )
        .filter(F.col("count") >= F.col("_rows") * min_support)
        .select(
            "field",
            F.col("item").alias("value"),
            F.col("count").alias("estimated_rows"),
        )
    )
