"""SCD Type 2 history of member attributes, which insert-only dimensions do not track."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import parse_event_time
from starloom.operators.dimensions import extract_staged_members
from starloom.operators.picking import deduplicate_by_key
from starloom.operators.timeline import build_validity_periods
from starloom.schema import Dimension


def build_scd2_history(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a Type 2 slowly changing dimension with one row per member and event-time period of unchanged attributes.

    ``version`` starts at 1, and ``valid_to`` is the next period's ``valid_from`` or null. Rows without a timestamp
    are dropped. If a member has several sets of attributes at one timestamp, the set that sorts first is kept.
    """
    (key,) = dimension.natural_key
    parsed = staged.withColumn("event_timestamp", parse_event_time(F.col("issue_date")))
    observations = extract_staged_members(
        parsed.filter(F.isnotnull("event_timestamp")), dimension, ["event_timestamp"]
    )
    deduplicated = deduplicate_by_key(observations, [key, "event_timestamp"])
    states = deduplicated.select(
        key, "event_timestamp", F.struct(*dimension.attributes).alias("state")
    )
    return build_validity_periods(states, key, "state", like=observations).select(
        key, "version", "state.*", "valid_from", "valid_to"
    )
