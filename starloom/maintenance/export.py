"""Denormalize the star schema into one wide table for tools that do not support joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starloom.operators.dimensions import with_attributes
from starloom.operators.sizing import broadcast_if_tiny
from starloom.schema import (
    BANNER,
    CATEGORY_LEVELS,
    CONTENT,
    DIM_TIME,
    FACTS,
    LOCATION,
    USER,
    Table,
)

_FACT_COLUMNS = [
    "event_id",
    "event_timestamp",
    "event_name",
    "element_id",
    "unit_name",
    "unit_value",
]
_DIMENSION_COLUMNS = {
    USER: USER.member_columns,
    CONTENT: ["url", "sentiment", *CATEGORY_LEVELS],
    BANNER: BANNER.member_columns,
    LOCATION: LOCATION.member_columns,
}
_CALENDAR_COLUMNS = ["date", "day_name", "is_weekend"]


def denormalize_events(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Join distinct facts to the attributes of all five dimensions, without dropping or duplicating rows."""
    facts = tables[FACTS]
    wide = facts.distinct()
    # Content has the widest attributes, so it comes last among the shuffle joins.
    for dimension in (USER, LOCATION, CONTENT, BANNER):
        wide = with_attributes(
            wide,
            tables[dimension.table],
            dimension,
            _DIMENSION_COLUMNS[dimension],
            like=facts,
        )
    calendar = broadcast_if_tiny(tables[DIM_TIME].select("time_sk", *_CALENDAR_COLUMNS))
    attributes = [name for columns in _DIMENSION_COLUMNS.values() for name in columns]
    return wide.join(calendar, "time_sk", "left").select(
        *_FACT_COLUMNS, *attributes, *_CALENDAR_COLUMNS
    )
