"""Warehouse setup for SQL users: importing existing data and registering documented tables in a namespace."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starloom.schema import (
    EVENT_DATE,
    FACTS,
    LOADED_TABLES,
    STAGING,
    STAR_SCHEMA,
    Table,
)
from starloom.session import run_concurrently
from starloom.sources.tables import read_table
from starloom.warehouse.namespaces import (
    quote_identifier,
    quote_literal,
    register_namespace,
)
from starloom.warehouse.store import Warehouse

# Parquet tables do not preserve NOT NULL constraints, so store the required columns in a table property.
_REQUIRED_PROPERTY = "starloom.required"


def _column_ddl(column: StructField) -> str:
    comment = quote_literal(column.metadata["comment"])
    return f"{quote_identifier(column.name)} {column.dataType.simpleString()} COMMENT {comment}"


def _create_table_ddl(qualified_name: str, table: Table, location: str) -> str:
    partition_clause = (
        f"PARTITIONED BY ({_column_ddl(table.partition)})" if table.partition else ""
    )
    return f"""
        CREATE TABLE IF NOT EXISTS {qualified_name} ({", ".join(map(_column_ddl, table.fields))})
        USING parquet {partition_clause}
        LOCATION {quote_literal(location)}
        COMMENT {quote_literal(table.description)}
        TBLPROPERTIES ({quote_literal(_REQUIRED_PROPERTY)} = {quote_literal(",".join(table.required))})
    """


def import_tables(
    warehouse: Warehouse,
    source: str,
    tables: Sequence[Table] = (STAGING, *LOADED_TABLES),
) -> dict[str, int]:
    """Copy the staging, dimension and fact tables from ``source``, skipping non-empty target tables.

    Returns the number of rows copied per table. Importing into a new warehouse also compacts small files.
    """

    def import_if_empty(table: Table) -> int:
        if not warehouse.read(table).isEmpty():
            return 0
        return warehouse.append(table, read_table(warehouse.spark, source, table)).rows

    with warehouse.lock():
        return dict(
            zip(
                (table.name for table in tables),
                run_concurrently(warehouse.spark, import_if_empty, tables),
            )
        )


def declare(warehouse: Warehouse, namespace: str) -> None:
    """Register any missing star schema tables in the catalog. Subsequent writes keep the catalog in sync."""
    if warehouse.base:
        raise ValueError(
            "a shallow copy cannot be declared, because its tables lie in two places"
        )
    spark = warehouse.spark
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)} "
        f"COMMENT 'Star schema of interactions with ad banners.' LOCATION {quote_literal(warehouse.location)}"
    )
    register_namespace(warehouse.folder, namespace)
    for table in STAR_SCHEMA:
        qualified_name = quote_identifier(namespace, table.name)
        spark.sql(
            _create_table_ddl(qualified_name, table, warehouse.path(table).qualified())
        )
        if table.partition:
            spark.catalog.recoverPartitions(qualified_name)
        spark.catalog.refreshTable(qualified_name)


def _describe_table(spark: SparkSession, namespace: str, table: Table) -> DataFrame:
    qualified_name = quote_identifier(namespace, table.name)
    df = (
        spark.table(qualified_name).drop(table.partition.name)
        if table.partition
        else spark.table(qualified_name)
    )
    required_cols = (
        spark.sql(
            f"SHOW TBLPROPERTIES {qualified_name} ({quote_literal(_REQUIRED_PROPERTY)})"
        )
        .first()
        .value.split(",")
    )
    column_structs = (
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(column.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(column.dataType.simpleString()).alias("data_type"),
            F.lit(column.name in required_cols).alias("required"),
            F.count(column.name).alias("filled_rows"),
        )
        for ordinal, column in enumerate(df.schema, 1)
    )
    return df.agg(F.array(*column_structs).alias("columns")).select(F.inline("columns"))


def describe_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Return catalog metadata and non-null counts for the columns of the star schema tables."""
    return reduce(
        DataFrame.unionByName,
        (_describe_table(spark, namespace, table) for table in STAR_SCHEMA),
    )


def _count_rows_and_distinct_keys(
    df: DataFrame, key: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return exact counts of rows and of distinct non-null values in the integer column ``key``.

    Each range of 64 consecutive keys is packed into a bitmap, so sequential keys are not shuffled individually.
    """
    bucket = F.shiftright(key, 6).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col(key).bitwiseAND(63).cast("int")
    )
    bitmaps_df = df.groupBy(*group_cols, bucket).agg(
        F.count("*").alias("_rows"), F.bit_or(bit_mask).alias("_bits")
    )
    totals = {
        "visible_rows": F.sum("_rows"),
        "distinct_keys": F.sum(F.bit_count("_bits")),
    }
    return bitmaps_df.groupBy(*group_cols).agg(
        *(F.coalesce(total, F.lit(0)).alias(name) for name, total in totals.items())
    )


def visible_rows(spark: SparkSession, namespace: str) -> DataFrame:
    """Count the rows and distinct keys visible through the catalog for each table, by date for the fact table."""

    def count_table(table: Table) -> DataFrame:
        df = spark.table(quote_identifier(namespace, table.name))
        counts_df = _count_rows_and_distinct_keys(
            df, table.columns[0], [EVENT_DATE] if table is FACTS else []
        )
        return counts_df.withColumn("table_name", F.lit(table.name))

    all_counts_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(count_table, STAR_SCHEMA),
    )
    return all_counts_df.select(
        "table_name", EVENT_DATE, "visible_rows", "distinct_keys"
    )
