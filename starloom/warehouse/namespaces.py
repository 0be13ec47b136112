"""Helpers for keeping the catalog in sync with a warehouse's files.

The warehouse records the namespaces it is registered in, so a load in any process knows which to update.
"""

from __future__ import annotations

from collections.abc import Sequence

from starloom.schema import Table
from starloom.storage import StoragePath
from starloom.warehouse.layout import NULL_PARTITION


def quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_namespace(warehouse: StoragePath, namespace: str) -> None:
    (warehouse / "_namespaces" / namespace).touch()


def _partition_spec(folder: str) -> str:
    column, _, value = folder.partition("=")
    return f"PARTITION ({quote_identifier(column)} = {'NULL' if value == NULL_PARTITION else quote_literal(value)})"


def publish(
    warehouse: StoragePath,
    table: Table,
    filled: Sequence[str],
    emptied: Sequence[str] = (),
) -> None:
    """Add the ``filled`` partitions, drop the ``emptied`` ones and refresh the table in each registered namespace.

    Partitions are given by directory name. No other partition directories are listed.
    """
    spark = warehouse.spark
    for namespace in (warehouse / "_namespaces").children("[!.]*"):
        qualified_name = quote_identifier(namespace.name, table.name)
        if not spark.catalog.tableExists(qualified_name):
            continue
        if filled:
            spark.sql(
                f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {' '.join(map(_partition_spec, filled))}"
            )
        if emptied:
            spark.sql(
                f"ALTER TABLE {qualified_name} DROP IF EXISTS {', '.join(map(_partition_spec, emptied))}"
            )
        spark.catalog.refreshTable(qualified_name)
