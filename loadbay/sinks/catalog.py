"""Register external Parquet tables in the session's catalog."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.catalog import Table
from pyspark.sql.types import StructType

from loadbay.errors import LoadError
from loadbay.functions.text import quoted
from loadbay.settings import TableTarget

# The partition column used by all partitioned tables.
PARTITION_COLUMN = "_part"

_DESCRIPTION = "Loaded by loadbay"
_catalog_lock = threading.Lock()


def qualified_name(target: TableTarget) -> str:
    return f"{quoted(target.database)}.{quoted(target.table)}"


def get_existing_table(spark: SparkSession, target: TableTarget) -> Table | None:
    """Return the target's catalog entry, or None if it doesn't exist.

    Raises LoadError unless the table is external, or is managed and ``replace_managed`` is set.
    """
    table_name = qualified_name(target)
    with _catalog_lock:
        table = (
            spark.catalog.getTable(table_name)
            if spark.catalog.tableExists(table_name)
            else None
        )
    replaceable_types = (
        ("EXTERNAL", "MANAGED") if target.replace_managed else ("EXTERNAL",)
    )
    if table is not None and table.tableType not in replaceable_types:
        raise LoadError(
            f"{target.name} is no external table; drop it or set replaceManaged"
        )
    return table


def register_external_table(
    spark: SparkSession,
    target: TableTarget,
    location: str,
    schema: StructType,
    database_location: str,
) -> DataFrame:
    """Register the target as an external table at ``location``, creating its database if needed.

    If the schema is unchanged, this is a single atomic update. Otherwise the table is dropped and
    recreated, so it is briefly unavailable to other sessions.
    """
    table_name = qualified_name(target)
    existing_table = get_existing_table(spark, target)
    with _catalog_lock:
        is_loadbay_table = (
            existing_table is not None and existing_table.description == _DESCRIPTION
        )
        if is_loadbay_table and _column_signatures(
            spark.table(table_name).schema
        ) == _column_signatures(schema):
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION {_sql_literal(location)}")
            return spark.table(table_name)
        create_database(spark, target, database_location)
        _drop_or_rename_table(spark, target, existing_table)
        return spark.catalog.createTable(
            table_name,
            location,
            "parquet",
            schema,
            _DESCRIPTION,
            recursiveFileLookup="true",
        )


def register_partitioned_table(
    spark: SparkSession,
    target: TableTarget,
    location: str,
    schema: StructType,
    database_location: str,
    partition_paths: Mapping[str, str],
) -> DataFrame:
    """Like :func:`register_external_table`, but with a separate location for each partition.

    The table is built under a temporary name and then swapped in, so readers never see a mix of
    old and new partitions. It is briefly unavailable to other sessions during the swap.
    """
    existing_table = get_existing_table(spark, target)
    temp_name = qualified_name(_make_unique_target(target, "next"))
    description = f"{_DESCRIPTION} from the parts of {location}"
    if existing_table is not None and existing_table.description == description:
        return spark.table(qualified_name(target))
    columns_ddl = "".join(
        f"{quoted(f.name)} {f.dataType.simpleString()}, " for f in schema
    )
    with _catalog_lock:
        create_database(spark, target, database_location)
        spark.sql(
            f"CREATE TABLE {temp_name} ({columns_ddl}{PARTITION_COLUMN} string) USING parquet "
            f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION {_sql_literal(location)} COMMENT {_sql_literal(description)}"
        )
        partition_specs = [
            f"PARTITION ({PARTITION_COLUMN} = {_sql_literal(name)}) LOCATION {_sql_literal(path)}"
            for name, path in partition_paths.items()
        ]
        if partition_specs:
            spark.sql(f"ALTER TABLE {temp_name} ADD {' '.join(partition_specs)}")
        _drop_or_rename_table(spark, target, existing_table)
        spark.sql(f"ALTER TABLE {temp_name} RENAME TO {qualified_name(target)}")
        return spark.table(qualified_name(target))


def create_database(spark: SparkSession, target: TableTarget, location: str) -> None:
    if not spark.catalog.databaseExists(database := quoted(target.database)):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_literal(location)}"
        )


def _drop_or_rename_table(
    spark: SparkSession, target: TableTarget, table: Table | None
) -> None:
    """Drop an external table, or rename a managed one, since dropping it would delete its data."""
    if table is not None and table.tableType == "MANAGED":
        backup_target = _make_unique_target(target, "replaced")
        spark.sql(
            f"ALTER TABLE {qualified_name(target)} RENAME TO {qualified_name(backup_target)}"
        )
        print(
            f"  The managed table {target.name} is kept as {backup_target.name}",
            flush=True,
        )
    elif table is not None:
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name(target)}")


def _make_unique_target(target: TableTarget, label: str) -> TableTarget:
    return replace(target, table=f"{target.table}_{label}_{uuid.uuid4().hex[:8]}")


def _column_signatures(schema: StructType) -> list[str]:
    return [field.simpleString() for field in schema]


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
