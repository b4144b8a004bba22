"""Run a load: read the inputs, apply the target's SQL and replace the table."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.casts import register_casts
from loadbay.functions.text import quoted
from loadbay.plans.definitions import read_definition
from loadbay.settings import DatabaseSource, FileSource, LoadDefinition, TableTarget
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.database import Connection
from loadbay.sources.extract import Extract
from loadbay.sources.reader import Inputs, read_source
from loadbay.storage import scratch_scope
from loadbay.tuning import WIDE_ROW_SETTINGS, file_scan_settings, session_defaults

UNREAD_TABLE = "unread"
_MAX_UNREAD_SHOWN = 20

_COMMENT = r"--[^\n]*+|/\*(?>.*?\*/)"
_QUOTED = r"""\b[rR]'[^']*+'|'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*+`"""
# Matches trailing semicolons. Quoted text and comments are captured so that they are preserved.
_TERMINATOR = re.compile(
    rf"({_QUOTED}|{_COMMENT})|;(?=(?:[\s;]|{_COMMENT})*+\Z)", re.DOTALL
)


def run_load(
    warehouse: Warehouse,
    definition: LoadDefinition | str,
    inputs: Inputs = (),
    *,
    connection: Connection | None = None,
    staged: bool = True,
) -> DataFrame:
    """Load all inputs into the definition's target table and return the written table.

    ``definition`` is a :class:`LoadDefinition` or the location of a JSON definition. The target's
    SQL references the loaded data by the target table's name. The data is staged as Parquet so the
    inputs are scanned only once, however often the SQL references them. If it references them only
    once, pass ``staged=False`` to skip that copy. The existing table stays readable until the new
    one is fully written.
    """
    spark = warehouse.spark
    if isinstance(definition, str):
        definition = read_definition(spark, definition)
    target = definition.target
    print(describe_load(definition, inputs), flush=True)
    scans_files = not isinstance(inputs, DataFrame) and isinstance(
        definition.source, FileSource
    )
    spark_conf = WIDE_ROW_SETTINGS | (file_scan_settings(spark) if scans_files else {})
    with scratch_scope(), session_defaults(spark, spark_conf):
        extract = read_source(spark, definition.source, inputs, connection)
        df = extract.select(*extract.columns, *target.expected_columns)
        try:
            if target.sql is not None:
                source_df = warehouse.stage(target, df) if staged else df
                df = run_sql(spark, target.sql, {target.table: source_df})
            side_tables = get_unread_side_tables(extract)
            target_df = warehouse.replace(target, df, **side_tables)
            print_unread_files(warehouse, target, side_tables)
            return target_df
        finally:
            warehouse.discard_stage(target)


def build_table(
    warehouse: Warehouse, target: TableTarget, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the target from its SQL over ``tables``; without SQL, copy the same-named table."""
    sql = f"SELECT * FROM {quoted(target.table)}" if target.sql is None else target.sql
    return warehouse.replace(target, run_sql(warehouse.spark, sql, tables))


def run_sql(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a query that can reference ``tables`` and the strict cast functions.

    The table names are bound as CTEs. This avoids collisions with the session's views, so loads can
    run concurrently, and restricts the statement to a query rather than a command.
    """
    register_casts(spark)
    query = _TERMINATOR.sub(r"\1", sql)
    views = {name: f"loadbay_{uuid.uuid4().hex}" for name in tables}
    ctes = ", ".join(
        f"{quoted(name)} AS (TABLE {view})" for name, view in views.items()
    )
    try:
        for name, view in views.items():
            tables[name].createTempView(view)
        return spark.sql(f"WITH {ctes} ({query}\n)")
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def describe_load(definition: LoadDefinition, inputs: Inputs) -> str:
    """Return a summary of a load's definition, inputs, source and target."""
    source = definition.source
    if isinstance(inputs, DataFrame):
        input_labels = [f"stored deliveries ({', '.join(inputs.columns)})"]
    elif not inputs and isinstance(source, DatabaseSource):
        input_labels = [source.table_or_query]
    else:
        input_labels = [inputs] if isinstance(inputs, str) else inputs
    return "\n".join(
        [
            f"Definition: {definition.location}",
            *(f"  Input:  {' '.join(label.splitlines())}" for label in input_labels),
            f"  Source: {source.summary()}",
            f"  Target: {definition.target.summary()}",
        ]
    )


def get_unread_side_tables(extract: Extract) -> dict[str, DataFrame]:
    """Return the side table of unreadable files keyed by name, or an empty dict if there are none."""
    return (
        {}
        if extract.unread is None or extract.unread.isEmpty()
        else {UNREAD_TABLE: extract.unread}
    )


def print_unread_files(
    warehouse: Warehouse, target: TableTarget, side_tables: Mapping[str, DataFrame]
) -> None:
    """Print the first few unreadable files, their total count and the path to the full list."""
    if (unread_df := side_tables.get(UNREAD_TABLE)) is not None:
        for file_id, error in unread_df.take(_MAX_UNREAD_SHOWN):
            print(f"  Not read: {file_id} ({error})")
        side_table_path = warehouse.side_table_folder(target, UNREAD_TABLE)
        print(
            f"  Not read: {unread_df.count()} in all, listed in {side_table_path}",
            flush=True,
        )
