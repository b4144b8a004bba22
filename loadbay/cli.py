"""Command-line interface: ``python -m loadbay DEFINITION [INPUT ...]``."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loadbay.errors import LOAD_FAILURES, LoadError, first_line
from loadbay.plans.definitions import read_definition
from loadbay.plans.load import run_load
from loadbay.settings import LoadDefinition
from loadbay.sinks.warehouse import Warehouse
from loadbay.streaming.landing import append_new_files


def main(argv: Sequence[str] | None = None) -> int:
    """Run one load and return the exit status."""
    args = _build_parser().parse_args(argv)
    warehouse = Warehouse(SparkSession.builder.getOrCreate(), args.output)
    try:
        definition = read_definition(warehouse.spark, args.definition)
        table_df = args.action(warehouse, definition, args)
    except LOAD_FAILURES as error:
        print(f"loadbay: {first_line(error)}", file=sys.stderr)
        return 1
    if table_df is not None:
        print(
            f"{definition.target.name}: {table_df.count()} rows, {len(table_df.columns)} columns"
        )
    for path in warehouse.leftovers(definition.target):
        print(f"No longer used: {path}")
    return 0


def _replace(
    warehouse: Warehouse, definition: LoadDefinition, args: argparse.Namespace
) -> DataFrame:
    connection = json.loads(args.connection.read_text()) if args.connection else None
    return run_load(warehouse, definition, args.inputs, connection=connection)


def _append_table(
    warehouse: Warehouse, definition: LoadDefinition, args: argparse.Namespace
) -> DataFrame | None:
    if len(args.inputs) != 1:
        raise LoadError("--new-files follows exactly one folder")
    append_new_files(warehouse, definition, args.inputs[0])
    return warehouse.register(definition.target)


def _register_table(
    warehouse: Warehouse, definition: LoadDefinition, _: argparse.Namespace
) -> DataFrame:
    table_df = warehouse.register(definition.target)
    if table_df is None:
        raise LoadError(f"{definition.target.name} has no files to register")
    return table_df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loadbay", description="Load inputs into a Parquet table."
    )
    parser.add_argument("definition", help="path or URL of a JSON load definition")
    parser.add_argument(
        "inputs", nargs="*", help="files, folders or globs; tables or queries"
    )
    parser.add_argument(
        "--output", help="folder that the target's hiveDir is relative to"
    )
    parser.add_argument(
        "--connection", type=Path, help="JSON file of JDBC options, such as user"
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--new-files",
        dest="action",
        action="store_const",
        const=_append_table,
        help="append the folder's files that earlier calls haven't, instead of replacing the table",
    )
    mode_group.add_argument(
        "--register",
        dest="action",
        action="store_const",
        const=_register_table,
        help="only enter the table's existing files in the catalog",
    )
    parser.set_defaults(action=_replace)
    return parser
