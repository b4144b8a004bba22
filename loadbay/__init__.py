"""Bulk-load delimited, fixed-width, workbook and database sources into Parquet tables."""

import sys

from pyspark import cloudpickle

from loadbay.errors import DefinitionError, LoadError
from loadbay.plans.definitions import parse_definition, read_definition
from loadbay.plans.draft import draft_source
from loadbay.plans.load import build_table, run_load
from loadbay.settings import (
    DatabaseSource,
    DelimitedSource,
    FixedWidthSource,
    LoadDefinition,
    TableTarget,
    WorkbookSource,
)
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.files import scan_lines
from loadbay.sources.reader import read_source
from loadbay.streaming.landing import append_new_files

# Pickle task functions by value so the package doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "DatabaseSource",
    "DefinitionError",
    "DelimitedSource",
    "FixedWidthSource",
    "LoadDefinition",
    "LoadError",
    "TableTarget",
    "Warehouse",
    "WorkbookSource",
    "append_new_files",
    "build_table",
    "draft_source",
    "parse_definition",
    "read_definition",
    "read_source",
    "run_load",
    "scan_lines",
]
