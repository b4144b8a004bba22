"""Parse Excel workbooks in parallel on the executors and align their columns by header."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, min_by, size

from loadbay.errors import LoadError
from loadbay.functions.names import named_header, positional_names
from loadbay.functions.text import quoted
from loadbay.parallel import repartition_files
from loadbay.settings import WorkbookSource
from loadbay.sources.batches import to_record_batches, per_file_schema, iter_rows
from loadbay.sources.extract import Extract
from loadbay.sources.layouts import FileLayouts
from loadbay.sources.xlsx import CORRUPT_WORKBOOK_ERRORS, Workbook, column_number
from loadbay.storage import materialise

_CELL = r"\$?([A-Za-z]{1,3})\$?([1-9][0-9]*)"
_RANGE = re.compile(rf"(?:(?:'(.*)'|([^'!]+))!)?{_CELL}(?::{_CELL})?", re.S)
_NAMED_TABLE = re.compile(r"(?:.*!)?([^\[!]+)\[#All\]", re.S)
_LAST_CELL = ("XFD", "1048576")


class CellRange(NamedTuple):
    """A rectangular range of cells, on the first sheet if ``sheet`` is None."""

    sheet: str | None
    rows: range
    columns: range


def parse_cell_range(address: str) -> CellRange:
    """Parse an A1-style address such as ``B3``, ``B3:F35`` or ``'Site List'!B3:F35``."""
    match = _RANGE.fullmatch(address)
    if not match:
        raise LoadError(f"{address!r} is no cell, range or named table")
    quoted_sheet, unquoted_sheet, left, top, *end_cell = match.groups()
    right, bottom = end_cell if end_cell[0] else _LAST_CELL
    return CellRange(
        unquoted_sheet if quoted_sheet is None else quoted_sheet,
        range(int(top), int(bottom) + 1),
        range(column_number(left), column_number(right) + 1),
    )


def read_workbooks(files_df: DataFrame, source: WorkbookSource) -> Extract:
    """Return one row of formatted text for each non-empty sheet row in the source's range.

    Missing, blank and error cells become empty strings. With headers, columns missing from a
    workbook are null. Workbooks that are corrupt or lack the sheet or table are listed as unread.
    """
    parsed_df = materialise(
        _map_workbooks(
            files_df, "line_no bigint, fields array<string>", _make_range_reader(source)
        ),
        "sheets",
    )
    records_df = parsed_df.filter("problem IS NULL").drop("problem")
    if source.has_header:
        header_no = F.min("line_no")
        column_names = named_header(min_by("fields", "line_no"))
    else:
        header_no = lit(0)
        column_names = positional_names(max_by("fields", size("fields")))
    layouts = FileLayouts(
        records_df.groupBy("file_id").agg(
            header_no.alias("header_no"), column_names.alias("names")
        )
    )
    missing_value = "NULL" if source.has_header else "''"
    column_exprs = (
        f"if(places[{i}] < 0, {missing_value}, coalesce(get(fields, places[{i}]), '')) AS {quoted(name)}"
        for i, name in enumerate(layouts.columns)
    )
    aligned_df = (
        layouts.attach(records_df)
        .filter("line_no > header_no")
        .selectExpr("file_id AS _file_id", "line_no AS _line_no", *column_exprs)
    )
    unreadable_df = parsed_df.filter("problem IS NOT NULL").select("file_id", "problem")
    return Extract(aligned_df, layouts.columns, layouts.per_file, unreadable_df)


def read_cells(files_df: DataFrame) -> DataFrame:
    """Return one row per numeric, boolean or text cell in every sheet of every workbook.

    Each sheet also produces a placeholder row with null cell columns, so that empty sheets are
    included. A corrupt workbook produces only a single row with its ``problem``.
    """

    def iter_cells(workbook: Workbook) -> Iterator[tuple]:
        for sheet_no, (name, part) in enumerate(workbook.sheets, 1):
            yield sheet_no, name, None, None, None, None, None
            for row_no, cells in workbook.rows(part):
                for cell in cells:
                    yield sheet_no, name, row_no, *cell

    columns_ddl = (
        "sheet_no int, sheet_name string, row_no int, column_no int, cell_text string, "
        "stored_number double, format_code string"
    )
    return _map_workbooks(files_df, columns_ddl, iter_cells)


def _map_workbooks(
    files_df: DataFrame, columns_ddl: str, reader: Callable[[Workbook], Iterator[tuple]]
) -> DataFrame:
    """Apply ``reader`` to each workbook, returning all its rows or one ``problem`` row on error."""
    schema = per_file_schema(files_df, f"problem string, {columns_ddl}")
    null_values = (None,) * (len(schema) - 2)

    def read_partition(batches):
        for file_id, content in iter_rows(batches):
            try:
                rows = ((file_id, None, *row) for row in reader(Workbook(content)))
                output_batches = list(to_record_batches(rows, schema))
            except (LoadError, *CORRUPT_WORKBOOK_ERRORS) as error:
                problem = (
                    str(error)
                    if isinstance(error, LoadError)
                    else f"unreadable: {error}"
                )
                output_batches = to_record_batches(
                    [(file_id, problem, *null_values)], schema
                )
            yield from output_batches

    return repartition_files(files_df.select("file_id", "file_bytes")).mapInArrow(
        read_partition, schema
    )


def _make_range_reader(source: WorkbookSource) -> Callable[[Workbook], Iterator[tuple]]:
    """Build a reader yielding (row number, values up to the last non-empty cell) for the range."""
    table_match = _NAMED_TABLE.fullmatch(source.address)
    table_name, fixed_range = (
        (table_match[1], None)
        if table_match
        else (None, parse_cell_range(source.address))
    )
    first_row_is_header = table_name is not None and source.has_header

    def read_range(workbook: Workbook) -> Iterator[tuple]:
        cell_range = fixed_range or _find_table_range(workbook, table_name)
        sheet_parts = [
            part for name, part in workbook.sheets if cell_range.sheet in (None, name)
        ]
        if not sheet_parts:
            raise LoadError(f"no sheet named {cell_range.sheet}")
        header = {}
        for row_no, cells in workbook.rows(sheet_parts[0]):
            values = {
                column: text
                for column, text, *_ in cells
                if text and column in cell_range.columns
            }
            if first_row_is_header and row_no == cell_range.rows.start:
                header = values
            elif values and row_no in cell_range.rows:
                used_columns = range(cell_range.columns.start, max(values) + 1)
                yield row_no, [values.get(column, "") for column in used_columns]
        if first_row_is_header:
            yield cell_range.rows.start, [
                header.get(column, "") for column in cell_range.columns
            ]

    return read_range


def _find_table_range(workbook: Workbook, table_name: str) -> CellRange:
    for name, sheet, address in workbook.named_tables():
        if name == table_name:
            return parse_cell_range(
                address if ":" in address else f"{address}:{address}"
            )._replace(sheet=sheet)
    raise LoadError(f"no table named {table_name}")
