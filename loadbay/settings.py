"""Source and target configuration for a load.

In each class, ``KIND`` is the type name used in JSON definitions, and ``SUMMARY`` is the format
string for the summary line printed during a load.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import ClassVar

from loadbay.errors import DefinitionError

DEFAULT_ENCODING = "UTF-8"

# Backslash escape sequences supported in delimiters, as in Spark's CSV options.
_ESCAPES = {"t": "\t", "b": "\b", "f": "\f", "'": "'", "\\": "\\", "u0000": "\0"}


@dataclass(frozen=True)
class DelimitedSource:
    """Text files with one record per line and a single- or multi-character field delimiter."""

    KIND: ClassVar[str] = "CsvSource"
    SUMMARY: ClassVar[str] = "Delimiter=%s, HasHeader=%s, Encoding=%s, SkipLines=%s"

    delimiter: str = ","
    has_header: bool = True
    encoding: str = DEFAULT_ENCODING
    skip_lines: int | None = None

    def __post_init__(self):
        if not self.delimiter or (self.skip_lines or 0) < 0:
            raise DefinitionError(
                "bad_value", "the delimiter is empty or skip_lines is negative"
            )

    @property
    def separator(self) -> str:
        """The delimiter with backslash escapes resolved."""
        return re.sub(
            r"\\(u0000|.)",
            lambda match: _ESCAPES.get(match[1], match[0]),
            self.delimiter,
        )

    def summary(self) -> str:
        skipped = "None" if self.skip_lines is None else f"Some({self.skip_lines})"
        return self.SUMMARY % (
            self.delimiter,
            str(self.has_header).lower(),
            self.encoding,
            skipped,
        )


@dataclass(frozen=True)
class FixedWidthSource:
    """Fixed-width text files. ``columns`` lists (label, width) pairs from left to right."""

    KIND: ClassVar[str] = "FixedWidthSource"
    SUMMARY: ClassVar[str] = "Columns=%s, "

    columns: tuple[tuple[str, int], ...]
    encoding: str = DEFAULT_ENCODING
    skip_lines: int | None = None

    def __post_init__(self):
        if min((width for _, width in self.columns), default=0) < 1:
            raise DefinitionError(
                "bad_value", "a layout needs columns, each at least 1 wide"
            )

    @property
    def record_width(self) -> int:
        return sum(width for _, width in self.columns)

    def summary(self) -> str:
        return self.SUMMARY % len(self.columns)


@dataclass(frozen=True)
class WorkbookSource:
    """A cell range to read from each of any number of .xlsx workbooks.

    ``sheet`` defaults to the first sheet. Without ``end_cell``, the range covers everything below
    and to the right of ``start_cell``. A ``start_cell`` such as ``Contacts[#All]`` refers to a
    named table.
    """

    KIND: ClassVar[str] = "ExcelSource"
    SUMMARY: ClassVar[str] = "DataAddress=%s, HasHeader=%s"

    sheet: str | None = None
    start_cell: str = "A1"
    end_cell: str | None = None
    has_header: bool = True

    @property
    def address(self) -> str:
        """The range in A1 notation, such as ``'Site List'!B3:F35``."""
        sheet = "" if self.sheet is None else f"'{self.sheet}'!"
        end = "" if self.end_cell is None else f":{self.end_cell}"
        return sheet + self.start_cell + end

    def summary(self) -> str:
        return self.SUMMARY % (self.address, str(self.has_header).lower())


@dataclass(frozen=True)
class DatabaseSource:
    """A table, view or query in a relational database, read over JDBC.

    ``partition_column`` is the integer column used to partition a parallel read, and
    ``tiebreak_column`` is a second one used to split skewed values across partitions.
    If ``bounds`` are given for the partition column, partitions are equal-width ranges and no row
    count queries are run first. Rows outside the bounds are still read.
    """

    KIND: ClassVar[str] = "SqlServerSource"
    SUMMARY: ClassVar[str] = "Server=%s, Database=%s, Port=%s"

    table_or_query: str
    server: str = "localhost"
    database: str = ""
    port: int = 1433
    num_partitions: int = 1
    fetch_size: int = 1000
    partition_column: str | None = None
    tiebreak_column: str | None = None
    bounds: tuple[int, int] | None = None

    def summary(self) -> str:
        return self.SUMMARY % (self.server, self.database, self.port)


TextSource = DelimitedSource | FixedWidthSource
FileSource = TextSource | WorkbookSource
Source = FileSource | DatabaseSource


@dataclass(frozen=True)
class TableTarget:
    """An external Parquet table stored under ``directory``.

    ``sql`` transforms the loaded data into the table. ``expected_columns`` missing from every
    input are filled with nulls, so the SQL keeps working when a column is dropped upstream. With
    ``replace_managed``, an existing managed table of the same name is renamed to free the name.
    """

    KIND: ClassVar[str] = "HiveTarget"
    SUMMARY: ClassVar[str] = "Database=%s, Table=%s, Folder=%s"

    database: str
    table: str
    directory: str
    sql: str | None = None
    expected_columns: tuple[str, ...] = ()
    replace_managed: bool = False

    @property
    def name(self) -> str:
        """The qualified table name, lowercased because the catalog is case-insensitive."""
        return f"{self.database}.{self.table}".lower()

    def summary(self) -> str:
        return self.SUMMARY % (self.database, self.table, self.directory)


@dataclass(frozen=True)
class LoadDefinition:
    """A source and a target. ``location`` identifies where they were defined."""

    source: Source
    target: TableTarget
    location: str = "(in code)"
