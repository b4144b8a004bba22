"""The result type returned by source readers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loadbay.functions.text import quoted


@dataclass(frozen=True)
class Extract:
    """The combined rows of a load's inputs, with normalised column names.

    ``rows`` contains the data ``columns`` and, for file sources, underscore-prefixed lineage
    columns such as ``_file_id`` and ``_line_no``. ``layouts`` holds the column ``names`` for each
    file_id whose layout is inferred from the file. ``unread`` holds the ``problem`` for each
    file_id that could not be read.
    """

    rows: DataFrame
    columns: Sequence[str]
    layouts: DataFrame | None = None
    unread: DataFrame | None = None

    def table(self) -> DataFrame:
        """Return only the data columns."""
        return self.select(*self.columns)

    def select(self, *names: str) -> DataFrame:
        """Select the named columns, filling any that no input has with nulls."""
        return select_or_null(self.rows, names)


def select_or_null(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select each named column once, adding missing ones as null string columns."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        [
            (
                quoted(name)
                if name in existing_columns
                else f"cast(NULL AS string) AS {quoted(name)}"
            )
            for name in dict.fromkeys(names)
        ]
    )
