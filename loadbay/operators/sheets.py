"""An inventory of workbook sheets, for choosing the cell range to load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def build_sheet_inventory(cells_df: DataFrame) -> DataFrame:
    """Return each sheet's used cell count and used range, such as ``B3:F35``.

    ``cells_df`` comes from ``read_cells``. A corrupt workbook produces one row with sheet_no 0.
    """
    top_left, bottom_right = (
        f"{_column_letters_sql(f'{agg_func}(column_no)')}, {agg_func}(row_no)"
        for agg_func in ("min", "max")
    )
    return (
        cells_df.groupBy("file_id", "sheet_no", "sheet_name")
        .agg(
            expr("if(sheet_no IS NULL, NULL, count(row_no)) AS cell_count"),
            expr(f"concat({top_left}, ':', {bottom_right}) AS used_range"),
        )
        .fillna({"sheet_no": 0})
    )


def _column_letters_sql(column_no: str) -> str:
    """Build SQL that converts a column number to letters: 1 is A, 27 is AA and 703 is AAA."""
    letter_exprs = (
        f"if({column_no} >= {offset}, char(65 + ({column_no} - {offset}) DIV {26**power} % 26), '')"
        for power, offset in ((2, 703), (1, 27), (0, 1))
    )
    return f"concat({', '.join(letter_exprs)})"
