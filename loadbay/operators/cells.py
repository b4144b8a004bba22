"""Unpivot a table to one row per cell, so that a single aggregation covers all columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from loadbay.functions.text import quoted


def unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot ``df`` into (column_no, value, weight) rows, with weight 1 for each cell.

    Each column also gets a null placeholder with weight 0, so it has a group even if ``df`` is empty.
    """
    columns_sql = ", ".join(map(quoted, df.columns))
    cells = df.selectExpr(
        f"posexplode(cast(array({columns_sql}) AS array<string>)) AS (column_no, value)",
        "1 AS weight",
    )
    column_indices = df.sparkSession.range(len(df.columns), numPartitions=1)
    return cells.union(
        column_indices.selectExpr("cast(id AS int)", "cast(NULL AS string)", "0")
    )


def with_column_names(column_stats: DataFrame, source_df: DataFrame) -> DataFrame:
    """Replace ``column_no`` with the corresponding ``column_name`` from ``source_df``."""
    column_name = get(lit(source_df.columns).cast("array<string>"), col("column_no"))
    return column_stats.select(column_name.alias("column_name"), "*").drop("column_no")
