"""Summarise the rows and columns that each file contributes to a multi-file load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from loadbay.functions.text import quoted
from loadbay.operators.cells import with_column_names
from loadbay.sources.extract import Extract


def summarise_file_contributions(deliveries: DataFrame, extract: Extract) -> DataFrame:
    """Return row_count and column_count for every file_id in ``deliveries``, defaulting to 0."""
    fixed_column_count = len(extract.columns) if extract.layouts is None else 0
    partial_counts = deliveries.selectExpr(
        "file_id", "0 AS rows", f"{fixed_column_count} AS columns"
    ).union(extract.rows.selectExpr("_file_id", "1", "0"))
    if extract.layouts is not None:
        partial_counts = partial_counts.union(
            extract.layouts.selectExpr("file_id", "0", "size(names)")
        )
    return partial_counts.groupBy("file_id").agg(
        F.sum("rows").alias("row_count"), F.max("columns").alias("column_count")
    )


def summarise_column_coverage(extract: Extract, loaded_df: DataFrame) -> DataFrame:
    """For each column of ``loaded_df``, count the files that contain it and its nulls by cause.

    empty_count counts nulls from files with the column; absent_count counts rows from other files.
    """
    file_row_counts = extract.rows.groupBy(col("_file_id").alias("file_id")).count()
    coverage = (
        extract.layouts.join(file_row_counts, "file_id", "left")
        .selectExpr("explode(names) AS column_name", "coalesce(count, 0) AS rows")
        .groupBy("column_name")
        .agg(count("*").alias("file_count"), F.sum("rows").alias("supplied_count"))
    )
    return coverage.join(_count_non_nulls(loaded_df), "column_name").selectExpr(
        "column_name",
        "file_count",
        "filled_count",
        "supplied_count - filled_count AS empty_count",
        "row_count - supplied_count AS absent_count",
    )


def _count_non_nulls(df: DataFrame) -> DataFrame:
    """Return the row count and non-null count for each column_name."""
    non_null_counts = array(*(count(quoted(name)) for name in df.columns)).cast(
        "array<bigint>"
    )
    totals = df.agg(count("*").alias("row_count"), non_null_counts.alias("counts"))
    column_stats = totals.selectExpr(
        "row_count", "posexplode(counts) AS (column_no, filled_count)"
    )
    return with_column_names(column_stats, df)
