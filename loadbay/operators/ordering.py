"""Scalable ``row_number`` and ``lag`` for groups that may be far too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from loadbay.storage import materialise


def with_row_number(
    df: DataFrame, group_col: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number, ordered by ``order_cols`` within each non-null ``group_col``.

    A window would sort each group in one task. Instead, range partitioning splits large groups
    into sorted runs, and the window only sums the runs' row counts. ``order_cols`` must be unique
    within a group.
    """
    sorted_df = materialise(
        df.repartitionByRange(group_col, *order_cols)
        .sortWithinPartitions(group_col, *order_cols)
        .selectExpr(
            "*", "spark_partition_id() AS _run", "monotonically_increasing_id() AS _at"
        ),
        "sorted-runs",
    )
    cumulative_count = F.sum("_length").over(
        Window.partitionBy(group_col).orderBy("_run")
    )
    offsets_df = (
        sorted_df.groupBy(group_col, "_run")
        .agg(expr("count(*) AS _length"), expr("max(_at) AS _last"))
        .select(group_col, "_run", (cumulative_count - col("_last")).alias("_shift"))
    )
    numbered_df = sorted_df.join(offsets_df, [group_col, "_run"]).withColumn(
        output_col, expr("_at + _shift")
    )
    return numbered_df.drop("_run", "_at", "_shift")


def with_lag(
    df: DataFrame, group_col: str, order_cols: Sequence[str], lag_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>`` values from the preceding row, dropping each group's first row.

    This is ``lag`` for groups of any size; see :func:`with_row_number`.
    """
    numbered_df = with_row_number(df, group_col, order_cols, "_turn")
    previous_cols = [col(name).alias(f"previous_{name}") for name in lag_cols]
    previous_df = numbered_df.select(
        group_col, (col("_turn") + 1).alias("_turn"), *previous_cols
    )
    return numbered_df.join(previous_df, [group_col, "_turn"]).drop("_turn")
