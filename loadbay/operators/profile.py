"""Exact and approximate profiling of all-string tables, each profile in a single pass."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
)

from loadbay.operators.cells import unpivot_columns, with_column_names

# 2^16 registers give a standard error of 0.4 percent.
_HLL_BITS = 16


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, length range and mode.

    Ties for the mode go to the smallest value. Aggregating by value first distributes every
    column across all tasks.
    """
    value_counts_df = (
        unpivot_columns(df)
        .groupBy("column_no", "value")
        .agg(F.sum("weight").alias("uses"))
    )
    profile_df = value_counts_df.groupBy("column_no").agg(
        expr("sum(if(value IS NULL, uses, 0)) AS null_count"),
        expr("sum(if(value IS NULL, 0, uses)) AS filled_count"),
        expr("count(value) AS distinct_count"),
        expr("min(length(value)) AS min_length"),
        expr("max(length(value)) AS max_length"),
        expr(
            "min_by(value, (-uses, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
        ),
        expr("max(uses) FILTER (WHERE value IS NOT NULL) AS top_count"),
    )
    return with_column_names(profile_df, df)


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count with HyperLogLog; only the sketches are shuffled."""
    by_column = unpivot_columns(df).groupBy("column_no")
    estimates_df = by_column.agg(
        count("value").alias("filled_count"),
        hll_sketch_estimate(hll_sketch_agg("value", _HLL_BITS)).alias(
            "distinct_estimate"
        ),
    )
    return with_column_names(estimates_df, df)


def find_frequent_values(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return the values that make up at least ``min_support`` of their column's non-null values.

    Values below half of ``min_support`` are never returned. The error of each column's
    frequent-items sketch is under a tenth of ``min_support``, so a threshold midway between the
    two bounds satisfies both guarantees.
    """
    top_k = int(2 / min_support)
    max_items_tracked = int(40 / min_support)
    sketches_df = (
        unpivot_columns(df)
        .filter("value IS NOT NULL")
        .groupBy("column_no")
        .agg(
            expr("count(*) AS filled_count"),
            expr(f"approx_top_k(value, {top_k}, {max_items_tracked}) AS top"),
        )
    )
    frequent_df = (
        sketches_df.selectExpr("*", "inline(top) AS (frequent_value, count_estimate)")
        .filter(col("count_estimate") >= col("filled_count") * (0.75 * min_support))
        .select("column_no", "frequent_value", "filled_count", "count_estimate")
    )
    return with_column_names(frequent_df, df)


def estimate_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
    accuracy: int = 2000,
) -> DataFrame:
    """Return each group's ``row_count`` and named quantiles, with rank error within 1/accuracy."""
    approx_quantiles = percentile_approx(value_col, list(quantiles.values()), accuracy)
    return (
        df.groupBy(group_col)
        .agg(count("*").alias("row_count"), approx_quantiles.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )
