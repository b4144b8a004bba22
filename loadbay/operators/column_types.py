"""Infer and apply column types for a table of string columns.

Spark's ``inferSchema`` rejects a type at the first non-conforming value, and parses codes like
``007`` as numbers. Deliveries always contain a few bad values, so here a type only has to match a
large majority of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from loadbay.functions.casts import register_casts
from loadbay.functions.text import quoted
from loadbay.operators.cells import unpivot_columns, with_column_names

CAST_FAILURES_COLUMN = "_misfits"

# Integers must fit in 64 bits and have no leading zeros, which a numeric cast would drop.
_INTEGER_DIGITS = 18
_INTEGER = f"-?(?:0|[1-9][0-9]{{0,{_INTEGER_DIGITS - 1}}})"
_MAX_DECIMAL_DIGITS = 38


def infer_column_types(df: DataFrame, min_match_percent: int = 95) -> DataFrame:
    """Count integer, decimal, date and other text values per column, and infer its ``best_type``.

    ``best_type`` is the narrowest type matching at least ``min_match_percent`` of the non-null
    values. ``decimal_places`` is the maximum scale among the column's decimal values.
    """
    register_casts(df.sparkSession)
    value_type = expr(rf"""CASE WHEN value IS NULL THEN NULL
                  WHEN value RLIKE r'^{_INTEGER}\z' THEN 'integer'
                  WHEN value RLIKE r'^{_INTEGER}[.][0-9]+\z' THEN 'decimal'
                  WHEN strict_date(value) IS NOT NULL THEN 'date'
                  ELSE 'text' END""")
    type_names = ("integer", "decimal", "date", "text")
    scale_sql = "length(substring_index(value, '.', -1))"
    type_counts = (
        unpivot_columns(df)
        .withColumn("class", value_type)
        .groupBy("column_no")
        .agg(
            *(
                expr(f"count_if(class = '{name}') AS {name}_count")
                for name in type_names
            ),
            expr(f"greatest({min_match_percent} * count(class), 1) AS needed"),
            expr(f"max(if(class = 'decimal', {scale_sql}, 0)) AS decimal_places"),
        )
    )
    best_type = expr("""CASE WHEN 100 * integer_count >= needed THEN 'bigint'
                WHEN 100 * (integer_count + decimal_count) >= needed THEN 'decimal'
                WHEN 100 * date_count >= needed THEN 'date'
                ELSE 'string' END""")
    return with_column_names(
        type_counts.withColumn("best_type", best_type).drop("needed"), df
    )


def apply_inferred_types(df: DataFrame, min_match_percent: int = 95) -> DataFrame:
    """Cast every column to its inferred type without losing data.

    A value that fails to cast becomes null. Its original text is preserved in the added
    ``_misfits`` column, a JSON object keyed by column name that is null for rows with no failures.
    """
    inferred_types = (
        infer_column_types(df, min_match_percent)
        .filter("best_type != 'string'")
        .take(len(df.columns))
    )
    casts = {
        row.column_name: expr(
            _build_cast_sql(quoted(row.column_name), row.best_type, row.decimal_places)
        )
        for row in inferred_types
    }
    if not casts:
        return df.withColumn(CAST_FAILURES_COLUMN, lit(None).cast("string"))
    cast_cols = [name for name in df.columns if name in casts]
    typed_df = df.withColumn(
        CAST_FAILURES_COLUMN, struct(*map(quoted, cast_cols))
    ).withColumns(casts)
    failures = [
        when(isnull(quoted(name)), col(CAST_FAILURES_COLUMN)[name]).alias(name)
        for name in cast_cols
    ]
    failures_json = to_json(struct(*failures), {"ignoreNullFields": "true"})
    return typed_df.withColumn(
        CAST_FAILURES_COLUMN, when(coalesce(*failures).isNotNull(), failures_json)
    )


def _build_cast_sql(column: str, target_type: str, decimal_places: int) -> str:
    """Build a SQL expression that casts values losslessly, or returns null where it cannot."""
    if target_type == "date":
        return f"strict_date({column})"
    pattern, sql_type = _INTEGER, "BIGINT"
    if target_type == "decimal":
        scale = min(decimal_places, _MAX_DECIMAL_DIGITS - _INTEGER_DIGITS)
        pattern = f"{_INTEGER}(?:[.][0-9]{{1,{scale}}})?"
        sql_type = f"DECIMAL({_INTEGER_DIGITS + scale}, {scale})"
    return rf"CASE WHEN {column} RLIKE r'^{pattern}\z' THEN try_cast({column} AS {sql_type}) END"
