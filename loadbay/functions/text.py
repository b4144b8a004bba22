"""Whitespace handling for source data, and helpers for building expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, spark_partition_id, when

# Whitespace is any character up to U+0020: spaces, tabs and control characters.
# A no-break space is not treated as whitespace.
WHITESPACE_CHARS = "".join(chr(code) for code in range(0x21))


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITESPACE_CHARS))


def has_text(text: Column) -> Column:
    """Check for any non-whitespace character; usually short-circuits on the first byte."""
    return (text >= "!") | text.rlike(r"[^\x00-\x20]")


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def prevent_filter_pushdown(expr: Column) -> Column:
    """Prevent Spark from inlining an expensive expression into every filter that references it.

    Filters are only pushed through deterministic projections, so this wraps the expression in a
    nondeterministic condition that is always true.
    """
    return when(spark_partition_id() >= 0, expr)
