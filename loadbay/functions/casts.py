"""Strict string casts, registered as SQL functions for use in any target's SQL.

Spark's built-in casts are either lenient (``2024-1-5`` parses as a date, ``1e3`` as an amount) or
fail the whole load. These accept one exact format and return null for anything else. Spark
inlines them, so they use code generation like any built-in expression.
"""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession

# Function name -> (return type, regex for valid input, SQL expression that casts ``text``).
STRICT_CASTS = {
    "strict_date": (
        "DATE",
        "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
        "try_cast(text AS DATE)",
    ),
    "strict_compact_date": (
        "DATE",
        "(?!0000)[0-9]{8}",
        "try_cast(concat_ws('-', left(text, 4), substr(text, 5, 2), right(text, 2)) AS DATE)",
    ),
    "strict_cell_date": (
        "DATE",
        "[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
        "try_cast(concat_ws('-', substr(text, 7, 4), left(text, 5)) AS DATE)",
    ),
    "strict_amount": (
        "DECIMAL(12, 2)",
        "-?[0-9]{1,10}(?:[.][0-9]{1,2})?",
        "try_cast(text AS DECIMAL(12, 2))",
    ),
    "strict_count": (
        "INT",
        "[0-9]{1,9}",
        "try_cast(text AS INT)",
    ),
}

_REGISTRATION_LOCK = threading.Lock()


def register_casts(spark: SparkSession) -> None:
    """Register the strict casts as temporary SQL functions, skipping any that already exist."""
    with _REGISTRATION_LOCK:
        for name, (return_type, pattern, cast_expr) in STRICT_CASTS.items():
            if not spark.catalog.functionExists(name):
                spark.sql(
                    f"CREATE TEMPORARY FUNCTION {name}(text STRING) RETURNS {return_type} "
                    rf"RETURN CASE WHEN text RLIKE r'^{pattern}\z' THEN {cast_expr} END"
                )
