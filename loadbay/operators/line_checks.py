"""Data quality checks for lines and files that a load would silently pad, truncate or corrupt."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    max_by,
    substr,
    when,
    zeroifnull,
)

from loadbay.functions.text import has_text, quoted
from loadbay.sources.charsets import UNREADABLE_VERDICTS, decode_files
from loadbay.sources.extract import Extract, select_or_null


def ragged_reason() -> Column:
    """Return the reason a delimited row doesn't match its header, or null if the row is valid."""
    return expr("""CASE WHEN _line_text = _header_text THEN 'header_copy'
                WHEN _field_count < _header_width THEN 'short'
                WHEN _field_count > _header_width THEN 'long' END""")


def split_ragged_rows(extract: Extract) -> tuple[DataFrame, DataFrame]:
    """Split a delimited extract into valid rows and malformed lines.

    A line is malformed if it repeats the header or has fewer or more fields than the header.
    """
    flagged_df = extract.rows.withColumn("_reason", ragged_reason())
    malformed_df = flagged_df.filter("_reason IS NOT NULL").selectExpr(
        "_file_id AS file_id",
        "_line_no AS line_no",
        "_reason AS reason",
        "_header_width AS expected_fields",
        "_field_count AS found_fields",
        "_line_text AS line_text",
    )
    return (
        select_or_null(flagged_df.filter("_reason IS NULL"), extract.columns),
        malformed_df,
    )


def audit_line_lengths(lines_df: DataFrame, record_width: int) -> DataFrame:
    """Count each file's blank, short, exact, long and truncated lines for a fixed-width layout."""
    line_text = col("line_text")
    line_stats_df = lines_df.select(
        "file_id",
        length(line_text).alias("length"),
        has_text(line_text).alias("filled"),
        has_text(substr(line_text, lit(record_width + 1))).alias("loses_text"),
    )
    return line_stats_df.groupBy("file_id").agg(
        expr("count(*) AS line_count"),
        expr("count_if(NOT filled) AS blank_count"),
        expr(f"count_if(filled AND length < {record_width}) AS short_count"),
        expr(f"count_if(filled AND length = {record_width}) AS exact_count"),
        expr(f"count_if(filled AND length > {record_width}) AS long_count"),
        expr("count_if(loses_text) AS lost_text_count"),
        expr("max(length) AS max_length"),
    )


@dataclass(frozen=True)
class ControlLayout:
    """The columns of a fixed-width extract that hold the record type and the control totals."""

    record_type: str
    amount: str
    stated_count: str
    stated_total: str
    detail_type: str = "D"
    trailer_type: str = "T"


def check_control_totals(extract: Extract, layout: ControlLayout) -> DataFrame:
    """Reconcile each file's detail records with the count and total in its last trailer."""

    def parse_bigint(col_name: str) -> Column:
        text = col(quoted(col_name))
        return when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))

    record_type = col(quoted(layout.record_type))
    is_detail = record_type == layout.detail_type
    is_trailer = record_type == layout.trailer_type
    trailer_line_no = when(is_trailer, col("_line_no"))
    totals_df = extract.rows.groupBy(col("_file_id").alias("file_id")).agg(
        count_if(is_detail).alias("detail_count"),
        zeroifnull(F.sum(when(is_detail, parse_bigint(layout.amount)))).alias(
            "detail_total"
        ),
        count(trailer_line_no).alias("trailer_count"),
        max_by(parse_bigint(layout.stated_count), trailer_line_no).alias(
            "stated_count"
        ),
        max_by(parse_bigint(layout.stated_total), trailer_line_no).alias(
            "stated_total"
        ),
    )
    verdict = expr("""CASE WHEN trailer_count = 0 THEN 'no_trailer'
                WHEN trailer_count > 1 THEN 'many_trailers'
                WHEN stated_count IS DISTINCT FROM detail_count THEN 'count_differs'
                WHEN stated_total IS DISTINCT FROM detail_total THEN 'total_differs'
                ELSE 'ok' END""")
    return totals_df.withColumn("verdict", verdict)


def audit_charsets(files_df: DataFrame) -> DataFrame:
    """Validate each whole file against its declared charset and count lines with decode errors."""
    has_decode_error = col("line_text").contains("\N{REPLACEMENT CHARACTER}")
    counts_df = (
        decode_files(files_df)
        .select("file_id", "verdict", has_decode_error.alias("damaged"))
        .groupBy("file_id")
        .agg(
            F.max("verdict").alias("verdict"),
            count("damaged").alias("line_count"),
            count_if("damaged").alias("damaged_line_count"),
        )
    )
    is_readable = ~col("verdict").isin(*UNREADABLE_VERDICTS)
    count_cols = ("line_count", "damaged_line_count")
    return counts_df.withColumns(
        {name: when(is_readable, col(name)) for name in count_cols}
    )
