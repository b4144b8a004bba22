"""Parse fixed-width text with a single projection over the lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadbay.functions.fields import split_fixed_width
from loadbay.operators.joins import join_lookup
from loadbay.settings import FixedWidthSource
from loadbay.sources.charsets import decode_line
from loadbay.sources.delimited import get_leading_lines
from loadbay.sources.extract import Extract
from loadbay.sources.heads import is_data_line
from loadbay.storage import materialise


def read_fixed_width(
    lines_df: DataFrame, source: FixedWidthSource, heads: DataFrame | None = None
) -> Extract:
    """Parse each line, including blank lines, into a row of trimmed, non-null strings.

    Passing the ``heads`` of scanned files avoids searching the lines for the end of the banner.
    """
    if source.skip_lines and heads is not None:
        lines_df = join_lookup(lines_df, heads.drop("first_record"), "file_id").filter(
            is_data_line()
        )
    else:
        lines_df = skip_banner_lines(lines_df, source.skip_lines or 0)
    lineage_columns = [
        col("file_id").alias("_file_id"),
        col("line_no").alias("_line_no"),
    ]
    records_df = lines_df.withColumn(
        "record", decode_line(col("line_text"), source.encoding)
    )
    parsed_df = records_df.select(
        *lineage_columns, *split_fixed_width(col("record"), source.columns)
    )
    return Extract(parsed_df, parsed_df.columns[len(lineage_columns) :])


def skip_banner_lines(lines_df: DataFrame, skip_lines: int) -> DataFrame:
    """Drop the first ``skip_lines`` lines of each file."""
    if not skip_lines:
        return lines_df
    banners_by_file = get_leading_lines(
        lines_df.select("file_id", "line_no"), skip_lines
    ).groupBy("file_id")
    banner_ends_df = materialise(
        banners_by_file.agg(F.max("line_no").alias("banner_end")), "banners"
    )
    return (
        join_lookup(lines_df, banner_ends_df, "file_id")
        .filter("line_no > banner_end")
        .drop("banner_end")
    )
