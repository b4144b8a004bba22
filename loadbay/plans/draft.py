"""Infer a draft definition for a new text feed from its raw lines.

Inference uses every line of every file rather than a sample. Spark aggregates the lines, and only
the summary statistics are collected to the driver.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    get,
    lit,
    octet_length,
    regexp_replace,
    replace,
    when,
    xxhash64,
)

from loadbay.functions.text import has_text
from loadbay.plans.definition_format import KIND_FIELD
from loadbay.plans.draft_banner import FILE_WEIGHT, infer_banner_length
from loadbay.plans.draft_widths import infer_layout
from loadbay.settings import DelimitedSource, FixedWidthSource, TableTarget, TextSource
from loadbay.storage import materialise, scratch_scope

# Candidate delimiters, in tie-breaking order.
DELIMITERS = ("||", "\t", "|", ";", ",", "~", "^", "\x01")

# Treat a feed as fixed-width if less than this fraction of lines has its file's modal field count.
MIN_DELIMITED_FIT = 0.6

# Consider "||" only if at least this fraction of the pipes in typical records occurs in pairs.
MIN_DOUBLE_PIPE_RATIO = 0.9


class InferredSource(NamedTuple):
    """An inferred source and the fraction of non-blank lines that match it."""

    source: TextSource
    fit: float

    def definition_json(self, target: TableTarget) -> str:
        """Serialise the source and ``target`` as a JSON definition, ready to run or edit."""
        source = self.source
        if isinstance(source, DelimitedSource):
            source_settings = {
                "delimiter": source.delimiter,
                "hasHeader": source.has_header,
            }
            source_settings |= (
                {"skipLines": source.skip_lines} if source.skip_lines else {}
            )
        else:
            columns = [{"name": name, "width": width} for name, width in source.columns]
            source_settings = {"columns": columns}
            source_settings |= (
                {"bannerLines": source.skip_lines} if source.skip_lines else {}
            )
        target_settings = {
            KIND_FIELD: target.KIND,
            "hiveDbName": target.database,
            "tableName": target.table,
            "hiveDir": target.directory,
        }
        return json.dumps(
            {
                "source": {KIND_FIELD: source.KIND, **source_settings},
                "target": target_settings,
            }
        )


def draft_source(lines: DataFrame) -> InferredSource | None:
    """Infer a feed's source settings from its lines, or return None if they are all blank."""
    non_blank_df = lines.filter(has_text(col("line_text")))
    with scratch_scope():
        modal_counts_df = materialise(
            _get_modal_field_counts(non_blank_df), "usual-records"
        )
        delimiter_stats_df = modal_counts_df.groupBy("delimiter").agg(
            expr("sum(if(fields > 1, record_count, 0)) / sum(line_count) AS fit"),
            expr("sum((fields - 1) * record_count) AS uses"),
        )
        candidates = {row.delimiter: row for row in delimiter_stats_df.collect()}
        if not candidates:
            return None
        if 2 * candidates["||"].uses < MIN_DOUBLE_PIPE_RATIO * candidates["|"].uses:
            del candidates["||"]
        best = max(
            (candidates[delim] for delim in DELIMITERS if delim in candidates),
            key=lambda row: row.fit,
        )
        if best.fit < MIN_DELIMITED_FIT:
            widths, banner_length, fit = infer_layout(lines)
            columns = tuple((f"c{index}", width) for index, width in enumerate(widths))
            return InferredSource(
                FixedWidthSource(columns, skip_lines=banner_length or None), fit
            )
        file_stats = modal_counts_df.filter(
            (col("delimiter") == best.delimiter) & (col("fields") > 1)
        )
        banner_length = infer_banner_length(lines, file_stats) or None
        source = DelimitedSource(
            best.delimiter, _has_header(lines, file_stats), skip_lines=banner_length
        )
        return InferredSource(source, best.fit)


def _get_modal_field_counts(lines: DataFrame) -> DataFrame:
    """Return the most common field count, ``fields``, for each file and candidate delimiter.

    Lines with that field count are treated as records. ``record_count`` counts them, out of the
    file's ``line_count``, and ``start`` is the line_no of the first. ``lacks_digits`` is true if at
    least half of the records contain digits and the first has at most half the average number.
    ``opener`` is the hash of the first record, and ``content`` is the combined hash of all records.
    """
    text = col("line_text")
    without_quoted = regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"', '""')
    line_stats_df = lines.select(
        "file_id",
        "line_no",
        when(text.contains('"'), without_quoted).otherwise(text).alias("bare"),
        expr("octet_length(regexp_replace(line_text, '[^0-9]+', '')) AS digits"),
        expr("xxhash64(line_text) AS hash"),
    )
    # Pre-aggregate lines with equal field counts so only the aggregates are exploded per delimiter.
    field_counts = array(
        *(_count_fields(col("bare"), delimiter) for delimiter in DELIMITERS)
    )
    pre_aggregated_df = line_stats_df.groupBy(
        "file_id", field_counts.alias("shape")
    ).agg(
        expr("count(*) AS record_count"),
        expr("min(line_no) AS start"),
        expr("min_by(digits, line_no) AS first_digits"),
        expr("sum(digits) AS digits"),
        expr("count_if(digits > 0) AS with_digits"),
        expr("min_by(hash, line_no) AS opener"),
        expr("bit_xor(hash) AS content"),
    )
    lacks_digits_sql = (
        "2 * sum(with_digits) >= sum(record_count) "
        "AND 2 * min_by(first_digits, start) <= sum(digits) / sum(record_count)"
    )
    # posexplode_outer stops Spark from inferring a filter that would recompute the field counts.
    by_field_count_df = (
        pre_aggregated_df.selectExpr(
            "*", "posexplode_outer(shape) AS (delimiter_no, fields)"
        )
        .groupBy("file_id", "delimiter_no", "fields")
        .agg(
            expr("sum(record_count) AS record_count"),
            expr("min(start) AS start"),
            expr(f"{lacks_digits_sql} AS lacks_digits"),
            expr("min_by(opener, start) AS opener"),
            expr("bit_xor(content) AS content"),
        )
    )
    delimiter = get(lit(list(DELIMITERS)), col("delimiter_no")).alias("delimiter")
    return (
        by_field_count_df.groupBy("file_id", "delimiter_no")
        .agg(
            expr(
                "max(struct(record_count, fields, start, lacks_digits, opener, content)) usual"
            ),
            expr("sum(record_count) AS line_count"),
        )
        .select("file_id", delimiter, "line_count", "usual.*")
    )


def _count_fields(text: Column, delimiter: str) -> Column:
    delimiter_bytes = octet_length(text) - octet_length(replace(text, lit(delimiter)))
    return (delimiter_bytes / len(delimiter)).cast("int") + 1


def _has_header(lines: DataFrame, file_stats: DataFrame) -> bool:
    """Detect a header row, defaulting to False so that no file loses its first data record.

    A header is detected if, in a weighted majority of files, the first record has far fewer digits
    than average, or if most distinct files start with the same record and it is rare elsewhere.
    """
    header_score_sql = f"sum(if(lacks_digits, 1, -1) * {FILE_WEIGHT})"
    header_score, distinct_file_count = file_stats.selectExpr(
        header_score_sql, "count(DISTINCT content)"
    ).first()
    if header_score > 0:
        return True
    first_record_counts_df = file_stats.groupBy("opener").agg(
        expr("count(DISTINCT content) AS distinct_files"), expr("count(*) AS files")
    )
    most_common = first_record_counts_df.orderBy(
        desc("distinct_files"), "opener"
    ).first()
    if most_common.distinct_files <= max(distinct_file_count / 2, 1):
        return False
    return (
        lines.filter(xxhash64("line_text") == most_common.opener).count()
        < 1.5 * most_common.files
    )
