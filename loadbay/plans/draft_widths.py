"""Infer the column boundaries of fixed-width lines.

Spark aggregates all lines into one row of statistics per character position. Boundaries are then
derived from those rows: around dates, where text follows spaces, and where letters follow digits.
The columns extend to the end of the longest line, so loading with them truncates nothing.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    length,
    lit,
    regexp_replace,
    rtrim,
    size,
    substring,
)

from loadbay.functions.text import WHITESPACE_CHARS, has_text
from loadbay.plans.draft_banner import infer_banner_length
from loadbay.sources.fixed_width import skip_banner_lines
from loadbay.storage import materialise

_COMPACT_DATE = "(?:19|20|99)[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])"
_DATE_WIDTH = 8

# A line's mask maps letters to A, control characters to spaces, the first digit of a date to D and
# other digits to 9.
_MASK_REPLACEMENTS = (
    (r"\p{L}", "A"),
    (r"[\x00-\x1F]", " "),
    (f"(?={_COMPACT_DATE}).", "D"),
    ("[0-8]", "9"),
)

# SQL predicates on the current (``here``) and previous (``before``) character of a mask.
_POSITION_FEATURES = {
    "filled": "here != ' '",
    "digit": "here IN ('9', 'D')",
    "opens": "before = ' ' AND here != ' '",
    "date": "here = 'D'",
    "digit_letter": "before IN ('9', 'D') AND here = 'A'",
    "inside_number": "before IN ('9', 'D', '-', '.', ',') AND here IN ('9', 'D', '.', ',')",
}

# A position is classified as digit or non-digit text if at least _FIRM of the lines have that class
# there. A line is a record if it matches at least _RECORD_AGREEMENT of the positions in each class.
_FIRM, _RECORD_AGREEMENT = 0.8, 0.7

# A position is sparse if it is populated in less than this fraction of lines.
_RARE_THRESHOLD = 0.05

# Treat the first character as a record type if at least these fractions of files, respectively,
# start and end with a line whose first character differs from the most common one.
_HEADED_FILES, _TRAILED_FILES = 0.9, 0.5


def infer_layout(lines: DataFrame) -> tuple[list[int], int, float]:
    """Return column widths, banner length and the fraction of non-blank lines that are records."""
    detail_type = _detect_detail_record_type(lines.filter(has_text(col("line_text"))))
    masks = _count_line_masks(lines, detail_type)
    position_stats = _compute_position_frequencies(masks)
    file_stats = masks.withColumn("fits", _is_record(position_stats)).groupBy("file_id")
    file_stats = file_stats.agg(
        expr("min(if(fits, start, NULL)) AS start"),
        expr("sum(if(fits, count, 0)) AS record_count"),
        expr("sum(count) AS line_count"),
    )
    file_stats = materialise(file_stats, "record-starts")
    [fit] = file_stats.selectExpr("sum(record_count) / sum(line_count)").first()
    # With record types, the line before the first detail record is a header, not a banner line.
    banner_length = max(
        infer_banner_length(lines, file_stats.dropna()) - bool(detail_type), 0
    )
    if banner_length:
        position_stats = _compute_position_frequencies(
            _count_line_masks(skip_banner_lines(lines, banner_length), detail_type)
        )
    max_line_length = F.max(length(rtrim("line_text", lit(WHITESPACE_CHARS))))
    [record_width] = (
        skip_banner_lines(lines, banner_length).agg(max_line_length).first()
    )
    boundaries = (
        _find_column_starts(position_stats)
        | {0, record_width}
        | ({1} if detail_type else set())
    )
    return (
        [end - start for start, end in pairwise(sorted(boundaries))],
        banner_length,
        fit,
    )


def _count_line_masks(lines: DataFrame, detail_type: str | None) -> DataFrame:
    """Group non-blank lines by file and ``mask``, with their ``count`` and first line ``start``."""
    text = mask = col("line_text")
    for pattern, replacement in _MASK_REPLACEMENTS:
        mask = regexp_replace(mask, pattern, replacement)
    is_detail = text.startswith(detail_type or "").alias("is_detail")
    grouped = lines.filter(has_text(text)).groupBy(
        "file_id", rtrim(mask).alias("mask"), is_detail
    )
    return materialise(
        grouped.agg(expr("count(*) count"), expr("min(line_no) start")), "masks"
    )


def _detect_detail_record_type(lines: DataFrame) -> str | None:
    """Return the leading character that separates detail from header and trailer records, if any."""
    line_types_df = lines.selectExpr("file_id", "line_no", "left(line_text, 1) AS type")
    modal_type, modal_count = (
        line_types_df.groupBy("type").count().orderBy(desc("count"), "type").first()
    )
    file_stats = (
        line_types_df.withColumn("is_other", (col("type") != modal_type).cast("int"))
        .groupBy("file_id")
        .agg(
            expr("min_by(is_other, line_no) AS is_headed"),
            expr("max_by(is_other, line_no) AS is_trailed"),
            expr("count(*) AS lines"),
        )
    )
    totals_df = file_stats.selectExpr("avg(is_headed)", "avg(is_trailed)", "sum(lines)")
    header_ratio, trailer_ratio, line_count = totals_df.first()
    has_header_and_trailer = (
        header_ratio >= _HEADED_FILES and trailer_ratio >= _TRAILED_FILES
    )
    return (
        modal_type if has_header_and_trailer and modal_count > line_count / 2 else None
    )


def _compute_position_frequencies(masks: DataFrame) -> list[Row]:
    """Return the fraction of detail lines with each feature, per character position (``place``)."""
    detail_masks_df = (
        masks.filter("is_detail").groupBy("mask").agg(F.sum("count").alias("count"))
    )
    [line_count] = detail_masks_df.selectExpr("sum(count)").first()
    frequency_exprs = [
        expr(f"sum(if({condition}, count, 0)) / {line_count or 1} AS {feature}")
        for feature, condition in _POSITION_FEATURES.items()
    ]
    return sorted(
        detail_masks_df.selectExpr("count", "split(mask, '') AS chars")
        .selectExpr("*", "posexplode(chars) AS (place, here)")
        .selectExpr(
            "count", "place", "here", "coalesce(get(chars, place - 1), ' ') AS before"
        )
        .groupBy("place")
        .agg(*frequency_exprs)
        .collect()
    )


def _is_record(position_stats: list[Row]) -> Column:
    """Check whether a detail line's ``mask`` has digits and other text in the expected positions."""
    digit_positions = [row.place for row in position_stats if row.digit >= _FIRM]
    text_positions = [
        row.place for row in position_stats if row.filled - row.digit >= _FIRM
    ]

    def matches_positions(positions: list[int], pattern: str) -> Column:
        expected = lit(positions).cast("array<int>")
        matched = F.filter(
            expected, lambda pos: substring("mask", pos + 1, 1).rlike(pattern)
        )
        return size(matched) >= _RECORD_AGREEMENT * len(positions)

    return (
        col("is_detail")
        & matches_positions(digit_positions, "[9D]")
        & matches_positions(text_positions, "[^9D ]")
    )


def _find_column_starts(position_stats: list[Row]) -> set[int]:
    starts = _find_date_boundaries(position_stats)
    in_sparse_column = False
    for previous, current in pairwise(position_stats):
        if 0 < current.filled < _RARE_THRESHOLD:
            # Sparse text is weak evidence, so start a column only where another has clearly ended.
            if not in_sparse_column and (
                previous.filled == 0 or previous.filled >= _FIRM
            ):
                starts.add(current.place)
            in_sparse_column |= current.place in starts
        elif (
            current.filled
            and current.opens + current.digit_letter >= _FIRM * current.filled
        ):
            # A right-aligned numeric column starts at the first character of its longest values.
            start, in_sparse_column = current.place, False
            while position_stats[start].inside_number > 0.001 and start not in starts:
                start -= 1
            starts.add(start)
    return starts


def _find_date_boundaries(position_stats: list[Row]) -> set[int]:
    """Return the start and end of each likely date column, keeping the most frequent on overlap."""
    boundaries, date_positions = set(), set()
    for row in sorted(position_stats, key=lambda stats: -stats.date):
        span = range(row.place, row.place + _DATE_WIDTH)
        if row.date >= max(0.05, 0.7 * row.filled) and date_positions.isdisjoint(span):
            boundaries |= {span.start, min(span.stop, len(position_stats))}
            date_positions.update(span)
    return boundaries
