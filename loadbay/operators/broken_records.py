"""Repair records split across lines by line breaks inside quoted fields.

A line-based load truncates the field and parses the remaining lines as malformed rows. Spark's
``multiLine`` option avoids that, but it reads each file in a single task and lets one unmatched
quote consume the following lines. Here a quoted field spans lines only if the next quote in the
file closes a field. Only lines that open or close a quote need to be sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from loadbay.functions.fields import (
    closes_quoted_field,
    ends_inside_quotes,
    has_unescaped_quote,
)
from loadbay.operators.joins import broadcast_if_small
from loadbay.operators.ordering import with_row_number
from loadbay.sources.batches import to_record_batches, per_file_schema, iter_rows
from loadbay.storage import materialise


def find_broken_records(lines: DataFrame, delimiter: str) -> DataFrame:
    """Return the file_id, ``line_nos`` and space-joined ``record`` of each multiline record."""
    links = materialise(
        _with_intermediate_lines(_links(lines, delimiter), lines), "quote-links"
    )
    # Group consecutive links into chains, since a link's validity depends on the links before it.
    link_struct = struct("start", "stop", "head", "between", "tail")
    chains = (
        with_row_number(links, "file_id", ["turn"], "link_no")
        .groupBy("file_id", col("turn") - col("link_no"))
        .agg(sort_array(collect_list(link_struct)).alias("links"))
    )
    schema = per_file_schema(lines, "line_nos array<bigint>, record string")

    def assemble_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (file_id, list(record_lines), " ".join(record_lines.values()))
            for file_id, chain in iter_rows(batches)
            for record_lines in _assemble_records(chain)
        )
        return to_record_batches(records, schema)

    return chains.select("file_id", "links").mapInArrow(assemble_batches, schema)


def repair_broken_records(lines: DataFrame, delimiter: str) -> DataFrame:
    """Merge each multiline record into its first line and drop its continuation lines."""
    broken = materialise(find_broken_records(lines, delimiter), "broken-records")
    broken_line_keys = broadcast_if_small(
        broken.selectExpr("file_id", "explode(line_nos) AS line_no")
    )
    repaired = broken.selectExpr(
        "file_id", "line_nos[0] AS line_no", "record AS line_text"
    )
    return lines.join(
        broken_line_keys, ["file_id", "line_no"], "left_anti"
    ).unionByName(repaired)


def _links(lines: DataFrame, delimiter: str) -> DataFrame:
    """Link each line that may leave a quote open to the next boundary line, if it may close it."""
    text = col("line_text")
    closes_quote = closes_quoted_field(text, delimiter)
    boundary_lines = lines.filter(text.contains('"')).withColumns(
        {
            "opens": ends_inside_quotes(text, delimiter),
            "closes": closes_quote,
            "reopens": closes_quote
            & ends_inside_quotes(concat(lit('"'), text), delimiter),
        }
    )
    boundary_lines = materialise(
        boundary_lines.filter("opens OR closes"), "quote-marks"
    )
    boundary_lines = with_row_number(boundary_lines, "file_id", ["line_no"], "turn")
    opening_lines = boundary_lines.filter("opens OR reopens").selectExpr(
        "file_id",
        "turn + 1 AS turn",
        "line_no AS start",
        "struct(line_text, opens, reopens) head",
    )
    closing_lines = boundary_lines.filter("closes").selectExpr(
        "file_id", "turn", "line_no AS stop", "line_text tail"
    )
    return materialise(
        opening_lines.join(closing_lines, ["file_id", "turn"]), "quote-pairs"
    )


def _with_intermediate_lines(links: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the lines ``between`` each link's endpoints, dropping links interrupted by another quote.

    Line numbers may have arbitrarily large gaps. To turn the range join into an equi-join, each
    link is assigned to the one or two bins it overlaps. The bin size is the smallest power of 16
    that covers the link's span.
    """
    non_adjacent_links = links.filter("stop - start > 1").selectExpr(
        "file_id", "start", "stop", "least(4 * length(hex(stop - start)), 63) AS bits"
    )
    bin_bits = lit(
        [bits for (bits,) in non_adjacent_links.select("bits").distinct().collect()]
    ).cast("array<int>")
    binned_links = non_adjacent_links.selectExpr(
        "*", "explode(sequence(shiftright(start, bits), shiftright(stop, bits))) AS bin"
    )
    inner_lines = (
        lines.withColumn("bits", explode(bin_bits))
        .withColumn("bin", expr("shiftright(line_no, bits)"))
        .join(broadcast_if_small(binned_links), ["file_id", "bits", "bin"])
        .filter("line_no > start AND line_no < stop")
    )
    inner_lines = materialise(inner_lines, "lines-between")
    lines_with_quote = inner_lines.filter(has_unescaped_quote(col("line_text")))
    invalid_links = lines_with_quote.select("file_id", "start").distinct()
    lines_per_link = (
        inner_lines.join(invalid_links, ["file_id", "start"], "left_anti")
        .groupBy("file_id", "start")
        .agg(expr("sort_array(collect_list(struct(line_no, line_text))) AS between"))
    )
    valid_links = links.join(invalid_links, ["file_id", "start"], "left_anti")
    return valid_links.join(lines_per_link, ["file_id", "start"], "left")


def _assemble_records(chain: list[dict]) -> list[dict[int, str]]:
    """Assemble a chain of links into records, each a mapping of line number to text."""
    records: list[dict[int, str]] = []
    for link in chain:
        is_continuation = bool(records) and link["start"] in records[-1]
        if not link["head"]["reopens" if is_continuation else "opens"]:
            continue
        if not is_continuation:
            records.append({link["start"]: link["head"]["line_text"]})
        records[-1] |= {
            line["line_no"]: line["line_text"] for line in link["between"] or ()
        }
        records[-1][link["stop"]] = link["tail"]
    return records
