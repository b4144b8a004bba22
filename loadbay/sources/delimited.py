"""Read delimited text files, parsing each file with its own header.

Spark's CSV source applies one file's header to all files by position, and can't skip leading banner
lines. This reader finds each file's header first, then splits the lines and maps fields to columns
by name in a single pass, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, spark_partition_id

from loadbay.functions.fields import split_fields
from loadbay.functions.names import named_header, positional_names
from loadbay.functions.text import prevent_filter_pushdown, has_text, quoted
from loadbay.operators.joins import join_lookup
from loadbay.parallel import repartition_lines
from loadbay.settings import DelimitedSource
from loadbay.sources.charsets import get_codec_name, decode_line
from loadbay.sources.extract import Extract
from loadbay.sources.heads import is_data_line
from loadbay.sources.layouts import FileLayouts
from loadbay.storage import materialise


def read_delimited(
    lines_df: DataFrame,
    source: DelimitedSource,
    files_df: DataFrame | None = None,
    heads: DataFrame | None = None,
) -> Extract:
    """Parse each non-blank data line into a row of string columns.

    Empty fields, missing fields and columns absent from a file are null. Rows also include
    ``_line_text``, ``_field_count``, ``_header_text`` and ``_header_width``.

    ``files_df``, with one row per file_id, selects the files to read. Its other columns are added
    to the output with an underscore prefix; they are joined to the headers to avoid an extra join
    on the lines. If ``heads`` from a file scan is given, headers are taken from it instead of
    being searched for in the lines.
    """
    if heads is None:
        headers_df = file_headers(lines_df, source)
        is_data = expr(
            "line_no > header_no" if source.has_header else "line_no >= header_no"
        )
    else:
        headers_df = _parse_headers(heads.filter("first_record IS NOT NULL"), source)
        is_data = is_data_line()
    headers_df = headers_df.selectExpr(
        "* EXCEPT (labels)", "size(names) AS header_width"
    )
    metadata_columns = [
        "file_id",
        "line_no",
        "line_text",
        "header_text",
        "header_width",
    ]
    if files_df is not None:
        headers_df = headers_df.join(files_df, "file_id")
        metadata_columns += [name for name in files_df.columns if name != "file_id"]
    layouts = FileLayouts(headers_df)
    raw_text = col("line_text")
    records_df = layouts.attach(repartition_lines(lines_df).filter(has_text(raw_text)))
    if source.has_header or source.skip_lines:
        records_df = records_df.filter(is_data)
    decoded_text = decode_line(raw_text, source.encoding)
    text_to_split = (
        raw_text if get_codec_name(source.encoding) == "utf-8" else decoded_text
    )
    parsed_df = (
        records_df.withColumn(
            "fields",
            prevent_filter_pushdown(split_fields(text_to_split, source.separator)),
        )
        .withColumn("line_text", decoded_text)
        .selectExpr(
            *(f"{quoted(name)} AS {quoted('_' + name)}" for name in metadata_columns),
            "size(fields) AS _field_count",
            *(
                f"nullif(get(fields, get(places, {column_index})), '') AS {quoted(name)}"
                for column_index, name in enumerate(layouts.columns)
            ),
        )
    )
    return Extract(parsed_df, layouts.columns, layouts.per_file)


def file_headers(lines_df: DataFrame, source: DelimitedSource) -> DataFrame:
    """Find and parse each file's header, the first non-blank line after the skipped lines.

    Returns file_id, header_no, header_text, the header's fields as ``labels``, and the column
    ``names``. Files with no such line are omitted.
    """
    header_numbers_df = materialise(
        header_numbers(lines_df, source.skip_lines or 0), "header-numbers"
    )
    header_lines_df = join_lookup(lines_df, header_numbers_df, "file_id").filter(
        "line_no = header_no"
    )
    return _parse_headers(
        header_lines_df.selectExpr("file_id", "header_no", "line_text AS first_record"),
        source,
    )


def header_numbers(lines_df: DataFrame, banner: int) -> DataFrame:
    """Return each file's header_no, skipping ``banner`` lines. No text is sorted or shuffled."""
    candidates_df = lines_df.select(
        "file_id", "line_no", has_text(col("line_text")).alias("filled")
    )
    if banner:
        # Banner and header are among the first banner + 1 blank and banner + 1 non-blank lines.
        candidates_df = _with_line_position(
            get_leading_lines(candidates_df, banner + 1, "filled")
        )
        candidates_df = candidates_df.filter(f"place > {banner}")
    return (
        candidates_df.filter("filled")
        .groupBy("file_id")
        .agg(F.min("line_no").alias("header_no"))
    )


def _parse_headers(files_df: DataFrame, source: DelimitedSource) -> DataFrame:
    """Parse each file's raw first_record into header_text, labels and names."""
    to_column_names = named_header if source.has_header else positional_names
    header_text = decode_line(col("first_record").cast("string"), source.encoding)
    return (
        files_df.withColumn("header_text", header_text)
        .drop("first_record")
        .withColumn("labels", split_fields(col("header_text"), source.separator))
        .withColumn("names", to_column_names(col("labels")))
    )


def get_leading_lines(
    lines_df: DataFrame, limit: int, *group_columns: str
) -> DataFrame:
    """Return the first ``limit`` lines per file and ``group_columns``, with their rank as ``place``.

    Spark's window group limit optimisation applies the limit in each task before the shuffle, so
    the amount shuffled doesn't depend on file size. It only covers small limits, so for larger
    ones the lines are first ranked and filtered per input partition.
    """
    if limit > int(
        lines_df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = _with_line_position(
            lines_df.withColumn("task", spark_partition_id()), "task", *group_columns
        )
        lines_df = ranked_df.filter(f"place <= {limit}").drop("task")
    return _with_line_position(lines_df, *group_columns).filter(f"place <= {limit}")


def _with_line_position(lines_df: DataFrame, *group_columns: str) -> DataFrame:
    window = Window.partitionBy("file_id", *group_columns).orderBy("line_no")
    return lines_df.withColumn("place", row_number().over(window))
