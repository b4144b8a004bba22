"""Dispatch a source and its inputs to the appropriate reader."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower

from loadbay.errors import LoadError
from loadbay.settings import (
    DEFAULT_ENCODING,
    DatabaseSource,
    DelimitedSource,
    FileSource,
    Source,
    TextSource,
    WorkbookSource,
)
from loadbay.sources.charsets import UNREADABLE_VERDICTS, decode_files, is_splittable
from loadbay.sources.database import Connection, read_database
from loadbay.sources.delimited import read_delimited
from loadbay.sources.extract import Extract
from loadbay.sources.files import (
    list_files,
    get_batch_paths,
    scan_blocks,
    scan_whole_files,
)
from loadbay.sources.fixed_width import read_fixed_width
from loadbay.sources.folders import with_partition_columns
from loadbay.sources.heads import INACCESSIBLE, read_heads
from loadbay.sources.workbooks import read_workbooks
from loadbay.storage import materialise

# Files, directories and globs; table names and queries; or a DataFrame of lines or whole files.
Inputs = Sequence[str] | DataFrame


def read_source(
    spark: SparkSession,
    source: Source,
    inputs: Inputs = (),
    connection: Connection | None = None,
) -> Extract:
    """Read all inputs of a source into a single extract with normalised column names."""
    if isinstance(inputs, str):
        inputs = [inputs]
    if isinstance(source, DatabaseSource):
        if isinstance(inputs, DataFrame):
            raise LoadError("a database source reads tables and queries, not files")
        return read_database(spark, source, inputs, connection)
    if isinstance(inputs, DataFrame):
        return read_deliveries(inputs, source)
    if not inputs:
        raise LoadError("a file source needs at least one path")
    files_df = list_files(spark, inputs)
    return with_partition_columns(
        _read_paths(inputs, files_df, source), files_df, inputs
    )


def read_files(files_df: DataFrame, source: FileSource) -> Extract:
    """Read one batch of listed files without opening any others."""
    num_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    return _read_paths(
        get_batch_paths(files_df), files_df.repartition(num_partitions), source
    )


def needs_whole_files(source: FileSource) -> bool:
    return isinstance(source, WorkbookSource) or not is_splittable(source.encoding)


def read_deliveries(deliveries_df: DataFrame, source: FileSource) -> Extract:
    """Read deliveries from a DataFrame of lines or whole files."""
    has_whole_files = "file_bytes" in deliveries_df.columns
    if isinstance(source, WorkbookSource):
        if not has_whole_files:
            raise LoadError("a workbook source reads whole files, not lines of text")
        return read_workbooks(deliveries_df, source)
    return (_read_whole_text_files if has_whole_files else _read_lines)(
        deliveries_df, source
    )


def _read_paths(
    paths: Sequence[str], files_df: DataFrame, source: FileSource
) -> Extract:
    """Read the heads of ``files_df``, the listing of ``paths``, then scan the non-corrupt files."""
    spark = files_df.sparkSession
    if needs_whole_files(source):
        return read_deliveries(scan_whole_files(spark, paths), source)
    is_delimited = isinstance(source, DelimitedSource)
    if not is_delimited and not source.skip_lines:
        files_df = files_df.filter(lower("file_id").endswith(".gz"))
        if files_df.isEmpty():
            return _read_lines(scan_blocks(spark, paths), source)
    heads = read_heads(
        files_df, source.skip_lines or 0, is_delimited and source.has_header
    )
    problems_df = heads.filter("problem IS NOT NULL").select("file_id", "problem")
    problems_by_file = dict(problems_df.collect())
    corrupt_file_ids = [
        file_id
        for file_id, problem in problems_by_file.items()
        if problem != INACCESSIBLE
    ]
    usable_heads = (
        None if INACCESSIBLE in problems_by_file.values() else heads.drop("problem")
    )
    extract = _read_lines(
        scan_blocks(spark, paths, without=corrupt_file_ids), source, usable_heads
    )
    unreadable_df = problems_df.filter(col("problem") != INACCESSIBLE)
    return replace(extract, unread=unreadable_df) if corrupt_file_ids else extract


def _read_whole_text_files(files_df: DataFrame, source: TextSource) -> Extract:
    """Decode and parse whole files; per-file charset_name and skip_lines override the source's."""
    file_skip_lines = (
        col("skip_lines") if "skip_lines" in files_df.columns else lit(None)
    )
    files_df = files_df.withColumn(
        "skip_lines", coalesce(file_skip_lines, lit(source.skip_lines or 0))
    )
    decoded_df = materialise(decode_files(files_df, source.encoding), "decoded")
    lines_df = decoded_df.filter("line_no > 0").drop("verdict")
    unreadable_df = decoded_df.filter(col("verdict").isin(*UNREADABLE_VERDICTS))
    extract = _read_lines(
        lines_df, replace(source, encoding=DEFAULT_ENCODING, skip_lines=None)
    )
    return replace(
        extract, unread=unreadable_df.selectExpr("file_id", "verdict AS problem")
    )


def _read_lines(
    lines_df: DataFrame, source: TextSource, heads: DataFrame | None = None
) -> Extract:
    reader = read_delimited if isinstance(source, DelimitedSource) else read_fixed_width
    return reader(lines_df, source, heads=heads)
