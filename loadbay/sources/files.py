"""Scan files, directories and globs into the two input schemas used by the readers.

*Lines* are (file_id, line_no, line_text): line_no orders a file's lines and may have gaps.
*Whole files* are (file_id, file_name, file_bytes). For scanned files, file_id is the file's URI.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, when, xxhash64
from pyspark.sql.types import LongType

from loadbay.storage import count_input_files, list_input_files

# Maximum number of explicit file paths passed to a single scan.
FILES_PER_BATCH = 100_000

FILE_ID_EXPR = "_metadata.file_path AS file_id"
WHOLE_FILE_COLUMNS = (
    FILE_ID_EXPR,
    "_metadata.file_name AS file_name",
    "content AS file_bytes",
)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the file_id of every non-empty file without opening any files."""
    return _scan(spark, paths, "binaryFile").selectExpr(FILE_ID_EXPR)


def get_batch_paths(files_df: DataFrame) -> list[str]:
    """Return glob-escaped paths that match exactly the files in one batch."""
    uris = files_df.select("file_id").collect()
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for (uri,) in uris]


def scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the raw lines of text files. Large files are split into blocks and read in parallel."""
    return scan_blocks(spark, paths).drop("block_base")


def scan_blocks(
    spark: SparkSession, paths: Sequence[str], without: Sequence[str] = ()
) -> DataFrame:
    """Read lines with their block's ``block_base``; file_ids in ``without`` are never opened.

    line_no is the base (a byte offset) plus the line's position in the block. A block has no more
    lines than bytes, so line_no increases through the file. Spark has no expression for position
    within a block, so a UDF computes it when needed. Only one integer per line is sent to Python;
    the text stays in the JVM.
    """
    blocks_df = _scan(spark, paths, "text").selectExpr(
        FILE_ID_EXPR, "_metadata.file_block_start", "value"
    )
    if without:
        blocks_df = blocks_df.filter(~col("file_id").isin(*without))
    block_start = col("file_block_start")
    row_number_udf = arrow_udf(_number_rows_in_runs, LongType()).asNondeterministic()
    # A line that starts exactly on a block boundary belongs to the previous block.
    block_base = when(block_start > 0, block_start + 1).otherwise(0)
    return blocks_df.select(
        "file_id",
        (block_base + row_number_udf(xxhash64("file_id", block_start))).alias(
            "line_no"
        ),
        col("value").alias("line_text"),
        block_base.alias("block_base"),
    )


def scan_whole_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the binary content of each file, including empty files."""
    scan_df = _scan(spark, paths, "binaryFile")
    return scan_df.selectExpr(*WHOLE_FILE_COLUMNS).union(_find_empty_files(scan_df))


def scan_empty_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return only the empty files, in the whole-file schema, without opening any files."""
    return _find_empty_files(_scan(spark, paths, "binaryFile"))


def _find_empty_files(scan_df: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists as inputs but returns no rows for."""
    if scan_df.count() == count_input_files(scan_df):
        return scan_df.selectExpr(*WHOLE_FILE_COLUMNS).limit(0)
    # Normalise the URIs: the listing uses file:///a while the scan uses file:/a.
    join_condition = expr("replace(uri, ':///', ':/') = replace(file_id, ':///', ':/')")
    empty_files_df = list_input_files(scan_df).join(
        scan_df.selectExpr(FILE_ID_EXPR), join_condition, "left_anti"
    )
    return empty_files_df.selectExpr(
        "uri AS file_id",
        "substring_index(uri, '/', -1) AS file_name",
        "X'' AS file_bytes",
    )


def _scan(spark: SparkSession, paths: Sequence[str], file_format: str) -> DataFrame:
    return spark.read.load(list(paths), file_format, recursiveFileLookup=True)


def _number_rows_in_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Number rows from 1 within each run of equal keys, continuing across a task's batches."""
    last_key, last_row_number = None, 0
    for batch in batches:
        keys = batch.to_numpy()
        index = np.arange(len(batch))
        run_start = np.maximum.accumulate(np.where(keys != np.roll(keys, 1), index, 0))
        row_numbers = index - run_start + 1
        if keys[0] == last_key:
            row_numbers[run_start == 0] += last_row_number
        last_key = keys[-1]
        last_row_number = row_numbers[-1]
        yield pa.array(row_numbers)
