"""Read only the head of each text file: its banner lines and its first record.

Spark's text source can't stop partway through a file, so tasks open the listed files directly.
"""

from __future__ import annotations

import bz2
import codecs
import gzip
import io
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from typing import BinaryIO
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from loadbay.sources.batches import to_record_batches, per_file_schema, iter_rows
from loadbay.storage import materialise

BROKEN_GZIP = "broken_gzip"

# Problem code for a file that only Spark can read, due to its file system or compression codec.
INACCESSIBLE = "out_of_reach"

_DECOMPRESSORS = {".gz": gzip.open, ".bz2": bz2.open}
_SPARK_ONLY_EXTENSIONS = (
    ".deflate",
    ".gzip",
    ".lz4",
    ".lzo",
    ".snappy",
    ".zst",
    ".zstd",
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def read_heads(files_df: DataFrame, skip_lines: int, has_header: bool) -> DataFrame:
    """Return each file's ``first_record`` after the banner, as raw bytes, and any ``problem``.

    ``dropped`` holds the byte offsets of the leading non-data lines: the banner and, with
    ``has_header``, every line up to and including the first record. Gzip files are also fully
    decompressed so that corrupt ones can be excluded entirely. If any file is ``INACCESSIBLE``,
    the result is incomplete.
    """
    schema = per_file_schema(
        files_df, "first_record binary, dropped array<bigint>, problem string"
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            _iter_heads(iter_rows(batches), skip_lines, has_header), schema
        )

    return materialise(
        files_df.select("file_id").mapInArrow(read_partition, schema), "heads"
    )


def is_data_line() -> Column:
    """Return a predicate for scanned lines that follow their file's ``dropped`` lines.

    The lines must already be joined to their file's head. line_no is at most the byte offset plus
    one, so comparing offsets handles all but the first few lines. For those, add the number of
    dropped lines in earlier blocks to the line's position in its own block.
    """
    prior_dropped_count = (
        "array_position(sort_array(array_append(dropped, block_base)), block_base) - 1"
    )
    return expr(
        "size(dropped) = 0 OR line_no > try_element_at(dropped, -1) + 1 "
        f"OR {prior_dropped_count} + line_no - block_base > size(dropped)"
    )


def _iter_heads(
    file_rows: Iterable[tuple[str]], skip_lines: int, has_header: bool
) -> Iterator[tuple]:
    """Yield the heads of one task's files, reporting at most one inaccessible file."""
    get_file_system = cache(lambda root: FileSystem.from_uri(root)[0])
    inaccessible_uri = None
    for (uri,) in file_rows:
        scheme, authority, path, _, _ = urlsplit(uri)
        if (extension := posixpath.splitext(path)[1].lower()) in _SPARK_ONLY_EXTENSIONS:
            inaccessible_uri = uri
            continue
        try:
            file_system = get_file_system(
                f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
            )
            with file_system.open_input_stream(
                unquote(path), compression=None
            ) as raw_stream:
                stream = _DECOMPRESSORS.get(extension, io.BufferedReader)(raw_stream)
                yield uri, *_parse_head(stream, skip_lines, has_header), None
        except (gzip.BadGzipFile, zlib.error, EOFError):
            yield uri, None, None, BROKEN_GZIP
        except (OSError, pa.ArrowException):
            inaccessible_uri = uri
            break
    if inaccessible_uri:
        yield inaccessible_uri, None, None, INACCESSIBLE


def _parse_head(
    stream: BinaryIO, skip_lines: int, has_header: bool
) -> tuple[bytes | None, list[int]]:
    # Latin-1 maps bytes to characters one to one. As in Spark, lines end at LF, CR or CRLF.
    lines = io.TextIOWrapper(stream, "latin-1", newline="")
    first_record = None
    dropped_offsets = []
    offset = 0
    for line_no, line in enumerate(lines, 1):
        raw_line = line.encode("latin-1").rstrip(b"\r\n")
        raw_line = raw_line if offset else raw_line.removeprefix(codecs.BOM_UTF8)
        if has_header or line_no <= skip_lines:
            dropped_offsets.append(offset)
        if line_no > skip_lines and re.search(rb"[^\x00-\x20]", raw_line):
            first_record = raw_line
            break
        offset += len(line)
    if isinstance(stream, gzip.GzipFile):
        while stream.read(1 << 20):
            pass
    return first_record, dropped_offsets
