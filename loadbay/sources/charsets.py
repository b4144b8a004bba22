"""Decode input files: per line in the JVM if the charset allows it, otherwise per file."""

from __future__ import annotations

import codecs
import gzip
import io
import zlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, decode, lit, make_valid_utf8, translate

from loadbay.errors import LoadError
from loadbay.parallel import repartition_files
from loadbay.settings import DEFAULT_ENCODING
from loadbay.sources.batches import to_record_batches, per_file_schema, iter_rows

# Charsets that may be declared for an individual file, in lowercase.
DECLARABLE_CHARSETS = ("utf-8", "iso-8859-1", "windows-1252", "utf-16")

# Values of the verdict (decode status) column for which a file produces no lines.
UNREADABLE_VERDICTS = ("unknown_charset", "broken_gzip")

_ASCII = bytes(range(0x80))
_CHUNK_SIZE = 1 << 16
_CHUNKS_PER_BATCH = 256


def get_codec_name(charset: str) -> str:
    try:
        "".encode(charset)
    except (LookupError, ValueError):
        raise LoadError(f"unknown encoding {charset!r}") from None
    return codecs.lookup(charset).name


def _get_high_byte_chars(codec: str) -> str | None:
    """Return the characters for bytes 128-255, or None if not a single-byte ASCII superset."""
    decoder_cls = codecs.getincrementaldecoder(codec)
    chars = [decoder_cls("replace").decode(bytes([byte])) for byte in range(0x100)]
    if chars[:0x80] != list(_ASCII.decode()) or any(len(char) != 1 for char in chars):
        return None
    return "".join(chars[0x80:])


def is_splittable(charset: str) -> bool:
    """Return whether files in this charset can be split into lines before decoding."""
    codec = get_codec_name(charset)
    return codec == "utf-8" or _get_high_byte_chars(codec) is not None


def decode_line(raw_line: Column, charset: str) -> Column:
    """Decode a raw line in a splittable charset, replacing invalid bytes with U+FFFD."""
    codec = get_codec_name(charset)
    if codec == "utf-8":
        return make_valid_utf8(raw_line)
    high_byte_chars = _get_high_byte_chars(codec)
    if high_byte_chars is None:
        raise LoadError(f"{charset} has to be read from whole files, not from lines")
    latin1_text = decode(raw_line.cast("binary"), "ISO-8859-1")
    char_map = {
        chr(byte): char
        for byte, char in enumerate(high_byte_chars, 0x80)
        if char != chr(byte)
    }
    return (
        translate(latin1_text, "".join(char_map), "".join(char_map.values()))
        if char_map
        else latin1_text
    )


def decode_files(
    files_df: DataFrame, default_charset: str = DEFAULT_ENCODING
) -> DataFrame:
    """Decompress and decode whole files into (file_id, line_no, line_text, verdict) rows.

    ``files_df`` requires file_id, file_name and file_bytes columns; charset_name and skip_lines are
    optional. Each file produces one status row with its verdict, plus one row per line if it is
    readable. Line number 1 is the first line after the skipped lines.
    """
    default_codec = get_codec_name(default_charset)
    schema = per_file_schema(
        files_df, "first_line_no bigint, chunk string, verdict string"
    )
    optional_columns = [
        col(name) if name in files_df.columns else lit(None).cast(data_type)
        for name, data_type in (("charset_name", "string"), ("skip_lines", "int"))
    ]

    def decode_file(
        file_id, file_name, content, charset, skip_lines
    ) -> Iterator[tuple]:
        if charset is not None and charset.lower() not in DECLARABLE_CHARSETS:
            yield file_id, None, None, "unknown_charset"
            return
        stream = io.BytesIO(content)
        if file_name.endswith(".gz"):
            stream = gzip.GzipFile(fileobj=stream)
        codec, status = _validate_stream(
            stream, default_codec if charset is None else get_codec_name(charset)
        )
        yield file_id, None, None, status
        if status not in UNREADABLE_VERDICTS:
            line_no = 1 - max(skip_lines or 0, 0)
            for lines in _iter_line_chunks(stream, codec):
                yield file_id, line_no, "".join(lines).removesuffix("\n"), None
                line_no += len(lines)

    def decode_batches(batches):
        chunks = (chunk for row in iter_rows(batches) for chunk in decode_file(*row))
        return to_record_batches(chunks, schema, _CHUNKS_PER_BATCH)

    return (
        repartition_files(
            files_df.select("file_id", "file_name", "file_bytes", *optional_columns)
        )
        .mapInArrow(decode_batches, schema)
        .selectExpr("*", r"posexplode_outer(split(chunk, '\n')) AS (place, line_text)")
        .selectExpr(
            "file_id", "first_line_no + place AS line_no", "line_text", "verdict"
        )
    )


def _validate_stream(stream: io.BufferedIOBase, codec: str) -> tuple[str, str]:
    """Detect the byte order and validate the stream, returning (codec, status).

    The whole stream is read up front so that a truncated gzip file produces no partial output.
    """
    try:
        chunk = stream.read(_CHUNK_SIZE)
        if codec in ("utf-16", "utf-32"):
            codec += "-le" if chunk.startswith(codecs.BOM_UTF16_LE) else "-be"
        status, decoder = "ok" if chunk else "empty", codecs.getincrementaldecoder(
            codec
        )()
        while chunk:
            next_chunk = stream.read(_CHUNK_SIZE)
            try:
                decoder.decode(chunk, final=not next_chunk)
            except UnicodeDecodeError:
                status = "undecodable"
            chunk = next_chunk
        return codec, status
    except (gzip.BadGzipFile, zlib.error, EOFError):
        return codec, "broken_gzip"


def _iter_line_chunks(stream: io.BufferedIOBase, codec: str) -> Iterator[list[str]]:
    """Yield chunks of decoded lines, skipping any BOM and normalising line endings to LF."""
    stream.seek(0)
    with io.TextIOWrapper(stream, codec, errors="replace") as reader:
        if reader.read(1) != "\ufeff":
            reader.seek(0)
        while lines := reader.readlines(_CHUNK_SIZE):
            yield lines
