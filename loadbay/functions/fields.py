"""Parse delimited and fixed-width lines into fields using only native Spark expressions.

Spark's ``from_csv`` needs the field count up front and doesn't report how many fields a line had.
Column counts vary between files and ragged rows must be detectable, so lines are split into arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    trim,
    when,
)

from loadbay.functions.names import build_column_names
from loadbay.functions.text import WHITESPACE_CHARS, trim_whitespace

# Contents of a quoted field: everything up to the first unescaped quote.
_QUOTED_TEXT = r'(?:[^"\\]++|\\.?)*+'

_MAX_INT = 2**31 - 1


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a delimited line into an array of fields, with ``''`` for empty fields.

    Whitespace around a field is trimmed. A field that starts with a double quote extends to the
    closing quote or the end of the line; within it, a backslash escapes a quote or a backslash.
    If text follows the closing quote, the field is kept verbatim up to the next delimiter.

    ``line`` must not contain CR or LF, which are used as sentinels during parsing. Invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    # Most lines contain no quotes or special characters and can use the much cheaper fast path.
    plain_chars = r"\x20-\x{D7FF}" + (
        _escape_regex(delimiter) if delimiter in set(WHITESPACE_CHARS) else ""
    )
    is_plain = ~line.contains('"') & line.rlike(rf"^(?>[{plain_chars}]*)\z")
    return when(is_plain, _split_unquoted(line, delimiter)).otherwise(
        split(_unquote_fields(make_valid_utf8(line), delimiter), "\n")
    )


def _split_unquoted(line: Column, delimiter: str) -> Column:
    """Split a line that has no quotes and whose fields are padded only with spaces."""
    if len(delimiter) > 1 or delimiter == " ":
        line = replace(line, lit(delimiter), lit("\n"))
        delimiter = "\n"
    sep = _escape_regex(delimiter)
    is_padded = line.contains(f" {delimiter}") | line.contains(f"{delimiter} ")
    unpadded = regexp_replace(line, f" (?<!  ) *+{sep} *+|{sep} ++", sep)
    return split(trim(when(is_padded, unpadded).otherwise(line)), sep)


def _unquote_fields(line: Column, delimiter: str) -> Column:
    """Strip quotes and padding from each field and return the fields joined by line feeds."""
    prefixed_line = concat(lit(delimiter), line)
    field_pattern = _field_pattern(delimiter)
    unquoted = regexp_replace(prefixed_line, field_pattern, "\n$1$2")
    # Backslash escapes apply only inside quotes, so mark the start of verbatim text with a CR.
    marked = regexp_replace(prefixed_line, field_pattern, "\n$1\r$2")
    unescaped = regexp_replace(marked, r'\\(["\\])|\r([^\n]*)', "$1$2")
    return substr(when(line.contains("\\"), unescaped).otherwise(unquoted), lit(2))


def _field_pattern(delimiter: str) -> str:
    """Build a regex for a delimiter and its field: group 1 is quoted text, group 2 verbatim text.

    All quantifiers are possessive, so matching is linear and long fields don't overflow the stack.
    """
    sep = _escape_regex(delimiter)
    first_char = _escape_regex(delimiter[0])
    whitespace = _whitespace_pattern(delimiter)
    if delimiter[0] in WHITESPACE_CHARS:
        word = r"[^\x00-\x20]++"
    else:
        word = rf"(?:[^{first_char}\x00-\x20]++|(?!{sep}){first_char})"
    quoted_field = rf'"({_QUOTED_TEXT})(?:\z|"{whitespace}*+(?={sep}|\z))'
    verbatim_field = (
        rf'((?:"{_QUOTED_TEXT}")?+(?:{whitespace}*+{word})*+){whitespace}*+'
    )
    return rf"(?s)\G{sep}{whitespace}*+(?:{quoted_field}|{verbatim_field})"


def ends_inside_quotes(line: Column, delimiter: str) -> Column:
    """Check whether the line ends with an unterminated quoted field."""
    sep = _escape_regex(delimiter)
    whitespace = _whitespace_pattern(delimiter)
    complete_field = rf'{whitespace}*+(?:"{_QUOTED_TEXT}"|(?!"))(?:(?!{sep}).)*+{sep}'
    return line.rlike(rf'(?s)^(?:{complete_field})*+{whitespace}*+"{_QUOTED_TEXT}\z')


def closes_quoted_field(line: Column, delimiter: str) -> Column:
    """Check whether the line's first unescaped quote ends a field, as on a continuation line."""
    sep = _escape_regex(delimiter)
    whitespace = _whitespace_pattern(delimiter)
    return line.rlike(rf'(?s)^{_QUOTED_TEXT}"{whitespace}*+(?:{sep}|\z)')


def has_unescaped_quote(line: Column) -> Column:
    """Check whether the line contains a quote that is not backslash-escaped."""
    return line.rlike(f'(?s)^{_QUOTED_TEXT}"')


def _whitespace_pattern(delimiter: str) -> str:
    """Build a regex for a whitespace character that doesn't start a delimiter."""
    if delimiter[0] in WHITESPACE_CHARS:
        return rf"(?:(?!{_escape_regex(delimiter)})[\x00-\x20])"
    return r"[\x00-\x20]"


def _escape_regex(text: str) -> str:
    """Escape ``text`` for use in a Java regex, inside or outside a character class."""
    return "".join(
        char if char.isalnum() or not char.isascii() else "\\" + char for char in text
    )


def split_fixed_width(
    record: Column, layout: Sequence[tuple[str, int]]
) -> list[Column]:
    """Split ``record`` into one trimmed column per (label, width), named by the normalised label.

    Widths are in characters. Fields that extend past the end of a record are truncated or empty.
    """
    # Printable ASCII can be sliced by byte offset, which avoids rescanning the record per field.
    is_printable_ascii = record.rlike(r"^(?>[ -~]*)\z")
    record_bytes = record.cast("binary")
    labels, widths = zip(*layout)
    columns, start = [], 1
    for name, width in zip(build_column_names(labels), widths):
        byte_slice = trim(substring(record_bytes, start, width).cast("string"))
        char_slice = trim_whitespace(substring(record, start, width))
        columns.append(
            when(is_printable_ascii, byte_slice).otherwise(char_slice).alias(name)
        )
        start = min(start + width, _MAX_INT)
    return columns
