"""Normalise raw labels into unique column names.

``Billed (USD)`` becomes ``billed_usd`` and ``Claim #`` becomes ``claim_num``. Normalised names
never start with an underscore, which reserves that prefix for the loader's internal columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    concat,
    lit,
    lower,
    regexp_replace,
    transform,
)
from pyspark.sql.types import ArrayType, StringType

from loadbay.functions.text import WHITESPACE_CHARS, trim_whitespace

# Regex replacements applied in order to a trimmed, lower-cased label. The patterns behave the same
# in Python and on the JVM. Runs of underscores collapse to one per group of up to 16.
REPLACEMENTS = (
    ("#", "_num"),
    ("%", "pct"),
    (r"""[ \t\n\x0B\f\r\\/"&*',;.(){}-]""", "_"),
    ("_{1,16}", "_"),
)


def normalise_label(label: str | None) -> str:
    """Normalise a single label; the result may be empty."""
    text = (label or "").strip(WHITESPACE_CHARS).lower()
    for pattern, replacement in REPLACEMENTS:
        text = re.sub(pattern, replacement, text)
    return text.strip("_")


def normalise_label_expr(labels: Column) -> Column:
    """Apply the :func:`normalise_label` rules to a column of labels, preserving nulls."""
    text = lower(trim_whitespace(labels))
    for pattern, replacement in REPLACEMENTS:
        text = regexp_replace(text, pattern, replacement)
    return btrim(text, lit("_"))


class UniqueNameAllocator:
    """Allocate unique names, giving duplicates the first unused suffix: ``_2``, ``_3``, ..."""

    def __init__(self):
        self._last_suffix: dict[str, int] = {}

    def give(self, base_name: str) -> str:
        name = base_name
        while name in self._last_suffix:
            self._last_suffix[base_name] += 1
            name = f"{base_name}_{self._last_suffix[base_name]}"
        self._last_suffix[name] = 1
        return name


def build_column_names(labels: Sequence[str | None]) -> list[str]:
    """Return unique, normalised names for one source, using ``c<position>`` for empty results."""
    allocator = UniqueNameAllocator()
    return [
        allocator.give(normalise_label(label) or f"c{i}")
        for i, label in enumerate(labels)
    ]


def build_header_names(labels: Sequence[str | None]) -> list[str]:
    """Apply :func:`build_column_names` to a file header.

    Empty labels first become ``_c<position>``, then duplicates are suffixed with their position.
    """
    filled = [label or f"_c{i}" for i, label in enumerate(labels)]
    counts = Counter(label.lower() for label in filled)
    return build_column_names(
        [
            f"{label}{i}" if counts[label.lower()] > 1 else label
            for i, label in enumerate(filled)
        ]
    )


def named_header(labels: Column) -> Column:
    """Apply :func:`build_header_names` to a column of headers. Runs in Python, once per file."""

    @arrow_udf(ArrayType(StringType()))
    def normalise_headers(headers: pa.Array) -> pa.Array:
        batch = [tuple(header) for header in headers.to_pylist()]
        names_by_header = {header: build_header_names(header) for header in set(batch)}
        return pa.array(
            [names_by_header[header] for header in batch], pa.list_(pa.string())
        )

    return normalise_headers(labels)


def positional_names(fields: Column) -> Column:
    """Generate the names ``c0``, ``c1``, ... for the fields of a headerless record."""
    return transform(fields, lambda _, i: concat(lit("c"), i.cast("string")))


def normalise_columns(df: DataFrame) -> DataFrame:
    """Normalise all column names, leaving the data unchanged."""
    return df.toDF(*build_column_names(df.columns))
