"""Helpers for vectorised text processing on executors, in batches of a few megabytes."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use about 20 times as much memory as the input text.
SLICE_BYTES = 2 << 20


def to_valid_utf8(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, mapping null to an empty string and bad bytes to U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    # Fast path: on pure ASCII, lower() gives the same result without a per-character map lookup.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets; value i spans ``offsets[i]:offsets[i + 1]``."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``items`` into an Arrow binary array at ``offsets``, given in items, not bytes."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * items.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` in the last column."""
    for batch in filter(len, batches):
        _, offsets = get_bytes_and_offsets(batch.columns[-1])
        split_points = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)
        # Python workers are reused, so Arrow's pool would retain freed memory into later stages.
        pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], columns_ddl: str
) -> DataFrame:
    """Replace the last column of ``df`` (non-null string or binary) with those in ``columns_ddl``.

    ``func`` receives a slice of that column and returns one array per new column.
    """
    schema = StructType([*df.schema.fields[:-1], *StructType.fromDDL(columns_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            *passthrough_cols, texts = batch.columns
            yield pa.record_batch(
                [*passthrough_cols, *func(texts)], schema=arrow_schema
            )

    return df.mapInArrow(map_batches, schema)
