"""Convert between Python rows and the Arrow record batches that tasks exchange with the JVM."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


def per_file_schema(files_df: DataFrame, columns_ddl: str) -> StructType:
    """Build a schema of ``file_id``, typed as in ``files_df``, followed by ``columns_ddl``."""
    file_id_field = StructField("file_id", files_df.schema["file_id"].dataType)
    return StructType([file_id_field, *StructType.fromDDL(columns_ddl)])


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_record_batches(
    rows: Iterable[tuple], schema: StructType, batch_size: int = 10_000
) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)
    for batch in batched(rows, batch_size):
        yield pa.record_batch(
            [list(column) for column in zip(*batch)], schema=arrow_schema
        )
