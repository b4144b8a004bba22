"""Helpers for comparing results as multisets of rows, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO

import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def _to_hashable(value):
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def assert_rows(actual: DataFrame, expected: Iterable) -> None:
    actual_counts, expected_counts = (
        Counter(map(_to_hashable, rows)) for rows in (actual.collect(), expected)
    )
    unexpected = list((actual_counts - expected_counts).items())[:3]
    missing = list((expected_counts - actual_counts).items())[:3]
    assert not unexpected and not missing, f"surplus {unexpected}, missing {missing}"


def assert_matches_sql(actual: DataFrame, duckdb_conn, sql: str) -> None:
    expected = duckdb_conn.sql(sql)
    assert actual.columns == expected.columns
    assert_rows(actual, expected.fetchall())


def read_stored_rows(data_dir: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
