"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, zeroifnull

from loadbay.functions.text import quoted
from loadbay.storage import materialise

MAX_BROADCAST_BYTES_KEY = "spark.loadbay.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 256 << 20


class LookupSize(NamedTuple):
    """Estimated in-memory size of a lookup table and of its largest row, in bytes."""

    total: int
    largest_row: int


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Return a conservative estimate of the memory that ``columns`` use per row, in bytes."""
    row_string_sql = f"cast(struct({', '.join(map(quoted, columns))}) AS string)"
    return expr(f"octet_length({row_string_sql}) + {16 * len(columns)}")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, lookup_size: LookupSize | None = None
) -> DataFrame:
    """Inner-join ``df`` to a lookup with one row per key, without shuffling a hot key to one task.

    The lookup is broadcast if within the limit. Its size is estimated unless ``lookup_size`` is set.
    """
    if lookup_size is None:
        lookup_size = LookupSize(*lookup_df.agg(*_size_aggregates(lookup_df)).first())
    broadcast_limit = _get_broadcast_limit(df)
    if lookup_size.total <= broadcast_limit:
        return df.join(broadcast(lookup_df), key)
    return _join_skewed_keys(
        df, lookup_df, key, capacity=broadcast_limit // lookup_size.largest_row
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys_df``, which must have one row per key.

    The min/max key range is pushed down to the scan, which enables data skipping when the data is
    stored in key order.
    """
    keys = keys_df.select(key)
    min_key, max_key, *size_stats = keys.agg(
        F.min(key), F.max(key), *_size_aggregates(keys)
    ).first()
    return join_lookup(
        df.filter(col(key).between(min_key, max_key)),
        keys,
        key,
        LookupSize(*size_stats),
    )


def broadcast_if_small(materialised_df: DataFrame) -> DataFrame:
    """Broadcast one side of a non-skewed join if its estimated size is within the limit."""
    total_bytes, _ = materialised_df.agg(*_size_aggregates(materialised_df)).first()
    return (
        broadcast(materialised_df)
        if total_bytes <= _get_broadcast_limit(materialised_df)
        else materialised_df
    )


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )


def _size_aggregates(lookup_df: DataFrame) -> list[Column]:
    """Return the aggregate expressions for the fields of :class:`LookupSize`."""
    row_bytes = estimate_row_bytes(lookup_df.columns)
    return [zeroifnull(F.sum(row_bytes)), zeroifnull(F.max(row_bytes))]


def _join_skewed_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, capacity: int
) -> DataFrame:
    """Broadcast-join the ``capacity`` most frequent keys and sort-merge join the rest.

    No shuffled key can then account for more than 1/capacity of all rows.
    """
    top_key_counts = df.groupBy(key).count().orderBy(desc("count"), key).limit(capacity)
    hot_keys = broadcast(materialise(top_key_counts.select(key), "hot-keys"))
    hot_df = df.join(broadcast(lookup_df.join(hot_keys, key, "left_semi")), key)
    cold_df = df.join(hot_keys, key, "left_anti").join(lookup_df.hint("merge"), key)
    return hot_df.unionByName(cold_df)
