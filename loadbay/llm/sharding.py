"""Shard a corpus, minimising the largest shard without splitting any group."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from loadbay.operators.ordering import with_row_number
from loadbay.storage import materialise

# Groups are ordered by a 62-bit hash. The initial hash ranges use a 14-bit prefix, and each split
# extends the prefix by 6 bits.
_PLACE_BITS, _FIRST_BITS, _SPLIT_BITS = 62, 14, 6

# Approximate number of hash ranges split per pass, divided among the shard boundaries.
_RANGES_PER_PASS = 512


class HashRange(NamedTuple):
    """Groups whose hashes, from ``low`` to ``high``, differ only in the lowest ``free_bits``."""

    low: int
    high: int
    size: int
    free_bits: int


def assign_shards(
    df: DataFrame, size: Column, group_key: Column, num_shards: int
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Rows with the same ``group_key`` go to the same shard. Groups are ordered pseudo-randomly by
    hash, and each shard is a contiguous range of that order. The boundaries minimise the largest
    shard, measured by ``size``, and balance the shards within that capacity. Rows are processed
    only by built-in Spark functions, and no group or shard has to fit in a single task.

    Null keys form one group. A null or negative size counts as 0. Duplicate rows each get a slot,
    and rows within a group are ordered by a hash of all their values. With fewer groups than
    shards, some shards are empty. Existing ``shard`` and ``slot`` columns are replaced and all
    others are preserved. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    hashed_df = df.select(
        struct("*").alias("row"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        shiftrightunsigned(xxhash64(group_key), 64 - _PLACE_BITS).alias("place"),
    )
    hashed_df = materialise(hashed_df, "placed-rows")
    sharded_df = hashed_df.selectExpr(
        "row",
        "place",
        "xxhash64(cast(row AS string)) AS tiebreak",
        f"{_shard_lookup_sql(_find_shard_starts(hashed_df, num_shards))} AS shard",
    )
    numbered_df = with_row_number(sharded_df, "shard", ["place", "tiebreak"], "turn")
    row = col("row").withField("shard", col("shard")).withField("slot", col("turn") - 1)
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to ``path`` as Parquet, partitioned by ``shard``.

    A large shard is written by several tasks; reading its files by part number gives slot order.
    Empty shards get no partition directory. The write fails if ``path`` already exists.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def find_min_capacity(offsets: Sequence[int], num_shards: int) -> int:
    """Return the minimum shard capacity that fits the items delimited by ascending ``offsets``."""

    def is_feasible(capacity: int) -> bool:
        return (
            compute_greedy_boundaries(offsets, capacity, num_shards)[-1]
            == len(offsets) - 1
        )

    return bisect_left(range(offsets[-1] + 1), True, key=is_feasible)


def compute_greedy_boundaries(
    offsets: Sequence[int], capacity: int, num_shards: int
) -> list[int]:
    """Return the cumulative item count after each shard when shards are filled greedily."""
    boundaries = [0]
    for _ in range(num_shards):
        boundaries.append(bisect_right(offsets, offsets[boundaries[-1]] + capacity) - 1)
    return boundaries[1:]


def compute_balanced_boundaries(
    offsets: Sequence[int], capacity: int, num_shards: int
) -> list[int]:
    """Return shard boundaries that spread the remaining size evenly within ``capacity``."""
    num_items, total = len(offsets) - 1, offsets[-1]
    reverse_boundaries = compute_greedy_boundaries(
        [total - offset for offset in reversed(offsets)], capacity, num_shards
    )
    boundaries = [0]
    for remaining_shards in range(num_shards - 1, 0, -1):
        start_offset = offsets[boundaries[-1]]
        min_idx = max(
            num_items - reverse_boundaries[remaining_shards - 1], boundaries[-1] + 1
        )
        max_idx = bisect_right(offsets, start_offset + capacity) - 1
        target_offset = start_offset + (total - start_offset) / (remaining_shards + 1)
        ceil_idx = bisect_left(offsets, target_offset)
        nearest_idx = min(
            ceil_idx,
            max(ceil_idx - 1, 0),
            key=lambda i: abs(offsets[i] - target_offset),
        )
        boundaries.append(
            min(max(min(nearest_idx, num_items - remaining_shards), min_idx), max_idx)
        )
    return boundaries[1:]


def _find_shard_starts(hashed_df: DataFrame, num_shards: int) -> list[int]:
    """Return the starting hash of every shard except the first.

    The search uses totals per hash range to avoid collecting every group. Each pass runs the
    greedy check at one byte below the best capacity so far, and splits the ranges near those that
    overflow a shard. Once every overflowing range is a single group, the check also fails at group
    level, which proves the capacity optimal.
    """
    ranges = sorted(_aggregate_ranges(hashed_df, lit(_PLACE_BITS - _FIRST_BITS)))
    radius = _RANGES_PER_PASS // (2 * num_shards)
    while True:
        offsets = [0, *accumulate(r.size for r in ranges)]
        capacity = find_min_capacity(offsets, num_shards)
        if capacity == max((r.size for r in ranges if r.low == r.high), default=0):
            break
        boundaries = compute_greedy_boundaries(offsets, capacity - 1, num_shards)
        if all(ranges[i].low == ranges[i].high for i in boundaries):
            break
        nearby = {
            r for i in boundaries for r in ranges[max(i - radius, 0) : i + radius + 1]
        }
        to_split = {r for r in nearby if r.low < r.high}
        ranges = sorted(
            [
                *(set(ranges) - to_split),
                *_aggregate_ranges(hashed_df, _refine_free_bits(to_split)),
            ]
        )
    return [
        ranges[i].low
        for i in compute_balanced_boundaries(offsets, capacity, num_shards)
        if i < len(ranges)
    ]


def _aggregate_ranges(hashed_df: DataFrame, free_bits: Column) -> list[HashRange]:
    """Aggregate rows into hash ranges, skipping rows where ``free_bits`` is null."""
    totals = (
        hashed_df.withColumn("free_bits", free_bits)
        .filter("free_bits IS NOT NULL")
        .groupBy("free_bits", expr("shiftright(place, free_bits)"))
        .agg(
            F.min("place").alias("low"),
            F.max("place").alias("high"),
            F.sum("size").alias("size"),
        )
    )
    return [HashRange(*row) for row in totals.select(*HashRange._fields).collect()]


def _refine_free_bits(ranges: set[HashRange]) -> Column:
    """Return ``free_bits`` after one more split for rows in ``ranges``, and null for other rows."""
    cases = []
    for bits in {r.free_bits for r in ranges}:
        prefixes = ", ".join(f"{r.low >> bits}L" for r in ranges if r.free_bits == bits)
        cases.append(
            f"WHEN shiftright(place, {bits}) IN ({prefixes}) THEN {bits - _SPLIT_BITS}"
        )
    return expr(f"CASE {' '.join(cases)} END")


def _shard_lookup_sql(shard_starts: Sequence[int], first_shard: int = 0) -> str:
    """Build a SQL expression that maps the ``place`` hash to its shard by binary search."""
    if not shard_starts:
        return str(first_shard)
    mid = len(shard_starts) // 2
    left_sql = _shard_lookup_sql(shard_starts[:mid], first_shard)
    right_sql = _shard_lookup_sql(shard_starts[mid + 1 :], first_shard + mid + 1)
    return f"if(place < {shard_starts[mid]}L, {left_sql}, {right_sql})"
