"""Split a database read into partitions of roughly equal size.

Spark's JDBC partitioning splits a column into equal-width ranges, which gives unbalanced
partitions when the column is skewed. Here the database computes a coarse histogram over two
integer columns, and partition boundaries are chosen at equal row counts. The histogram has *bands*
along the key column, each divided into *buckets* along the tiebreak column, so even a single hot
key can be split.

The predicates cover every possible row exactly once; the counts only affect the balance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

# Histogram resolution along the key and tiebreak columns; this bounds the query's result size.
KEY_STEPS, TIEBREAK_STEPS = 512, 32

_ALWAYS, _NEVER = "1 = 1", "1 = 0"


class ValueRange(NamedTuple):
    """The minimum and maximum of a column over a set of rows; None if all values are null."""

    low: int | None
    high: int | None

    @classmethod
    def around(cls, ranges: Sequence[ValueRange]) -> ValueRange:
        values = [
            value
            for value_range in ranges
            for value in value_range
            if value is not None
        ]
        return cls(min(values, default=None), max(values, default=None))

    def step(self, num_steps: int) -> int:
        return (int(self.high or 0) - int(self.low or 0)) // num_steps + 1


class HistogramBucket(NamedTuple):
    keys: ValueRange
    tiebreaks: ValueRange
    row_count: int


@dataclass(frozen=True)
class RangePartitioner:
    """Range-partitions ``relation`` on two quoted integer columns, which may be the same.

    ``ask`` executes a SQL query against the database and returns its rows.
    """

    ask: Callable[[str], list[tuple]]
    relation: str
    key: str
    tiebreak: str

    def conditions(self, num_partitions: int) -> list[str]:
        """Return up to ``num_partitions`` WHERE predicates, one per partition."""
        [bounds] = self.ask(
            f"SELECT MIN({self.key}) AS low_key, MAX({self.key}) AS high_key, "
            f"MIN({self.tiebreak}) AS low_tie, MAX({self.tiebreak}) AS high_tie "
            f"FROM {self.relation}"
        )
        bands = self._bands(_ALWAYS, ValueRange(*bounds[:2]), ValueRange(*bounds[2:]))
        partition_size = (
            sum(bucket.row_count for band in bands for bucket in band) / num_partitions
        )
        boundaries = []
        cumulative_rows = 0
        last_partition_id = 0
        for before_bucket, row_count in self._cells_in_order(bands, partition_size):
            # Assign each bucket to the partition that contains its middle row.
            partition_id = (cumulative_rows + row_count / 2) // partition_size
            if cumulative_rows and partition_id > last_partition_id:
                boundaries.append(before_bucket)
            cumulative_rows = cumulative_rows + row_count
            last_partition_id = partition_id
        return _predicates_from_boundaries(boundaries)

    def _bands(
        self, predicate: str, key_range: ValueRange, tiebreak_range: ValueRange
    ) -> list[list[HistogramBucket]]:
        """Query the histogram of rows matching ``predicate``, grouped by band with nulls first."""
        histogram = self.ask(
            "SELECT band, cell, MIN(k) AS low_key, MAX(k) AS high_key, MIN(t) AS low_tie, "
            "MAX(t) AS high_tie, SUM(CAST(1 AS DECIMAL(19))) AS row_count "
            f"FROM (SELECT {self.key} AS k, {self.tiebreak} AS t, "
            f"FLOOR({self.key} / {key_range.step(KEY_STEPS)}) AS band, "
            f"FLOOR({self.tiebreak} / {tiebreak_range.step(TIEBREAK_STEPS)}) AS cell "
            f"FROM {self.relation} WHERE {predicate}) grid GROUP BY band, cell"
        )
        histogram.sort(
            key=lambda row: [(index is not None, index or 0) for index in row[:2]]
        )
        return [
            [
                HistogramBucket(
                    ValueRange(*row[2:4]), ValueRange(*row[4:6]), int(row[6])
                )
                for row in band
            ]
            for _, band in groupby(histogram, key=lambda row: row[0])
        ]

    def _cells_in_order(
        self, bands: list[list[HistogramBucket]], partition_size: float
    ) -> Iterator[tuple[str, int]]:
        """For each bucket in order, yield a predicate for the rows before it and its row count."""
        for band in bands:
            key_range = ValueRange.around([bucket.keys for bucket in band])
            before_band = _less_than_predicate(self.key, key_range.low)
            in_band = _between_predicate(self.key, key_range)
            if (
                len(bands) > 1
                and key_range.low != key_range.high
                and _is_skewed(band, partition_size)
            ):
                # An outlier forced the other values into one bucket; re-query at finer resolution.
                refined_bands = self._bands(
                    in_band,
                    key_range,
                    ValueRange.around([bucket.tiebreaks for bucket in band]),
                )
                yield from self._cells_in_order(refined_bands, partition_size)
                continue
            yield before_band, band[0].row_count
            for bucket in band[1:]:
                before_bucket = _less_than_predicate(
                    self.tiebreak, bucket.tiebreaks.low
                )
                yield f"{before_band} OR ({in_band} AND {before_bucket})", bucket.row_count


def equal_width_predicates(
    key: str, low: int, high: int, num_partitions: int
) -> list[str]:
    """Split a known range into up to ``num_partitions`` predicates; outer ones are unbounded."""
    boundaries = {
        low + (high - low + 1) * i // num_partitions for i in range(1, num_partitions)
    }
    return _predicates_from_boundaries(
        [_less_than_predicate(key, boundary) for boundary in sorted(boundaries)]
    )


def _predicates_from_boundaries(boundaries: Sequence[str]) -> list[str]:
    """Build partition predicates from predicates that match the rows before each boundary."""
    return [
        f"NOT ({start}) AND ({end})"
        for start, end in pairwise([_NEVER, *boundaries, _ALWAYS])
    ]


def _is_skewed(band: list[HistogramBucket], partition_size: float) -> bool:
    """Return whether any bucket is large enough to noticeably unbalance adjacent partitions."""
    return any(bucket.row_count > max(partition_size / 4, 1) for bucket in band)


def _less_than_predicate(column: str, value: int | None) -> str:
    """Build a null-safe less-than predicate that sorts nulls first and is never UNKNOWN."""
    return _NEVER if value is None else f"({column} IS NULL OR {column} < {value})"


def _between_predicate(column: str, value_range: ValueRange) -> str:
    if value_range.low is None:
        return f"{column} IS NULL"
    return f"{column} BETWEEN {value_range.low} AND {value_range.high}"
