"""Mergeable quantile sketches with logarithmic buckets (DDSketch; Masson, Rim and Lee, 2019).

A sketch is a set of rows with ``bucket`` and ``count``. Merging sums the counts, so the result is
independent of partitioning, and a group of any size needs at most a few thousand rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, ceil, col, log, when, zeroifnull

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build a sketch of the non-negative ``value_column`` per ``keys``; zeros use the null bucket."""
    bucket = ceil(log(value_column) / math.log(_BUCKET_GROWTH_FACTOR))
    return df.groupBy(*keys, bucket.alias("bucket")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the sketches that have the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def compute_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the value ``count`` and each named quantile per ``keys``, within ``RELATIVE_ERROR``."""
    sketch_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("count").over(
        sketch_window.orderBy(asc_nulls_first("bucket"))
    )
    buckets = sketches.withColumns(
        {
            "share": cumulative_count / F.sum("count").over(sketch_window),
            "middle": zeroifnull(
                2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
            ),
        }
    )
    estimates = [
        F.min(when(col("share") >= probability, col("middle"))).alias(name)
        for name, probability in probabilities.items()
    ]
    return buckets.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
