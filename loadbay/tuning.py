"""Spark settings applied for the duration of a load, unless the user has already set them."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# From about 25 columns, whole-stage codegen exceeds the JVM's method size limit for JIT compilation.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Concurrent writers avoid a sort when a task writes to only a few output partitions.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# Each state store partition writes a few files per micro-batch, however little data it holds.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_lock = threading.Lock()
_active_override_counts: Counter[tuple[SparkSession, str]] = Counter()


def file_scan_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that balance scan tasks across input files of very different sizes.

    Spark's default open cost is 4 MB per file. Thousands of small files then produce hundreds
    of nearly empty tasks, while one large file is left to a single task. The minimum partition
    count is pinned so that all scans in a load split files identically, even if executors are
    added or removed in between. File listing uses a few tasks per core instead of one per path.
    """
    cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.files.openCostInBytes": "16k",
        "spark.sql.files.minPartitionNum": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(2 * cores, 32)
        ),
    }


def large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for unbounded streaming state: RocksDB, with one partition per core."""
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the ``settings`` that aren't already set on the session, and unset them on exit.

    Blocks may overlap across threads; each setting is reference-counted until the last one exits.
    """
    with _lock:
        applied_keys = [
            key
            for key in settings
            if _active_override_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            if not _active_override_counts[spark, key]:
                spark.conf.set(key, settings[key])
            _active_override_counts[spark, key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in applied_keys:
                _active_override_counts[spark, key] -= 1
                if not _active_override_counts[spark, key]:
                    del _active_override_counts[spark, key]
                    spark.conf.unset(key)
