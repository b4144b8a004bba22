"""Parallelism helpers: concurrent job submission and repartitioning to use all cores."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from loadbay.storage import count_input_files

MAX_CONCURRENT_JOBS = 8


def map_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run the Spark ``job`` for each item in a thread pool and return results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Distribute whole files across at least as many partitions as there are cores.

    Decompressing a file costs far more than shuffling its compressed bytes, so Spark's size-based
    partitioning would leave most cores idle. A scan with many tasks per core balances itself and
    is left unchanged.
    """
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(files_df.rdd.getNumPartitions() // num_cores, 1)
    return (
        files_df
        if tasks_per_core > 4
        else files_df.repartition(tasks_per_core * num_cores, "file_id")
    )


def repartition_lines(lines_df: DataFrame) -> DataFrame:
    """Rebalance lines by size if their scan has far fewer partitions than there are cores.

    This happens with non-splittable inputs, such as one gzip file. Other inputs aren't shuffled.
    """
    num_cores = lines_df.sparkSession.sparkContext.defaultParallelism
    # Check the file count first, because getting the partition count runs any shuffles in the plan.
    if (
        count_input_files(lines_df) < num_cores / 2
        and lines_df.rdd.getNumPartitions() < num_cores / 2
    ):
        return lines_df.hint("rebalance")
    return lines_df
