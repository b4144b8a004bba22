"""Infer the number of banner lines that precede the records in a feed's files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when

from loadbay.functions.text import has_text
from loadbay.operators.joins import join_lookup

# A file's weight in a majority vote grows logarithmically with its record count.
FILE_WEIGHT = "log2(1 + record_count)"


def infer_banner_length(lines: DataFrame, file_stats: DataFrame) -> int:
    """Return the most common banner length across files, weighted by ``FILE_WEIGHT``.

    ``file_stats`` holds each file's ``record_count`` and ``start``, the line_no of its first record.
    The banner is every line before that record, unless those lines are all blank.
    """
    file_weights_df = file_stats.selectExpr(
        "file_id", "start", f"{FILE_WEIGHT} AS weight"
    )
    has_banner = count_if(has_text(col("line_text"))) > 1
    banner_lengths_df = (
        join_lookup(lines, file_weights_df, "file_id")
        .filter("line_no <= start")
        .groupBy("file_id", "weight")
        .agg(when(has_banner, count("*") - 1).otherwise(0).alias("banner"))
    )
    votes_df = banner_lengths_df.groupBy("banner").agg(F.sum("weight").alias("votes"))
    most_common = votes_df.orderBy(desc("votes"), "banner").first()
    return most_common.banner if most_common else 0
