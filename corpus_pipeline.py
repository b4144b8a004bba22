"""Corpus pipeline: filter, deduplicate, sanitise and pack documents into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from loadbay.llm.jobs import build_piece_manifest, read_table
from loadbay.llm.near_duplicates import drop_near_duplicates
from loadbay.llm.quality import drop_low_quality
from loadbay.llm.sanitising import sanitise
from loadbay.storage import materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest id.

    Documents with no words are not clustered and are retained.
    """
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sanitise each text and recompute ``n_chars``, preserving all rows and null values."""
    return sanitise(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences; null or empty text yields only a separator."""
    return build_piece_manifest(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialised to shared storage and read by the next stage. All stages
    but the last preserve their input columns, and empty input always produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
