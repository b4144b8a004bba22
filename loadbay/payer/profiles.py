"""Exact and approximate data profiles for sanity-checking newly loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import profile
from loadbay.operators.column_types import infer_column_types
from loadbay.payer.feeds import CLAIMS, REGISTRY, read_sql_file
from loadbay.plans.load import run_sql

BILLED_QUANTILES = {"billed_p50": 0.5, "billed_p90": 0.9, "billed_p99": 0.99}


def profile_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and distinct counts, lengths and the most frequent value per registry column."""
    return profile.profile_columns(REGISTRY.extract(spark, data_dir).table())


def infer_claim_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each claim column, to guide the casts in a target's SQL."""
    return infer_column_types(_read_claims(spark, data_dir)).drop("decimal_places")


def estimate_claim_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each claim column, to identify keys and broken columns."""
    return profile.estimate_distinct(_read_claims(spark, data_dir))


def find_frequent_claim_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up at least 1% of a claim column, such as placeholders and hot keys."""
    return profile.find_frequent_values(_read_claims(spark, data_dir))


def estimate_billed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the billed amount per procedure."""
    typed_claims = run_sql(
        spark,
        read_sql_file("typed_claims"),
        {"typed_claims": _read_claims(spark, data_dir)},
    )
    quantiles = profile.estimate_quantiles(
        typed_claims, "proc_code", "billed", BILLED_QUANTILES
    )
    return quantiles.withColumnRenamed("row_count", "claim_count")


def _read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return CLAIMS.extract(spark, data_dir).select(*CLAIMS.columns)
