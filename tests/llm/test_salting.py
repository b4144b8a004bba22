"""Tests that salted joins match unsalted joins and spread skewed keys across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from loadbay.llm import salting
from tests.llm.corpus import collect_row_counts


@pytest.mark.parametrize("how, partitions", [("inner", 24), ("left", 24), ("left", 1)])
def test_distributes_skewed_keys_without_adaptive_execution(
    spark, configure, monkeypatch, how, partitions
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 100)
    monkeypatch.setattr(salting, "MAX_SALTED_KEYS", 2)
    key_expr = "CASE WHEN id % 10 < 6 THEN 0 WHEN id % 10 = 8 THEN 1 WHEN id % 10 = 9 THEN id END AS key"
    skewed_df = spark.range(4000, numPartitions=partitions).selectExpr("id", key_expr)
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS value")
    joined_df = salting.join_salted(skewed_df, lookup_df, "key", how)
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        max(collect_row_counts(joined_df, "key", spark_partition_id()).values()) <= 800
    )
