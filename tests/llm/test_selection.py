"""Tests that join keys are broadcast only when their count is within the broadcast limit."""

import pytest

from loadbay.llm import selection
from tests.support.compare import assert_rows, get_query_plan


@pytest.mark.parametrize(
    ("limit", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_broadcast_limit_changes_join_strategy_but_not_result(
    spark, configure, monkeypatch, limit, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(selection, "MAX_BROADCAST_KEYS", limit)
    filtered_df = spark.range(5).join(
        selection.build_key_filter(spark.range(3)), "id", "left_anti"
    )
    assert join in get_query_plan(filtered_df)
    assert_rows(filtered_df, [(3,), (4,)])


@pytest.mark.parametrize(
    ("limit", "join"), [(8, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_adjacent_ids_share_a_join_key(spark, configure, monkeypatch, limit, join):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(selection, "MAX_BROADCAST_KEYS", limit)
    ids = [(n,) for n in (None, -(2**63), 2**63 - 1, 2**63 - 2, *range(-100, 100))]
    excluded_ids = [*ids[:3], *ids[4::3]]
    docs_df = spark.createDataFrame(ids, "doc_id long").selectExpr(
        "*", "0 AS run", "0 AS mask"
    )
    filtered_df = selection.exclude_doc_ids(
        docs_df, spark.createDataFrame(excluded_ids, "doc_id long")
    )
    assert join in get_query_plan(filtered_df)
    assert_rows(
        filtered_df.select("doc_id"), [(None,), *(set(ids) - set(excluded_ids))]
    )
