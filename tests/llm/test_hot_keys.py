"""Tests that hot keys don't cause skewed shuffle joins. All texts and hosts are synthetic."""

from functools import reduce

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, lit
from pyspark.sql.classic.dataframe import DataFrame

from loadbay.llm import linking, near_duplicates, salting
from loadbay.llm.components import connected_components
from loadbay.llm.near_duplicates import find_near_duplicates
from loadbay.llm.sanitising import sanitise
from loadbay.llm.search import top_inner_products
from loadbay.llm.urls import classify_urls
from tests.llm.corpus import make_documents_df, generate_text, collect_row_counts, table

CROWD, PARTITIONS = 400, 8


@pytest.fixture
def crowded_joins(monkeypatch, configure):
    """Return a function that reports skewed keys in the non-broadcast joins recorded so far."""
    join_inputs, original_join = [], DataFrame.join

    def recording_join(left, right, on=None, how=None):
        is_broadcast = (
            right._jdf.queryExecution().analyzed().nodeName() == "ResolvedHint"
        )
        if isinstance(on, str | list) and not is_broadcast:
            join_inputs.extend(
                (df, [on] if isinstance(on, str) else on) for df in (left, right)
            )
        return original_join(left, right, on, how)

    def find_skewed_joins():
        key_counts = (
            df.groupBy(join_keys)
            .agg(count("*").alias("n"))
            .select(lit(",".join(join_keys)), "n")
            for df, join_keys in join_inputs
        )
        return (
            reduce(DataFrame.union, key_counts).filter(col("n") > 0.7 * CROWD).collect()
        )

    configure(
        {"spark.sql.adaptive.enabled": False, "spark.sql.files.maxPartitionBytes": "1m"}
    )
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(DataFrame, "join", recording_join)
    return find_skewed_joins


def test_no_skew_for_star_graph(spark, crowded_joins):
    edges_df = spark.range(1, CROWD + 1, numPartitions=PARTITIONS).selectExpr(
        "id", "0L"
    )
    result_df = connected_components(edges_df, links_per_task=CROWD - 1)
    assert collect_row_counts(result_df, "component") == {(0,): CROWD}
    assert crowded_joins() == []


def test_no_skew_for_bucket_of_near_duplicates_and_outliers(
    spark, crowded_joins, monkeypatch
):
    monkeypatch.setattr(linking, "MAX_TILE_ROWS", 0)
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_HAND", 20_000)
    texts = [f"{generate_text(1, 300)} ending{n}" for n in range(CROWD)]
    texts += [
        f"{generate_text(1, 300)} {generate_text(n, 130 + 30 * n)}"
        for n in range(2, 22)
    ]
    result_df = find_near_duplicates(make_documents_df(spark, list(enumerate(texts))))
    assert collect_row_counts(result_df, "kept") == {(True,): 21, (False,): CROWD - 1}
    assert crowded_joins() == []


def test_no_skew_for_repeated_row_with_near_duplicate(spark, crowded_joins):
    rows = [
        *[(2, generate_text(1, 100))] * CROWD,
        (1, generate_text(1, 100) + " again"),
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows).repartition(PARTITIONS)
    )
    assert collect_row_counts(result_df, "doc_id", "component_id") == {
        (2, 1): CROWD,
        (1, 1): 1,
    }
    assert crowded_joins() == []


def test_id_with_many_versions_counts_once_per_bucket(spark):
    rows = [
        *((2, f"{generate_text(1, 300)} ending{n}") for n in range(CROWD)),
        (1, generate_text(1, 300)),
    ]
    result_df = find_near_duplicates(make_documents_df(spark, rows))
    assert collect_row_counts(result_df, "doc_id", "component_id") == {
        (2, 1): CROWD,
        (1, 1): 1,
    }


def test_no_skew_for_duplicate_texts_with_frequent_email(spark, crowded_joins):
    texts = [f"Zyxwell {n} zed@mail.test" for n in [1, 2, *[3] * CROWD]]
    texts += [f"{n % 4} {generate_text(n, 5)}" for n in range(40)]
    docs_df = make_documents_df(spark, list(enumerate(texts))).repartition(PARTITIONS)
    assert (
        collect_row_counts(sanitise(docs_df), "text")[("[REMOVED] 3 [EMAIL]",)] == CROWD
    )
    assert crowded_joins() == []


def test_no_skew_for_word_cooccurring_with_every_email(spark, crowded_joins):
    texts = [f"contact user{n // 3}@mail.test {n % 3}" for n in range(3 * CROWD)]
    actual = collect_row_counts(
        sanitise(make_documents_df(spark, list(enumerate(texts)))), "text"
    )
    assert actual == {(f"contact [EMAIL] {n}",): CROWD for n in range(3)}
    assert crowded_joins() == []


def test_no_skew_for_domain_and_suffix_with_many_hosts(spark, crowded_joins):
    pages_df = spark.range(2 * CROWD, numPartitions=PARTITIONS).selectExpr(
        "id AS page_id",
        "concat('http://h', id, if(id % 2 = 0, '.farm.test/', '.example/')) AS url",
        "id % 2 = 0 AS is_bad",
    )
    assert collect_row_counts(classify_urls(pages_df, pages_df), "verdict") == {
        ("block",): CROWD,
        ("allow",): CROWD,
    }
    assert crowded_joins() == []


def test_no_skew_for_vector_matching_every_query(spark, crowded_joins):
    def make_vectors_df(rows):
        return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.int64()))

    queries_df = make_vectors_df([(100 + n, [n + 1, CROWD - n]) for n in range(CROWD)])
    result_df = top_inner_products(
        queries_df, make_vectors_df([(n, [n, n]) for n in range(10)]), 1
    )
    assert collect_row_counts(result_df, "vec_id") == {(9,): CROWD}
    assert crowded_joins() == []
