"""Tests for top-k inner product search against a brute-force reference."""

import math
import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from loadbay.llm import jobs, search
from tests.llm.corpus import collect_row_counts, table


def make_vectors_df(spark, rows, element_type=pa.int32()):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(element_type))


def brute_force_top_k(queries, candidates, k):
    expected = Counter()
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        expected.update(
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        )
    return expected


def test_job_matches_reference_sql(spark, usual_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{usual_dir}/embeddings.parquet'"
    )
    expected = Counter(connection.execute(jobs.NEAREST_EMBEDDINGS_SQL).fetchall())
    assert collect_row_counts(jobs.nearest_embeddings(spark, usual_dir)) == expected


@pytest.mark.parametrize("bits", [1, 8])
def test_handles_ties_and_duplicates_across_blocks(spark, monkeypatch, bits):
    monkeypatch.setattr(search, "QUERIES_PER_BLOCK", 16)
    monkeypatch.setattr(search, "VECTORS_PER_BLOCK", 100)
    rng = random.Random(bits)
    embeddings = [[rng.randint(-3, 3) for _ in range(6)] for _ in range(400)]
    rows = list(enumerate(embeddings + [[3] * 6] * 200 + [[0] * 6] * 20))
    result_df = search.top_inner_products(
        make_vectors_df(spark, rows[::15]), make_vectors_df(spark, rows), 5, bits
    )
    assert collect_row_counts(result_df) == brute_force_top_k(rows[::15], rows, 5)


def test_finds_vectors_outside_quantisation_range(spark, monkeypatch):
    monkeypatch.setattr(search, "_OUTLIERS", 0.1)
    rng = random.Random(3)
    scales = [1 if n % 20 else 10**7 for n in range(200)]
    rows = list(
        enumerate([rng.randint(-9, 9) * scale for _ in range(4)] for scale in scales)
    )
    result_df = search.top_inner_products(
        make_vectors_df(spark, rows[::7]), make_vectors_df(spark, rows), 9
    )
    assert collect_row_counts(result_df) == brute_force_top_k(rows[::7], rows, 9)


def test_handles_edge_case_vectors_and_empty_input(spark):
    valid_rows = [(1, [1.5, -2.0]), (2, [0.5]), (3, []), (4, [1.0, 1.0, 8.0])]
    invalid_rows = [
        *enumerate([None, [None], [math.nan], [math.inf], [1e30]], 5),
        (None, [1.0]),
    ]
    vectors_df = make_vectors_df(
        spark, valid_rows + valid_rows + invalid_rows, pa.float64()
    )
    assert collect_row_counts(
        search.top_inner_products(vectors_df, vectors_df, 5)
    ) == brute_force_top_k(valid_rows, valid_rows, 5)
    assert (
        search.top_inner_products(vectors_df, make_vectors_df(spark, []), 5).count()
        == 0
    )
    assert (
        search.top_inner_products(make_vectors_df(spark, []), vectors_df, 5).count()
        == 0
    )
