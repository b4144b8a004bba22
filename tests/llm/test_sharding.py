"""Tests for sharding, including a comparison with a brute-force search over shard boundaries."""

from collections import defaultdict
from itertools import accumulate, combinations_with_replacement, pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, expr, lit, octet_length

from loadbay.llm import jobs
from loadbay.llm.sharding import (
    assign_shards,
    compute_balanced_boundaries,
    find_min_capacity,
    write_shards,
)
from tests.llm.corpus import collect_row_counts


def max_shard_size(offsets, boundaries):
    return max(
        offsets[end] - offsets[start]
        for start, end in pairwise([0, *boundaries, len(offsets) - 1])
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30), max_size=8), st.integers(1, 4))
def test_boundaries_minimise_max_shard_size(sizes, num_shards):
    offsets = [0, *accumulate(sizes)]
    candidate_boundaries = combinations_with_replacement(
        range(len(offsets)), num_shards - 1
    )
    optimal_size = min(
        max_shard_size(offsets, boundaries) for boundaries in candidate_boundaries
    )
    boundaries = compute_balanced_boundaries(
        offsets, find_min_capacity(offsets, num_shards), num_shards
    )
    assert (
        find_min_capacity(offsets, num_shards)
        == max_shard_size(offsets, boundaries)
        == optimal_size
    )
    assert boundaries == sorted(boundaries) and len(boundaries) == num_shards - 1


@pytest.mark.parametrize("hot_every", [3, 90])
def test_cell_splitting_reaches_group_level_optimum(spark, hot_every):
    skewed_df = spark.range(120_000).selectExpr(
        f"if(id % {hot_every} = 0, -1, id) AS key",
        "pmod(xxhash64(id, 1), 1000) AS bytes",
    )
    sharded_df = assign_shards(skewed_df, col("bytes"), col("key"), 40)
    sharded_pdf = sharded_df.withColumn("place", expr("xxhash64(key) >>> 2")).toPandas()
    group_stats = sharded_pdf.groupby("place").agg(
        size=("bytes", "sum"), shards=("shard", "nunique")
    )
    assert group_stats["shards"].max() == 1
    assert sharded_pdf.sort_values("place")["shard"].is_monotonic_increasing
    shard_sizes = sharded_pdf.groupby("shard")["bytes"].sum()
    assert len(shard_sizes) == 40
    assert shard_sizes.max() == find_min_capacity(
        [0, *accumulate(group_stats["size"].tolist())], 40
    )
    assert_contiguous_slots(sharded_pdf.itertuples())


def test_job_shards_all_documents_and_colocates_duplicates(
    spark, usual_dir, usual_texts
):
    manifest = jobs.shard_manifest(spark, usual_dir).collect()
    assert sorted((row.doc_id, row.size) for row in manifest) == sorted(
        (doc_id, len(text.encode()) + 16) for doc_id, text in usual_texts.items()
    )
    assert {row.shard for row in manifest} == set(range(40))
    text_shard_pairs = {(usual_texts[row.doc_id], row.shard) for row in manifest}
    assert len(text_shard_pairs) == len(set(usual_texts.values()))
    assert_contiguous_slots(manifest)


def test_handles_edge_case_documents_and_empty_input(odd_docs, no_docs):
    size_col = octet_length("text")
    group_col = col("text")
    sharded_df = assign_shards(
        odd_docs.withColumn("shard", lit("old")), size_col, group_col, 40
    )
    assert sharded_df.columns == [*odd_docs.columns, "shard", "slot"]
    assert collect_row_counts(sharded_df, *odd_docs.columns) == collect_row_counts(
        odd_docs
    )
    assert_contiguous_slots(sharded_df.collect())
    assert list(
        collect_row_counts(sharded_df.where("doc_id = 8"), "shard").values()
    ) == [2]
    assert assign_shards(no_docs, size_col, group_col, 40).count() == 0


def test_written_shards_are_sorted_by_slot(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    sharded_df = assign_shards(spark.range(900), lit(1), col("id"), 3)
    output_dir = tmp_path / "shards"
    write_shards(sharded_df, str(output_dir))
    for shard in range(3):
        files = sorted((output_dir / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(300))
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, str(output_dir))
