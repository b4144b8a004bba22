"""Tests for near-duplicate detection and connected components, against a brute-force reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from loadbay.llm import jobs, linking, near_duplicates, salting
from loadbay.llm.components import connected_components
from loadbay.llm.minhash import SimilarityConfig
from loadbay.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    make_documents_df,
    generate_text,
    collect_row_counts,
)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def smallest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows):
    shingle_sets = {
        doc_id: set(map(hash, shingles(text)))
        for doc_id, text in rows
        if doc_id is not None
    }
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (len(a) + len(b) - overlap)
    ]
    component_ids = smallest_reachable(shingle_sets, edges)
    return Counter(
        (i, len(shingles(text)), component_ids.get(i), component_ids.get(i) == i)
        for i, text in rows
    )


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_job_matches_brute_force(spark, usual_dir, usual_texts):
    assert collect_row_counts(
        jobs.duplicate_components(spark, usual_dir)
    ) == brute_force_near_duplicates(usual_texts.items())


def test_edge_cases_and_pairs_at_similarity_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    boundary_rows = [
        (30, " ".join(words)),
        (31, " ".join(words[:79])),
        (32, " ".join(words[26:])),
    ]
    actual = collect_row_counts(
        find_near_duplicates(
            make_documents_df(spark, EDGE_CASE_DOCUMENTS + boundary_rows)
        )
    )
    assert actual == brute_force_near_duplicates(EDGE_CASE_DOCUMENTS + boundary_rows)
    assert (
        actual[31, 75, 30, False]
        and actual[32, 74, 32, True]
        and actual[5, 1, 4, False]
    )


def test_large_buckets_spanning_many_tiles_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "MAX_TILE_ROWS", 1)
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_HAND", 4)
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_TILE", 40)
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_HAND", 5_000)
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_TILE", 40_000)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 30)
    original = generate_text(1, 150)
    chain_words = generate_text(2, 600).split()
    texts = [apply_random_edits(original, seed, 2 + seed % 5) for seed in range(200)]
    texts += [original] * 50
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 500, 10)]
    texts += [
        f"{generate_text(3, 80)} {generate_text(seed, 25)}" for seed in range(10, 110)
    ]
    rows = list(enumerate(texts))
    assert collect_row_counts(
        find_near_duplicates(make_documents_df(spark, rows))
    ) == brute_force_near_duplicates(rows)


def test_large_bucket_sharing_only_boilerplate_is_not_tiled(spark, monkeypatch):
    def record_grid_heights(members_df, grids_df):
        heights.extend(row.height for row in grids_df.collect())
        return original_stray_tiles(members_df, grids_df)

    heights = []
    original_stray_tiles = linking._stray_tiles
    monkeypatch.setattr(linking, "_stray_tiles", record_grid_heights)
    monkeypatch.setattr(linking, "MAX_TILE_ROWS", 1)
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_HAND", 4)
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_TILE", 20)
    rows = [
        (seed, f"{generate_text(3, 80)} {generate_text(seed, 45)}")
        for seed in range(10, 400)
    ]
    rows.append((400, rows[0][1] + " again"))
    assert collect_row_counts(
        find_near_duplicates(make_documents_df(spark, rows))
    ) == brute_force_near_duplicates(rows)
    assert set(heights) == {1}


def test_keeps_one_document_per_component(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == {
        (i,): 1 for i in (1, 2, 3, 4, 6, 7, 8, None, -10)
    }


def test_id_with_multiple_texts_merges_their_components(spark):
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 60)
    rows = [
        (1, text_a),
        (2, text_b),
        (3, text_a),
        (3, text_b),
        (3, ""),
        (4, text_b),
        (5, ""),
        (None, text_a),
    ]
    actual = collect_row_counts(
        find_near_duplicates(make_documents_df(spark, rows)), "doc_id", "component_id"
    )
    assert actual == {
        (1, 1): 1,
        (2, 1): 1,
        (3, 1): 3,
        (4, 1): 1,
        (5, 5): 1,
        (None, None): 1,
    }


def test_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0


def test_odd_sketch_filter_accepts_threshold_pairs_and_rejects_dissimilar_pairs():
    config = SimilarityConfig()
    for seed in range(200):
        words = generate_text(seed, 204, vocabulary=10**9).split()
        texts = [" ".join(words[:length]) for length in (204, 154, 64)]
        _, _, buckets, sketches = config.sketch(pa.array(texts))
        [(_, candidates)] = config.close_sketches(
            sketches, np.array([0]), np.array([1, 2])
        )
        assert candidates.tolist() == [1] and set(buckets[0]) & set(buckets[1])


def test_components_too_large_for_one_task(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(150)] + [(i, 1000) for i in range(900, 1000)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    component_ids = smallest_reachable({node for edge in edges for node in edge}, edges)
    result_df = connected_components(spark.createDataFrame(edges), links_per_task=60)
    assert collect_row_counts(result_df) == Counter(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )
