"""Near-duplicate document detection and deduplication."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor

from loadbay.llm.components import connected_components, with_component
from loadbay.llm.linking import ComparisonConfig, cluster_similar_members
from loadbay.llm.minhash import SKETCH_SCHEMA, SimilarityConfig
from loadbay.llm.salting import join_salted
from loadbay.llm.selection import build_key_filter, exclude_doc_ids
from loadbay.llm.texts import map_texts, to_valid_utf8
from loadbay.storage import materialise

SKETCHES_PER_HAND, SKETCHES_PER_TILE = 64, 8192
SHINGLES_PER_HAND = 100_000
SHINGLES_PER_TILE = 1_500_000

# Fixed weight added to each set's shingle count, which bounds the number of sets per tile.
_BASE_SET_WEIGHT = 1000


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents are linked if the similarity of their word shingle sets (ASCII lower-cased) meets
    the threshold. ``component_id`` is the smallest id in the connected component, and only that
    document is ``kept``. Identical sets are collapsed to one representative. Representatives that
    share a MinHash band and have similar odd sketches form candidate groups, which are then
    verified against the full shingle sets.

    A text shorter than a shingle counts as one shingle, a null or wordless text is never linked,
    and long texts are not truncated. Rows with the same id are treated as one document with the
    union of their links. Rows with a null id are kept, with a null component. Other columns are
    ignored, and empty input gives empty output.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("node"), to_valid_utf8().alias("text")
    )
    sketches = materialise(
        map_texts(texts, similarity.sketch, SKETCH_SCHEMA), "sketches"
    )
    linkable = sketches.filter("n_shingles > 0 AND node IS NOT NULL")
    by_set = linkable.groupBy("digest", "n_shingles", "buckets", "odd_sketch")
    representatives = materialise(by_set.agg(F.min("node").alias("node")), "originals")

    buckets = representatives.selectExpr(
        "explode(buckets) AS group", "node", "1 AS weight"
    )
    buckets = (
        buckets
        if _find_duplicate_ids(representatives).isEmpty()
        else buckets.distinct()
    )
    candidate_groups = _find_candidate_groups(
        buckets, representatives, texts, similarity
    )
    components = _verify_candidate_groups(candidate_groups, texts, similarity)
    rows = sketches.select("node", "n_shingles", "digest")
    return _propagate_components(
        rows, representatives.select("digest", "node"), components
    ).selectExpr(
        "node AS doc_id",
        "n_shingles",
        "component AS component_id",
        "node <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns.

    Rows with the same id and text are deduplicated to one.
    """
    dedup_results = materialise(
        find_near_duplicates(docs, similarity), "duplicate-verdicts"
    )
    kept_docs = exclude_doc_ids(docs, dedup_results.filter("NOT kept"))
    duplicate_ids = (
        dedup_results.filter("kept").groupBy("doc_id").count().filter("count > 1")
    )
    return (
        kept_docs
        if duplicate_ids.isEmpty()
        else kept_docs.dropDuplicates(["doc_id", "text"])
    )


def _propagate_components(
    rows: DataFrame, representatives: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign each row the ``component`` of its shingle set's representative.

    Exact duplicates are left out of the graph, however many there are. Only ids shared by several
    sets are added to it, because they connect those sets.
    """
    if _find_duplicate_ids(rows).isEmpty():
        rows = rows.withColumn("component", col("node"))
    else:
        versions = materialise(rows.select("node", "digest").distinct(), "versions")
        shared_id_versions = join_salted(
            versions, _find_duplicate_ids(versions), "node"
        )
        shared_id_edges = join_salted(
            shared_id_versions, representatives.toDF("digest", "other"), "digest"
        )
        components = connected_components(
            components.union(shared_id_edges.select("node", "other"))
        )
        rows = materialise(with_component(rows, components), "tied-rows")
    set_components = with_component(representatives, components).selectExpr(
        "digest", "component AS of_set"
    )
    joined = join_salted(
        rows, materialise(set_components, "set-components"), "digest", "left"
    )
    return joined.withColumn(
        "component", expr("nvl2(node, least(component, of_set), NULL)")
    )


def _find_duplicate_ids(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("node")
        .count()
        .filter("count > 1 AND node IS NOT NULL")
        .select("node")
    )


def _find_candidate_groups(
    buckets: DataFrame,
    representatives: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``node`` and ``group`` for documents whose sketch matches another document's."""
    find_isolated = partial(_find_isolated_nodes, texts, similarity)
    clusters = cluster_similar_members(
        buckets,
        representatives.selectExpr("node", "odd_sketch AS payload"),
        ComparisonConfig(
            similarity.close_sketches,
            SKETCHES_PER_HAND,
            SKETCHES_PER_TILE,
            find_isolated,
        ),
    )
    members = clusters.selectExpr(
        "explode(array(node, component)) AS node", "component AS group"
    )
    return materialise(members.distinct(), "neighbourhoods")


def _verify_candidate_groups(
    candidate_groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split each candidate group into connected components by comparing full shingle sets."""

    def serialise_shingle_sets(text_batch: pa.Array) -> list[list]:
        shingle_sets = similarity.shingle_sets(text_batch)
        return [
            [len(shingles) for shingles in shingle_sets],
            [shingles.tobytes() for shingles in shingle_sets],
        ]

    candidate_texts = texts.join(
        build_key_filter(candidate_groups.select("node")), "node", "left_semi"
    )
    sets_df = map_texts(
        candidate_texts, serialise_shingle_sets, "size long, payload binary"
    ).filter("size > 0")
    sets_df = materialise(sets_df, "shingle-sets")
    if not _find_duplicate_ids(sets_df).isEmpty():
        sets_df = materialise(sets_df.distinct(), "distinct-sets")
    weights = sets_df.groupBy("node").agg(
        F.sum(col("size") + _BASE_SET_WEIGHT).alias("weight")
    )
    find_isolated = partial(_find_isolated_nodes, texts, similarity)
    return cluster_similar_members(
        candidate_groups.join(weights, "node"),
        sets_df.select("node", "payload"),
        ComparisonConfig(
            similarity.similar_sets, SHINGLES_PER_HAND, SHINGLES_PER_TILE, find_isolated
        ),
    )


def _find_isolated_nodes(
    texts: DataFrame, similarity: SimilarityConfig, crowd: DataFrame
) -> DataFrame:
    """Return the nodes in ``crowd`` that share too few shingles with all the rest to be linked.

    This prunes the oversized buckets caused by very common passages such as boilerplate.
    """

    def compute_shingle_sets(text_batch: pa.Array) -> list[list]:
        shingle_sets = similarity.shingle_sets(text_batch)
        return [
            [len(shingles) for shingles in shingle_sets],
            [shingles.view(np.int64) for shingles in shingle_sets],
        ]

    members = texts.join(build_key_filter(crowd), "node", "left_semi")
    sets_df = materialise(
        map_texts(members, compute_shingle_sets, "size long, shingles array<long>"),
        "crowd",
    )
    unshared_counts = (
        sets_df.select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    sizes = sets_df.groupBy("node").agg(
        F.sum("size").alias("size"), F.min("size").alias("smallest")
    )
    is_isolated = col("size") - col("unshared") < floor(
        similarity.threshold * col("smallest")
    )
    return sizes.join(unshared_counts, "node").filter(is_isolated).select("node")
