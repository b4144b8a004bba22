"""Compute the connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from loadbay.llm.salting import join_salted
from loadbay.storage import materialise

EDGE_SCHEMA = "node long, other long"
EDGES_PER_TASK = 1_000_000

type Pairs = tuple[np.ndarray, np.ndarray]


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component`` (smallest reachable node), omitting self-mappings.

    Each iteration contracts the graph: every node selects a leader from itself and its neighbours,
    and only edges between different leaders are kept. Leaders are selected by hash, so even a path
    graph shrinks by a constant factor (Lacki, Mirrokni and Wlodarczyk, 2018). Once at most
    ``links_per_task`` edges remain, they are resolved in a single task.
    """
    return _compute_components(edges_df.toDF("node", "other"), links_per_task, seed=0)


def with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``; an isolated node is its own component."""
    joined_df = join_salted(df, components_df, "node", "left")
    return joined_df.withColumn("component", coalesce("component", "node"))


def reduce_to_spanning_edges(edge_batches: Iterable[Pairs]) -> Iterator[pa.RecordBatch]:
    """Reduce a stream of edges to star graphs with the same connectivity, in bounded memory."""
    buffer: list[Pairs] = []
    buffer_size = 0
    for edges in edge_batches:
        buffer.append(edges)
        buffer_size += len(edges[0]) + 16
        if buffer_size > EDGES_PER_TASK:
            yield _build_star_edges(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield _build_star_edges(buffer)


def _build_star_edges(edge_batches: list[Pairs]) -> pa.RecordBatch:
    """Connect each node directly to the smallest node in its component."""
    nodes, endpoints = np.unique(
        np.concatenate(edge_batches, axis=1), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
    )


def _resolve_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [
        (batch["node"].to_numpy(), batch["other"].to_numpy()) for batch in batches
    ]:
        yield _build_star_edges(edges)


def _compute_components(
    edges_df: DataFrame, links_per_task: int, seed: int
) -> DataFrame:
    canonical_df = edges_df.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges_df = materialise(canonical_df.filter("node != other").distinct(), "links")
    if edges_df.count() <= links_per_task:
        resolved_df = edges_df.coalesce(1).mapInArrow(
            _resolve_local_components, EDGE_SCHEMA
        )
        return materialise(resolved_df.toDF("node", "component"), "components")

    candidates_df = edges_df.selectExpr(
        "stack(4, node, node, node, other, other, node, other, other) AS (chooser, choice)"
    )
    leader_expr = min_by("choice", xxhash64("choice", lit(seed)))
    leaders_df = materialise(
        candidates_df.groupBy("chooser").agg(leader_expr).toDF("node", "leader"),
        "leaders",
    )

    def relabel_and_reverse(df: DataFrame) -> DataFrame:
        return join_salted(df, leaders_df, "node").selectExpr(
            "other AS node", "leader AS other"
        )

    contracted_df = relabel_and_reverse(
        materialise(relabel_and_reverse(edges_df), "links-to-leaders")
    )
    leader_components_df = _compute_components(contracted_df, links_per_task, seed + 1)
    members_df = materialise(
        with_component(leaders_df.toDF("member", "node"), leader_components_df),
        "members",
    )
    labels_df = materialise(
        members_df.groupBy("component").agg(F.min("member").alias("name")), "names"
    )
    labelled_df = join_salted(members_df, labels_df, "component").filter(
        "member != name"
    )
    return materialise(
        labelled_df.selectExpr("member AS node", "name AS component"), "components"
    )
