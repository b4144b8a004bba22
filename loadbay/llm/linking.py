"""Cluster similar members of each group without listing all pairs or holding a group in memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from loadbay.llm.components import (
    EDGE_SCHEMA,
    Pairs,
    connected_components,
    reduce_to_spanning_edges,
    with_component,
)
from loadbay.llm.salting import join_salted
from loadbay.sources.batches import iter_rows
from loadbay.storage import materialise

# Up to this many tile rows, replicating a group's members is cheaper than pruning isolated nodes.
MAX_TILE_ROWS = 8


class ComparisonConfig(NamedTuple):
    """Similarity functions and the total member weight that a task compares at a time.

    ``alike`` takes payloads and two arrays of indices into them. It yields the index pairs, one
    index from each array, whose payloads are similar. ``loners`` takes a DataFrame of ``node`` and
    returns, in linear time, nodes that are guaranteed not to match any other.
    """

    alike: Callable[[Sequence[bytes], np.ndarray, np.ndarray], Iterable[Pairs]]
    hand_weight: int
    tile_weight: int
    loners: Callable[[DataFrame], DataFrame]


def cluster_similar_members(
    members: DataFrame, payloads: DataFrame, comparison: ComparisonConfig
) -> DataFrame:
    """Return the same connected components as an all-pairs comparison within each group.

    ``members`` has ``group``, ``node`` and ``weight``; ``payloads`` has ``node`` and ``payload``.
    Small groups are compared directly. Large groups are hashed into small buckets (``hands``) in two
    rounds, which connects a large cluster of similar members in linear time. Only the members still
    outside their group's largest component are then compared with all the others, tile by tile. If
    that would take more than ``MAX_TILE_ROWS`` rows of tiles, isolated nodes are pruned first.
    """
    group_stats = members.groupBy("group").agg(
        expr("count(*) AS size"), expr("sum(weight) AS load")
    )
    bucket_count_expr = f"greatest(1, least(ceil(load / {comparison.hand_weight}), size DIV 4)) AS hands"
    groups = group_stats.filter("size > 1").selectExpr(
        "group", "size AS count", bucket_count_expr
    )
    groups = materialise(groups, "groups")
    members = join_salted(members, groups.drop("count"), "group", sizes=groups)
    members = materialise(members, "group-members")
    components = connected_components(
        _links(_assign_random_tiles(members), payloads, comparison)
    )

    bucketed = members.filter("hands > 1")
    if bucketed.isEmpty():
        return components
    bucketed = materialise(with_component(bucketed, components), "dealt-members")
    grids = _plan_tile_grids(bucketed, comparison.tile_weight)
    if grids.isEmpty():
        return components
    exceeds_max_rows = col("height") > MAX_TILE_ROWS
    if not grids.filter(exceeds_max_rows).isEmpty():
        with_grids = join_salted(bucketed, grids, "group")
        oversized = with_grids.filter(exceeds_max_rows)
        others = with_grids.filter(~exceeds_max_rows)
        isolated_nodes = comparison.loners(oversized.select("node").distinct())
        pruned = others.unionByName(oversized.join(isolated_nodes, "node", "left_anti"))
        bucketed = materialise(pruned.select(bucketed.columns), "sifted")
        grids = _plan_tile_grids(bucketed, comparison.tile_weight)
    remaining_edges = _links(_stray_tiles(bucketed, grids), payloads, comparison)
    return connected_components(components.union(remaining_edges))


def _assign_random_tiles(members: DataFrame) -> DataFrame:
    member_rounds = members.selectExpr(
        "*", "explode(sequence(1, least(hands, 2))) AS deal"
    )
    return member_rounds.selectExpr(
        "xxhash64(group, deal, pmod(xxhash64(node, group, deal), hands)) AS tile",
        "node",
        "node AS component",
        "true AS on_left",
        "true AS on_right",
    )


def _plan_tile_grids(members: DataFrame, tile_weight: int) -> DataFrame:
    """Return the ``largest`` component and tile grid size for each group with multiple components."""
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("load")
    )
    grids = component_weights.groupBy("group").agg(
        expr("max_by(component, load) AS largest"),
        expr(f"ceil((sum(load) - max(load)) / {tile_weight}) AS height"),
        expr(f"ceil(sum(load) / {tile_weight}) AS width"),
    )
    return materialise(grids.filter("height > 0"), "grids")


def _stray_tiles(members: DataFrame, grids: DataFrame) -> DataFrame:
    """Hash members outside the largest component to grid rows, and all members to grid columns."""
    with_coordinates = join_salted(members, grids, "group").selectExpr(
        "*",
        "if(component = largest, -1, pmod(xxhash64(node), height)) AS own_y",
        "pmod(xxhash64(node), width) AS own_x",
    )
    column_tiles = (
        "transform(sequence(0, height - 1), y -> named_struct('y', y, 'x', own_x))"
    )
    row_tiles = (
        "transform(sequence(0, width - 1), x -> named_struct('y', own_y, 'x', x))"
    )
    tiles_expr = f"inline(if(own_y < 0, {column_tiles}, array_union({column_tiles}, {row_tiles})))"
    return with_coordinates.selectExpr("*", tiles_expr).selectExpr(
        "xxhash64(group, y, x) AS tile",
        "node",
        "component",
        "y = own_y AS on_left",
        "x = own_x AS on_right",
    )


def _links(
    tile_assignments: DataFrame, payloads: DataFrame, comparison: ComparisonConfig
) -> DataFrame:
    """Compare each tile's left and right sides and return edges between similar members' components."""
    find_similar_pairs = comparison.alike

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Pairs]:
        for _, tile_rows in groupby(iter_rows(batches), itemgetter(0)):
            _, components, on_left, on_right, tile_payloads = zip(*tile_rows)
            component_ids = np.array(components)
            side_indices = np.flatnonzero(on_left), np.flatnonzero(on_right)
            for left, right in find_similar_pairs(tile_payloads, *side_indices):
                yield component_ids[left], component_ids[right]

    return (
        tile_assignments.join(payloads, "node")
        .select("tile", "component", "on_left", "on_right", "payload")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            lambda batches: reduce_to_spanning_edges(compare_tiles(batches)),
            EDGE_SCHEMA,
        )
    )
