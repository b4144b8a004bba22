"""Flatten a parent-child hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadbay.storage import materialise


def find_root_ancestors(edges: DataFrame) -> DataFrame:
    """Return the root ancestor (top_id), depth and chain_state for each (id, parent_id) row.

    A chain is ``rooted`` if it ends at a null parent, ``dangling`` if it ends at a parent that
    doesn't exist, and a ``cycle`` if it never ends. Uses pointer jumping: each pass advances every
    unresolved node to its ancestor's ancestor, so a chain of n edges takes log2(n) passes. Depths
    are contiguous, so once a pass resolves nothing, all remaining nodes lead into cycles. Resolved
    nodes are never rewritten. Both sides of each join are materialised, which lets adaptive query
    execution split the skewed partition of an ancestor with many descendants.
    """
    nodes = materialise(_init_ancestor_pointers(edges), "ancestors")
    resolved = nodes.filter("state IS NOT NULL")
    unresolved = nodes.filter("state IS NULL")
    previous_count = None
    while (unresolved_count := unresolved.count()) not in (0, previous_count):
        updated = materialise(_jump_pointers(unresolved, resolved), "ancestors")
        resolved = resolved.union(updated.filter("state IS NOT NULL"))
        unresolved = updated.filter("state IS NULL")
        previous_count = unresolved_count
    cycles = unresolved.selectExpr("id", "NULL", "NULL", "'cycle'")
    return resolved.selectExpr(
        "id", "top_id", "int(depth) depth", "state chain_state"
    ).union(cycles)


def _init_ancestor_pointers(edges: DataFrame) -> DataFrame:
    """Point each node at its parent, if it exists. Roots bypass the join to avoid null-key skew."""
    parents = edges.selectExpr("id AS parent_id", "TRUE AS found")
    children = edges.filter("parent_id IS NOT NULL").join(parents, "parent_id", "left")
    return children.selectExpr(
        "id",
        "if(found, parent_id, id) AS top_id",
        "if(found, 1L, 0L) AS depth",
        "if(found, NULL, 'dangling') AS state",
    ).union(
        edges.filter("parent_id IS NULL").selectExpr(
            "id", "id AS top_id", "0L", "'rooted'"
        )
    )


def _jump_pointers(unresolved: DataFrame, resolved: DataFrame) -> DataFrame:
    ancestors = resolved.union(unresolved).toDF("via", "top_id", "further", "state")
    joined = unresolved.selectExpr("id", "top_id AS via", "depth").join(
        ancestors, "via"
    )
    return joined.selectExpr("id", "top_id", "depth + further AS depth", "state")
