"""BPE merging using a segment tree over the ranks of adjacent pairs.

Leaf i stores ``rank << 32 | i`` for the pair starting at symbol i, and each internal node stores
the minimum of its children, so the root is the leftmost pair with the lowest rank. A merge updates
three leaves and their ancestors, so an n-byte piece takes O(n log n) steps in the worst case.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from loadbay.llm.texts import lengths_to_offsets

NO_SYMBOL = -1
NO_PAIR = np.iinfo(np.int64).max
_POSITION_MASK = 0xFFFFFFFF

# A batch of trees should fit in the CPU cache but be large enough to amortise NumPy call overhead.
_LEAF_BATCH_SIZE = 1 << 16
_MIN_VECTORISED_TREES = 16


class MergeRules:
    """A tokenizer's merge rules as (left id, right id, merged id), in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.merged = np.array([merged_id for _, _, merged_id in merges], np.int64)
        self.ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._pairs = pd.Index(self.ranks, dtype=np.int64)
        self._leaves = np.array(
            [*(rank << 32 for rank in self.ranks.values()), NO_PAIR]
        )

    def leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        return self._leaves[self._pairs.get_indexer(left << 32 | right)] | positions


def merge_pieces(
    symbols: np.ndarray, offsets: np.ndarray, rules: MergeRules
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges within each piece delimited by ``offsets``; return the token ids and new offsets."""
    symbols = np.append(symbols, NO_SYMBOL).astype(np.int64)
    lengths = np.diff(offsets)
    # Each tree is wider than its piece, so at least one padding leaf separates it from the next.
    depths = np.frexp(lengths)[1]
    for depth in np.unique(depths[lengths > 1]).tolist():
        piece_indices = np.flatnonzero(depths == depth)
        leaf_indices = np.arange(1 << depth)
        batch_size = max(_LEAF_BATCH_SIZE >> depth, 1)
        for start in range(0, len(piece_indices), batch_size):
            batch = piece_indices[start : start + batch_size, None]
            positions = np.where(
                leaf_indices < lengths[batch], offsets[batch] + leaf_indices, -1
            ).ravel()
            merge_fn = (
                _merge_vectorised
                if len(batch) >= _MIN_VECTORISED_TREES
                else _merge_sequential
            )
            padded = symbols[positions]
            symbols[positions] = merge_fn(
                padded, _build_tree_levels(padded, depth, rules), rules
            )
    keep_mask = symbols != NO_SYMBOL
    return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def _build_tree_levels(
    symbols: np.ndarray, depth: int, rules: MergeRules
) -> list[np.ndarray]:
    """Build a batch of trees as one array per level, leaves first; node i has parent ``i >> 1``."""
    levels = [rules.leaves(symbols, np.roll(symbols, -1), np.arange(len(symbols)))]
    for _ in range(depth):
        levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
    return levels


def _merge_vectorised(
    symbols: np.ndarray, levels: list[np.ndarray], rules: MergeRules
) -> np.ndarray:
    """Apply one merge per tree in each vectorised step until no mergeable pairs remain."""
    next_index = np.arange(len(symbols)) + 1
    prev_index = np.arange(len(symbols)) - 1
    while len(roots := levels[-1][levels[-1] != NO_PAIR]):
        left = roots & _POSITION_MASK
        before, right = prev_index[left], next_index[left]
        after = next_index[right]
        merged_ids = rules.merged[roots >> 32]
        symbols[left], symbols[right] = merged_ids, NO_SYMBOL
        next_index[left], prev_index[after] = after, left
        levels[0][before] = rules.leaves(
            symbols[before], merged_ids, before & _POSITION_MASK
        )
        levels[0][left] = rules.leaves(merged_ids, symbols[after], left)
        levels[0][right] = NO_PAIR
        nodes = np.concatenate([before, left, right])
        for children, parents in pairwise(levels):
            min_child = np.minimum(children[nodes], children[nodes ^ 1])
            nodes >>= 1
            parents[nodes] = min_child
    return symbols


def _merge_sequential(
    padded: np.ndarray, tree_levels: list[np.ndarray], rules: MergeRules
) -> list[int]:
    """Merge one tree at a time, which is faster for a few long pieces that need many merges."""
    symbols = padded.tolist()
    levels = [level.tolist() for level in tree_levels]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(symbols) - 1))

    def update_leaf(node: int) -> None:
        rank = rules.ranks.get(symbols[node] << 32 | symbols[next_index[node]])
        levels[0][node] = NO_PAIR if rank is None else rank << 32 | node
        for children, parents in pairwise(levels):
            min_child = min(children[node], children[node ^ 1])
            node >>= 1
            if parents[node] == min_child:
                break
            parents[node] = min_child

    for piece_index in range(len(levels[-1])):
        while (root := levels[-1][piece_index]) != NO_PAIR:
            left = root & _POSITION_MASK
            before, right = prev_index[left], next_index[left]
            after = next_index[right]
            symbols[left], symbols[right] = int(rules.merged[root >> 32]), NO_SYMBOL
            next_index[left], prev_index[after] = after, left
            update_leaf(right)
            update_leaf(left)
            if symbols[before] != NO_SYMBOL:
                update_leaf(before)
    return symbols
