"""Exact top-k inner product search with a vector-approximation file (Weber, Schek and Blott, 1998)."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    lit,
    percentile_approx,
    posexplode,
    row_number,
)
from pyspark.sql.types import IntegralType

from loadbay.llm.salting import join_salted
from loadbay.llm.texts import to_binary_array, get_bytes_and_offsets
from loadbay.storage import materialise

QUERIES_PER_BLOCK = 16_384
VECTORS_PER_BLOCK = 16_384

_QUERY_BATCH_SIZE = 128
_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "bound": pa.float64()}
)

# Bounds are widened by this fraction of the largest possible score to absorb rounding errors.
_ROUNDING_TOLERANCE = 1e-9

# Fraction of values excluded from the grid at each tail, so that outliers don't widen every cell.
_OUTLIERS = 0.001


class QuantisationGrid(NamedTuple):
    """A uniform grid with ``cells`` equal intervals from ``low`` to ``high`` in each dimension."""

    low: np.ndarray
    high: np.ndarray
    cells: int

    @property
    def width(self) -> np.ndarray:
        return (self.high - self.low) / self.cells

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Return ``vectors`` as a matrix, zero-padded or truncated to the grid's dimensions."""
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(vectors), lengths.max(initial=len(self.low))))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return matrix[:, : len(self.low)]

    def quantise(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's nearest ``cell`` (a byte per dimension) and distance ``outside`` it."""
        exact = self.matrix(vectors)
        clipped = np.clip(exact, self.low, self.high)
        scaled = (clipped - self.low) / np.where(self.width > 0, self.width, 1)
        codes = np.minimum(scaled, self.cells - 1).astype(np.uint8)
        cells = to_binary_array(
            codes.ravel(), np.arange(len(vectors) + 1) * len(self.low)
        )
        clip_distances = np.linalg.norm(exact - clipped, axis=1) * (
            1 + _ROUNDING_TOLERANCE
        )
        return pa.StructArray.from_arrays(
            [cells.cast(pa.binary()), clip_distances], ["cell", "outside"]
        )

    def centres(self, cells: pa.Array) -> np.ndarray:
        codes = get_bytes_and_offsets(cells)[0].reshape(len(cells), len(self.low))
        return self.low + (codes + 0.5) * self.width

    def slack(self, queries: np.ndarray, clip_distances: np.ndarray) -> np.ndarray:
        """Return, per query and vector, the maximum error from scoring against the cell centre."""
        cell_error = self.width / 2 + _ROUNDING_TOLERANCE * np.maximum(
            self.high, -self.low
        )
        clipping_error = np.outer(np.linalg.norm(queries, axis=1), clip_distances)
        return (np.abs(queries) @ cell_error)[:, None] + clipping_error


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, bits: int = 6
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs need ``vec_id`` and a numeric array ``embedding``. Blocks of queries first scan
    vectors quantised to ``bits`` bits per dimension, which bounds every score. Candidates are then
    scored exactly, highest upper bound first, until no remaining bound reaches the query's kth
    score. Integer vectors give integer scores.

    A query never matches the vector with its own id, and gets fewer than ``k`` rows if there are
    too few vectors. Ties are broken by the smaller id. Missing dimensions are treated as 0. Rows
    are skipped if their id or vector is null, a component is null or not finite, or their squared
    norm doesn't fit in 63 bits. Duplicate ids are resolved to the smallest vector. Other columns
    are ignored, and empty input gives empty output.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k must be at least 1, and bits from 1 to 8")
    queries = materialise(_filter_valid_vectors(queries), "queries")
    # Only the first k identical vectors can make the top k, or k + 1 if one has the query's id.
    vectors = _top_n_per_group(
        _filter_valid_vectors(vectors), k + 1, "embedding", col("vec_id")
    )
    vectors = materialise(vectors.drop("rank"), "vectors")
    candidates = materialise(
        _scan_cells(queries, vectors, _build_grid(vectors, 1 << bits), k), "candidates"
    )

    # A high-norm vector can be a candidate for nearly every query, which skews the join.
    candidate_counts = materialise(candidates.groupBy("vec_id").count(), "demand")

    top_k = _score_pairs(
        candidates.limit(0), queries, vectors, candidate_counts.limit(0)
    )
    for batch_size in (2 * k, 16 * k, None):
        batch = (
            _top_n_per_group(candidates, batch_size, "query_id", desc("bound"))
            if batch_size
            else candidates
        )
        scored = top_k.drop("rank").union(
            _score_pairs(batch, queries, vectors, candidate_counts)
        )
        top_k = materialise(
            _top_n_per_group(scored, k, "query_id", desc("score")), "best"
        )
        if (
            batch_size is None
            or (candidates := _prune_candidates(candidates, batch, top_k, k)).isEmpty()
        ):
            break
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_integral = isinstance(
        rows.schema["embedding"].dataType.elementType, IntegralType
    )
    embedding = col("embedding").cast("array<long>" if is_integral else "array<double>")
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        rows.filter(
            col("vec_id").isNotNull()
            & (squared_norm < 2.0**63 * (1 - _ROUNDING_TOLERANCE))
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(embedding).alias("embedding"))
    )


def _top_n_per_group(
    rows: DataFrame, n: int, group_column: str, order: Column
) -> DataFrame:
    """Return each group's top ``n`` rows with their ``rank``; tasks prune rows before the shuffle."""
    rank = row_number().over(Window.partitionBy(group_column).orderBy(order, "vec_id"))
    return rows.withColumn("rank", rank).filter(col("rank") <= n)


def _build_grid(vectors: DataFrame, n_cells: int) -> QuantisationGrid:
    components = vectors.select(posexplode("embedding").alias("dimension", "x"))
    percentiles = percentile_approx("x", [_OUTLIERS, 1 - _OUTLIERS])
    ranges = sorted(components.groupBy("dimension").agg(percentiles).collect())
    low, high = np.array([bounds for _, bounds in ranges], float).reshape(-1, 2).T
    return QuantisationGrid(low, high, n_cells)


def _scan_cells(
    queries: DataFrame, vectors: DataFrame, grid: QuantisationGrid, k: int
) -> DataFrame:
    """Return ``query_id``, ``vec_id`` and upper ``bound`` for pairs the quantised scan can't prune."""
    n_query_blocks = max(math.ceil(queries.count() / QUERIES_PER_BLOCK), 1)
    n_vector_blocks = max(math.ceil(vectors.count() / VECTORS_PER_BLOCK), 1)

    def hash_to_block(n_blocks: int, name: str) -> str:
        return f"pmod(xxhash64(vec_id), {n_blocks}L) AS {name}"

    def replicate_to_blocks(n_blocks: int, name: str) -> str:
        return f"explode(sequence(0L, {n_blocks - 1}L)) AS {name}"

    @arrow_udf("cell binary, outside double")
    def quantise(embeddings: pa.Array) -> pa.Array:
        return grid.quantise(embeddings)

    def scan_tile(query_block: pa.Table, cell_block: pa.Table) -> pa.Table:
        return _select_candidates(query_block, cell_block.sort_by("vec_id"), grid, k)

    cells = vectors.select("vec_id", quantise("embedding").alias("code")).select(
        "vec_id", "code.*"
    )
    tiled_queries = queries.selectExpr(
        "*",
        hash_to_block(n_query_blocks, "y"),
        replicate_to_blocks(n_vector_blocks, "x"),
    )
    tiled_cells = cells.selectExpr(
        "*",
        replicate_to_blocks(n_query_blocks, "y"),
        hash_to_block(n_vector_blocks, "x"),
    )
    tiles = tiled_queries.groupBy("y", "x").cogroup(tiled_cells.groupBy("y", "x"))
    return tiles.applyInArrow(scan_tile, "query_id long, vec_id long, bound double")


def _select_candidates(
    queries: pa.Table, cells: pa.Table, grid: QuantisationGrid, k: int
) -> pa.Table:
    """Keep the vectors whose upper bound reaches the kth best lower bound in this block."""
    if not len(cells):
        return _CANDIDATE_SCHEMA.empty_table()
    vec_ids = cells["vec_id"].to_numpy()
    centres = grid.centres(cells["cell"].combine_chunks())
    candidate_batches = []
    kth = max(len(cells) - k, 0)
    for batch in queries.to_batches(_QUERY_BATCH_SIZE):
        query_ids = batch["vec_id"].to_numpy()
        matrix = grid.matrix(batch["embedding"])
        is_not_self = query_ids[:, None] != vec_ids
        estimates = np.where(is_not_self, matrix @ centres.T, -np.inf)
        max_error = grid.slack(matrix, cells["outside"].to_numpy())
        kth_lower_bound = np.partition(estimates - max_error, kth, axis=1)[:, kth]
        is_candidate = is_not_self & (estimates + max_error >= kth_lower_bound[:, None])
        # An all-zero query scores 0 against every vector, so only the smallest ids can qualify.
        is_candidate[~matrix.any(axis=1), k + 1 :] = False
        rows, columns = np.nonzero(is_candidate)
        upper_bounds = estimates[rows, columns] + max_error[rows, columns]
        candidate_batches.append(
            pa.record_batch(
                [query_ids[rows], vec_ids[columns], upper_bounds], _CANDIDATE_SCHEMA
            )
        )
    return pa.Table.from_batches(candidate_batches, _CANDIDATE_SCHEMA)


def _score_pairs(
    pairs: DataFrame,
    queries: DataFrame,
    vectors: DataFrame,
    candidate_counts: DataFrame,
) -> DataFrame:
    with_embeddings = join_salted(pairs, vectors, "vec_id", sizes=candidate_counts)
    joined = with_embeddings.join(queries.toDF("query_id", "query"), "query_id")
    products = joined.selectExpr(
        "query_id",
        "vec_id",
        "zip_with(query, embedding, (a, b) -> zeroifnull(a * b)) AS terms",
    )
    zero = lit(0).cast(products.schema["terms"].dataType.elementType)
    score = aggregate("terms", zero, lambda acc, x: acc + x)
    return products.select("query_id", "vec_id", score.alias("score"))


def _prune_candidates(
    unread: DataFrame, scored_pairs: DataFrame, top_k: DataFrame, k: int
) -> DataFrame:
    kth_scores = top_k.filter(col("rank") == k).select("query_id", "score")
    viable_candidates = (
        unread.join(kth_scores, "query_id").filter("bound >= score").drop("score")
    )
    return materialise(
        viable_candidates.join(scored_pairs, ["query_id", "vec_id"], "left_anti"),
        "candidates",
    )
