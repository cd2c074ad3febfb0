"""Exact top-k inner product search using columnar branch and bound.

Queries and candidates are partitioned into blocks, and each pair of blocks (a tile) is one task.
Candidates are stored by dimension and scores accumulate over blocks of dimensions. A candidate is pruned
once its remaining dimensions cannot beat the query's current k-th best (de Vries et al., "Efficient k-NN
Search on Vertically Decomposed Data", 2002). Only each tile's top k per query are shuffled again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.tiles import (
    BLOCK_COMPONENTS,
    assign_block,
    count_blocks,
    explode_blocks,
    grid_side,
)
from hazeline.llm.vectors import (
    ColumnarVectors,
    as_matrix,
    is_finite,
    max_vector_length,
    pairs_reaching,
)
from hazeline.sources.scratch import materialize, materialize_with_row_id

_QUERIES_AT_ONCE = 64
_FIRST_STRIP = 64
_WIDEST_STRIP = 1024
_COMPONENTS_PER_BATCH = 1 << 16
_MAX_SQUARED_NORM = 2.0**62
_NO_SCORE = np.iinfo(np.int64).min + 1


def quantize(vector: Column | str, scale: float) -> Column:
    """Convert each component ``x`` to the integer ``floor(scale * x)``. Return null unless all are finite."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    vector_col: str = "embedding",
    skip_own: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer array in ``vector_col`` (see :func:`quantize`), so
    scores are exact. Ties go to the smaller id. ``skip_own`` excludes candidates with the query's id.

    A row is dropped if its id, its vector or any component is null, or if its norm exceeds 2^31,
    since a score could then overflow 64 bits. Short and empty vectors are zero-padded.
    Candidates are not deduplicated; for duplicate query ids, the lexicographically smallest
    vector is used. Other columns are ignored, and empty input returns an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(
        _filter_valid_vectors(queries, vector_col)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates = materialize_with_row_id(_filter_valid_vectors(candidates, vector_col))
    side = grid_side(queries.sparkSession)
    n_columns = count_blocks(_load(candidates, 1), block_components, F.lit(side * side))
    # Each query also needs memory for its k results.
    n_rows = count_blocks(
        _load(queries, 2 * k), block_components, F.ceil(side * side / n_columns)
    )

    def search(tile: pa.Table) -> pa.Table:
        tile_queries = tile.filter(tile["is_query"])
        tile_candidates = tile.filter(pc.invert(tile["is_query"]))
        return _search_tile(tile_queries, tile_candidates.sort_by("id"), k, skip_own)

    query_df = queries.withColumns(
        {"is_query": F.lit(True), "row": assign_block("id", n_rows)}
    )
    candidate_df = candidates.withColumns(
        {"is_query": F.lit(False), "column": assign_block("serial", n_columns)}
    )
    query_df = query_df.withColumn("column", explode_blocks(n_columns))
    candidate_df = candidate_df.withColumn("row", explode_blocks(n_rows))
    tiles = query_df.unionByName(candidate_df.drop("serial")).groupBy("row", "column")
    tile_results = tiles.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    if df.schema[vector_col].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise TypeError(f"{vector_col} must hold integers; quantize it first")
    df = df.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(F.isnotnull("id") & (squared_norm <= _MAX_SQUARED_NORM))


def _load(df: DataFrame, row_overhead: int) -> Column:
    """Count the vector components in a materialized DataFrame, adding ``row_overhead`` per row."""
    return F.lit(df.agg(F.sum(F.size("vector") + row_overhead)).first()[0] or 1)


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    """Return the top ``k`` candidates for each query. ``candidates`` must be sorted by ascending id."""
    n_dims = max(
        max_vector_length(queries["vector"]), max_vector_length(candidates["vector"])
    )
    matrices = as_matrix(queries["vector"], n_dims), as_matrix(
        candidates["vector"], n_dims
    )
    score_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in matrices
    )
    query_vectors, candidate_vectors = map(ColumnarVectors.of, matrices)
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()

    scores = np.full((len(query_vectors), k), _NO_SCORE)
    top_ids = np.zeros((len(query_vectors), k), np.int64)
    for query_start in range(0, len(query_vectors), _QUERIES_AT_ONCE):
        rows = slice(query_start, query_start + _QUERIES_AT_ONCE)
        batch_start = 0
        while batch_start < len(candidate_vectors):
            # Start with small candidate batches to establish a pruning bound for the larger ones.
            batch = slice(
                batch_start,
                batch_start + min(max(batch_start, _FIRST_STRIP), _WIDEST_STRIP),
            )
            # Later ids lose ties, so they must beat the k-th best score by 1. The margin covers rounding error.
            i, j, _ = pairs_reaching(
                query_vectors[rows],
                candidate_vectors[batch],
                scores[rows, -1] + 1.0 - score_bound * 1e-9,
            )
            if skip_own:
                not_self = query_ids[rows][i] != candidate_ids[batch][j]
                i, j = i[not_self], j[not_self]
            if len(i):
                products = _exact_products(*matrices, query_start + i, batch_start + j)
                scores[rows], top_ids[rows] = _merge_top_k(
                    scores[rows], top_ids[rows], i, products, candidate_ids[batch][j]
                )
            batch_start = batch.stop

    has_score = scores != _NO_SCORE
    query_ids = np.repeat(query_ids, has_score.sum(axis=1))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": top_ids[has_score],
            "score": scores[has_score],
        }
    )


def _exact_products(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute exact integer dot products for the pairs ``left[i]``, ``right[j]`` that remain after pruning."""
    batches = np.array_split(
        np.stack([i, j]), 1 + len(i) * left.shape[1] // _COMPONENTS_PER_BATCH, axis=1
    )
    return np.concatenate(
        [
            np.einsum("pd,pd->p", left[left_idx], right[right_idx])
            for left_idx, right_idx in batches
        ]
    )


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_indices: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new results into each query's top k. The sort is stable, so earlier ids win ties."""
    n_queries, k = scores.shape
    query_indices = np.concatenate([np.repeat(np.arange(n_queries), k), query_indices])
    scores = np.append(scores, new_scores)
    ids = np.append(ids, new_ids)
    order = np.lexsort((-scores, query_indices))
    top_indices = order[
        np.searchsorted(query_indices[order], np.arange(n_queries))[:, None]
        + np.arange(k)
    ]
    return scores[top_indices], ids[top_indices]
