"""Exact near-duplicate detection for embeddings, using tiled comparison in PCA order.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity but concentrates
the variance in the leading dimensions. Those are multiplied first, and a pair is pruned once the
norms of the remaining dimensions show that it cannot reach the threshold. Pairs too far apart on the
first axis are skipped entirely. Identical vectors are deduplicated before comparison, and each tile
emits link counts and a spanning forest instead of all its matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import PARTIAL_SUM_SCHEMA, partial_sum, sum_partials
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
from hazeline.operators.components import connected_components, merge_roots
from hazeline.operators.joins import join_lookup
from hazeline.sources.scratch import materialize

# Caps the rotation matrix at 8 MB. Any further dimensions are compared unrotated.
_MAX_ROTATED_DIMENSIONS = 1024

# Rounding error from rotation is far below this. Pairs this close to the threshold are rechecked unrotated.
_MARGIN = 1e-9

# Tiles are processed in patches with this many vectors per side, sized to fit in the CPU cache.
_PATCH_HEIGHT, _PATCH_WIDTH = 128, 512


def find_near_vectors(
    df: DataFrame,
    threshold: float,
    vector: str = "embedding",
    within: str | None = None,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Cluster near-duplicates by linking vectors whose cosine similarity is at least ``threshold``.

    Return ``vec_id, n_links, component_id, kept`` for each row. ``n_links`` counts its direct neighbours,
    ``component_id`` is the smallest id in its connected component, and ``kept`` flags the row with that
    id. If ``within`` is set, only rows with the same value in that column are compared.

    A row has no links if its id or ``within`` value is null, or if its vector is null, empty, zero or
    has a null or non-finite element. Shorter vectors are zero-padded. Duplicate rows link to each
    other, and rows with the same id share a connected component. Other columns are ignored, and
    empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    group = F.col(within) if within else F.lit(0)
    is_valid = (
        F.isnotnull("vec_id")
        & group.isNotNull()
        & is_finite(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    df = df.select(
        F.col("vec_id").cast("long"),
        group.alias("group"),
        F.col(vector).alias("vector"),
        is_valid.alias("usable"),
    )
    # Two independent 64-bit hashes of the group and vector form the join key, so the join does not need the vector.
    df = df.withColumn(
        "key",
        F.struct(*(F.xxhash64(F.lit(seed), "group", "vector") for seed in (1, 2))),
    )
    distinct_vectors = materialize(
        df.filter("usable")
        .groupBy("key", "group", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )

    links = materialize(
        _compare_block_pairs(distinct_vectors, threshold, block_components)
    )
    components = connected_components(
        links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    duplicate_links = distinct_vectors.filter("copies > 1").select(
        "key", "node", (F.col("copies") - 1).alias("n_links")
    )
    links_by_node = (
        links.drop("root").unionByName(duplicate_links).groupBy("key", "node")
    )
    node_stats = materialize(
        links_by_node.agg(F.sum("n_links").alias("n_links")).join(
            components, "node", "left"
        )
    )

    component = F.coalesce(
        F.when(F.col("usable"), F.coalesce("component", "node")), "vec_id"
    )
    return join_lookup(
        df.select("vec_id", "usable", "key"),
        node_stats,
        "key",
        "left",
        spread_by="vec_id",
    ).select(
        "vec_id",
        F.zeroifnull(F.when(F.col("usable"), F.col("n_links"))).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Compute the PCA rotation of the normalized vectors, with axes as columns in descending order of variance."""
    width = min(
        vectors.agg(F.max(F.size("vector"))).first()[0] or 1, _MAX_ROTATED_DIMENSIONS
    )

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.pad(
                _l2_normalize(_rescale_vectors(batch["vector"], width))[:, :width],
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            total += augmented.T @ augmented
        yield partial_sum(total)

    vectors = vectors.select("vector")
    sums = sum_partials(
        vectors.mapInArrow(accumulate_moments, PARTIAL_SUM_SCHEMA),
        vectors.rdd.getNumPartitions(),
        (width + 1) ** 2,
    )
    sums = sums.reshape(width + 1, -1)
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / max(
        sums[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1].copy()


def _compare_block_pairs(
    distinct_vectors: DataFrame, threshold: float, block_components: int
) -> DataFrame:
    """Partition each group into blocks and compare each block pair, including self-pairs, as a separate tile."""
    axes = principal_axes(distinct_vectors)
    target_blocks = F.lit(grid_side(distinct_vectors.sparkSession))
    n_blocks = count_blocks(
        F.sum(F.size("vector")), block_components, target_blocks
    ).alias("n_blocks")
    assigned = join_lookup(
        distinct_vectors,
        materialize(distinct_vectors.groupBy("group").agg(n_blocks)),
        "group",
        spread_by="node",
    )
    assigned = assigned.withColumn("block", assign_block("key", F.col("n_blocks")))
    assigned = assigned.withColumn("other", explode_blocks(F.col("n_blocks")))
    tiles = assigned.withColumns(
        {"row": F.least("block", "other"), "column": F.greatest("block", "other")}
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, axes, threshold)

    schema = distinct_vectors.select(
        "key", "node", F.col("node").alias("root"), F.col("copies").alias("n_links")
    ).schema
    return (
        tiles.drop("other", "n_blocks")
        .groupBy("group", "row", "column")
        .applyInArrow(find_links, schema)
    )


def _link_tile(tile: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Return the number of linked rows and the local component ``root`` for each vector with links in a tile."""
    vectors = _rescale_vectors(tile["vector"], len(axes))
    rotated = _l2_normalize(vectors)
    rotated[:, : len(axes)] = rotated[:, : len(axes)] @ axes
    order = np.lexsort(
        (tile["node"].to_numpy(), rotated[:, 0], tile["block"].to_numpy())
    )
    rotated = rotated[order]
    columnar = ColumnarVectors.of(rotated)
    row_counts = tile["copies"].to_numpy()

    n_left = pc.sum(pc.equal(tile["block"], tile["row"])).as_py()
    on_diagonal = tile["row"][0] == tile["column"][0]
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    min_cosine = threshold - _MARGIN
    for left, right in _find_candidate_patches(
        rotated[:, 0].copy(), n_left, on_diagonal, math.sqrt(2 - 2 * min_cosine)
    ):
        i, j, cosines = pairs_reaching(
            columnar[left], columnar[right], np.full(left.stop - left.start, min_cosine)
        )
        if not len(cosines):
            continue
        edges = order[np.stack([i + left.start, j + right.start])]
        borderline = cosines < threshold + _MARGIN
        cosines[borderline] = _cosine_similarities(*vectors[edges[:, borderline]])
        edges = edges[:, (i + left.start < j + right.start) & (cosines >= threshold)]
        np.add.at(n_links, edges.ravel(), row_counts[edges[::-1]].ravel())
        roots = merge_roots(roots, edges)
    result = tile.select(["key", "node"]).append_column(
        "root", tile["node"].take(roots)
    )
    return result.append_column("n_links", [n_links]).filter(n_links > 0)


def _find_candidate_patches(
    first_axis: np.ndarray, n_left: int, on_diagonal: bool, radius: float
) -> Iterator[tuple[slice, slice]]:
    """Yield the patches that may contain a pair within ``radius``. Each block must be sorted ascending by ``first_axis``."""
    for start in range(0, n_left, _PATCH_HEIGHT):
        stop = min(start + _PATCH_HEIGHT, n_left)
        right_offset = start if on_diagonal else n_left
        right_start, right_stop = right_offset + np.searchsorted(
            first_axis[right_offset:],
            [first_axis[start] - radius, first_axis[stop - 1] + radius],
        )
        for column in range(right_start, right_stop, _PATCH_WIDTH):
            yield slice(start, stop), slice(
                column, min(column + _PATCH_WIDTH, right_stop)
            )


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray, min_width: int) -> np.ndarray:
    """Convert vectors to doubles and scale each exactly by a power of two to avoid overflow and underflow when squaring."""
    matrix = as_matrix(vectors, max(max_vector_length(vectors), min_width)).astype(
        np.float64
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )
