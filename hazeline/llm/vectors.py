"""Columnar embedding layout and inner products with pruning, shared by vector search and deduplication."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.numbers import finite_or_null

DIMENSION_BLOCKS = 8

# Once only this fraction of pairs remains, processing them by index is cheaper than a dense matrix product.
_COMPACTION_THRESHOLD = 1 / 32


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its elements are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: finite_or_null(x.cast("double")).isNotNull()),
        F.lit(False),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a matrix, zero-padded to ``width``."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def max_vector_length(vectors: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py() or 0


@dataclass(frozen=True)
class ColumnarVectors:
    """Vectors stored as dimension-major doubles: ``blocks[b, d, i]`` is dimension ``d`` of block ``b`` of vector ``i``.

    Each block ends with two extra rows: its residual norm (the norm of all later blocks) and the
    previous block's residual norm.
    """

    blocks: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> ColumnarVectors:
        dims_per_block = math.ceil(matrix.shape[1] / DIMENSION_BLOCKS)
        blocks = np.zeros((DIMENSION_BLOCKS, dims_per_block + 2, len(matrix)))
        for block, dimensions in zip(
            blocks, np.array_split(matrix.T, DIMENSION_BLOCKS)
        ):
            block[: len(dimensions)] = dimensions
        squared_norms = np.einsum("bdi,bdi->bi", blocks, blocks)
        blocks[:-1, -2] = blocks[1:, -1] = np.sqrt(
            np.cumsum(squared_norms[:0:-1], axis=0)[::-1]
        )
        return cls(blocks)

    def __len__(self) -> int:
        return self.blocks.shape[2]

    def __getitem__(self, index: slice) -> ColumnarVectors:
        return ColumnarVectors(self.blocks[:, :, index])


def pairs_reaching(
    left: ColumnarVectors, right: ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return indices ``i`` and ``j`` and the inner product (up to rounding) of each pair that meets ``thresholds[i]``.

    Products are accumulated block by block. By the Cauchy-Schwarz inequality, the remaining blocks
    add at most the product of their norms, so a pair is pruned once this upper bound falls below its
    threshold. When few candidates remain, they are compacted into index arrays and only those are updated.

    A single multiplication per block adds its partial product and residual bound and subtracts the
    previous residual bound. After the last block, the upper bound equals the inner product.
    """
    left_blocks = left.blocks.copy()
    left_blocks[:, -1] *= -1
    bounds, delta = np.zeros((2, len(left), len(right)))
    for dense_block in range(DIMENSION_BLOCKS):
        bounds += np.matmul(
            left_blocks[dense_block].T, right.blocks[dense_block], out=delta
        )
        candidates = bounds >= thresholds[:, None]
        if np.count_nonzero(candidates) <= _COMPACTION_THRESHOLD * candidates.size:
            break

    i, j = np.divmod(np.flatnonzero(candidates), len(right))
    bounds = bounds[i, j]
    for block in range(dense_block + 1, DIMENSION_BLOCKS):
        if not len(bounds):
            break
        bounds += np.einsum(
            "dp,dp->p",
            left_blocks[block].take(i, axis=1),
            right.blocks[block].take(j, axis=1),
        )
        candidates = np.flatnonzero(bounds >= thresholds[i])
        i = i[candidates]
        j = j[candidates]
        bounds = bounds[candidates]
    return i, j, bounds
