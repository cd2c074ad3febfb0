"""Helpers for partitioning an all-pairs comparison into tiles of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Approximate maximum number of vector components per block, regardless of dimensionality (32 MB as doubles).
BLOCK_COMPONENTS = 1 << 22

# Blocks may shrink below their maximum size by up to this factor to keep all cores busy.
_MAX_SHRINK_FACTOR = 16

_TILES_PER_CORE = 4


def grid_side(spark: SparkSession) -> int:
    """Return the side length of a square tile grid large enough to keep all cores busy."""
    return math.ceil(math.sqrt(_TILES_PER_CORE * spark.sparkContext.defaultParallelism))


def count_blocks(total_size: Column, max_block_size: int, wanted: Column) -> Column:
    """Return the block count for ``total_size``: ``wanted``, clamped so blocks are neither too small nor too large.

    Each row is shuffled once per block it is compared with, so extra blocks increase shuffle volume.
    """
    return F.greatest(
        F.ceil(total_size / max_block_size),
        F.least(F.ceil(total_size / max_block_size * _MAX_SHRINK_FACTOR), wanted),
    )


def assign_block(key: Column | str, n_blocks: Column) -> Column:
    """Hash a key to a zero-based block index. Assignment is uniform and deterministic across task retries."""
    return F.pmod(F.xxhash64(key), n_blocks)


def explode_blocks(n_blocks: Column) -> Column:
    """Replicate each row once per block index, from 0 to ``n_blocks - 1``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1))
