"""Helpers for sizing Spark partitions and the Arrow batches within them."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Leaves a task enough memory for several copies of its rows, e.g. in multiple sorts or hash tables.
ROWS_PER_TASK = 400_000


def estimate_task_count(df: DataFrame, weight: int = 1) -> int:
    """Return a task count, at least one per core, that bounds the rows per task for a materialized table.

    Spark sizes shuffle partitions by compressed bytes, which greatly underestimates the in-memory size of readings.
    For memory-intensive operations, each row is counted ``weight`` times.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(weight * df.count() / ROWS_PER_TASK),
    )


def ensure_parallelism(df: DataFrame, *key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` if it has too few partitions to keep all cores busy; otherwise return it as is."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *key) if df.rdd.getNumPartitions() < 2 * cores else df


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of about ``target_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)
