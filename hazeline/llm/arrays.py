"""Helpers for ragged arrays within tasks and for summing arrays across tasks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PARTIAL_SUM_SCHEMA = "partial binary"

_FAN_IN = 8


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def split_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``budget``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark transfers and stores much faster than an array."""
    buffers = pa.py_buffer((offsets * values.itemsize).astype(np.int32)), pa.py_buffer(
        np.ascontiguousarray(values)
    )
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and offsets. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def partial_sum(values: np.ndarray) -> pa.RecordBatch:
    """Serialize one task's result for :func:`sum_partials`. Values are sent as float32 and summed as float64."""
    return pa.record_batch({"partial": [values.astype(np.float32).tobytes()]})


def sum_partials(partials_df: DataFrame, n_partials: int, size: int) -> np.ndarray:
    """Sum arrays of length ``size`` by tree aggregation, so each process receives only a few of them."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in unpack(batch["partial"], np.float32)[0].reshape(-1, size)
        )
        yield partial_sum(sum(rows, np.zeros(size)))

    while n_partials > _FAN_IN:
        n_partials = math.ceil(n_partials / _FAN_IN)
        partials_df = partials_df.repartition(n_partials).mapInArrow(
            sum_partition, PARTIAL_SUM_SCHEMA
        )
    return sum(
        (np.frombuffer(row.partial, np.float32) for row in partials_df.collect()),
        np.zeros(size),
    )
