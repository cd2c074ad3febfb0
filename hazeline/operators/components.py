"""Connected components of a graph of any size.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Each component is rewired into a star around its minimum node. The iteration count is
roughly logarithmic in the component size, even for long chains, and the number of edges never grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.joins import salted_join
from hazeline.operators.partitioning import coalesce_batches
from hazeline.sources.scratch import IterationState

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to the minimum id in its ``component``, given edges between the ids ``a`` and ``b``.

    Each component's minimum node is omitted, as are isolated nodes. The result is materialized.
    """
    state = IterationState()
    current_edges = state.advance(edges.select("a", "b"))
    n_tasks = max(1, math.ceil(current_edges.count() / edges_per_task))
    current_edges = state.advance(
        _merge_local_components(current_edges.coalesce(n_tasks), edges_per_task)
    )
    while not _is_star_forest(current_edges):
        current_edges = state.advance(
            _merge_local_components(
                _small_star(_large_star(current_edges)).coalesce(n_tasks),
                edges_per_task,
            )
        )
    return current_edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def merge_roots(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's component after adding the edges in the (2, n) array ``endpoints``."""
    roots = roots.copy()
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _merge_local_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Merge connected components locally within each task. Every output edge has ``a > b``."""

    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, edges_per_task):
            nodes, endpoints = np.unique(
                np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]),
                return_inverse=True,
            )
            roots = nodes[merge_roots(np.arange(len(nodes)), endpoints.reshape(2, -1))]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )

    return edges.mapInArrow(to_stars, "a bigint, b bigint")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = edges.groupBy(F.col("a").alias("node")).agg(
        F.min("b").alias("least")
    )
    joined_df = salted_join(
        edges,
        min_neighbours_df.withColumnRenamed("node", "b"),
        "b",
        spread_by="a",
        how="left",
    )
    return joined_df.select("a", F.coalesce("least", "b").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours_df = edges.groupBy("a").agg(F.min("b").alias("least"))
    source_node = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
    return salted_join(edges, min_neighbours_df, "a", spread_by="b").select(
        source_node.alias("a"), F.col("least").alias("b")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges.select(F.posexplode(F.array("a", "b")).alias("end", "node"))
    degrees_df = endpoints_df.groupBy("node").agg(
        (F.min("end") == 0).alias("points"), F.count("*").alias("degree")
    )
    return degrees_df.filter(F.col("points") & (F.col("degree") > 1)).count() == 0
