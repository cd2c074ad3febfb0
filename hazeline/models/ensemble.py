"""A common node table format for all tree models, independent of the training algorithm.

A row goes to ``left_no`` if its feature ``feature_no`` is at most ``threshold``, otherwise to
``right_no``. Node 0 is a tree's root, and leaves have feature -1. A model's total score for a category
is the sum of that category's ``scores`` over the leaves that a row reaches. ``cover`` is the number of
training rows that reached a node.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.models.routes import RoutingTable, pack_decisions, take_unchecked
from hazeline.sources.filesystem import exists, read_json_file, write_json_file
from hazeline.sources.small import collect_small
from hazeline.sources.tables import prepare_output_path, read_table
from hazeline.standards import FEATURES, N_CLASSES

LEAF = -1

# Totals that differ only by floating-point summation error are tied; ties go to the lowest category.
TIE_TOLERANCE = 1e-12

# Models are sent to executors in groups of trees with up to this many nodes, about 80 MB of arrays.
GROUP_NODES = 1_000_000

_MAX_TREES = 10_000_000

# For trees with up to this many nodes, evaluating every split for every row is faster than traversal.
_COMPARED_NODES = 63

# Distinct split conditions are precomputed for all rows if their count is within these per-tree and total limits.
_CONDITIONS_PER_TREE = 64
_MAX_CONDITIONS = 8192


class Trees(NamedTuple):
    """A model flattened into arrays for Spark tasks. Nodes are indexed across trees, and leaves point to themselves.

    ``question`` maps each node to the id of its split condition (feature and threshold), and ``askers``
    holds one representative node per distinct condition.
    """

    tree_numbers: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    cover: np.ndarray
    scores: np.ndarray
    askers: np.ndarray
    question: np.ndarray

    def leaves(self, root: int, columns: np.ndarray) -> np.ndarray:
        """Return the leaf that each row reaches in one tree. ``columns`` has shape (features, rows)."""
        n_rows = columns.shape[1]
        next_tree = self.roots.searchsorted(root) + 1
        if (
            self.roots[next_tree] if next_tree < len(self.roots) else len(self.feature)
        ) - root <= _COMPARED_NODES:
            return np.full(n_rows, root) + self._leaves_below(root, root, columns)
        return self._follow(np.full(n_rows, root), columns)

    def _follow(self, node: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Traverse the tree from each row's ``node`` and return the leaf it reaches."""
        rows = np.arange(n_rows := len(node))
        while (feature := take_unchecked(self.feature, node)).max(initial=LEAF) != LEAF:
            goes_right = take_unchecked(
                columns, feature * n_rows + rows
            ) > take_unchecked(self.threshold, node)
            node = take_unchecked(self.children, 2 * node + goes_right)
        return node

    def _leaves_below(self, node: int, root: int, columns: np.ndarray) -> np.ndarray:
        """Return the leaf each row would reach from ``node`` in a small tree, as a uint8 offset from ``root``."""
        if self.feature[node] == LEAF:
            return np.uint8(node - root)
        left, right = (
            self._leaves_below(child, root, columns)
            for child in self.children[node].tolist()
        )
        return left ^ (left ^ right) * (
            columns[self.feature[node]] > self.threshold[node]
        ).view(np.uint8)

    def _leaves_by_tree(
        self, roots: Sequence[int], columns: np.ndarray
    ) -> Iterator[np.ndarray]:
        if len(self.askers) > min(_MAX_CONDITIONS, _CONDITIONS_PER_TREE * len(roots)):
            yield from (self.leaves(root, columns) for root in roots)
            return
        decisions = pack_decisions(
            columns[self.feature[node]] > self.threshold[node] for node in self.askers
        )
        for root in roots:
            routes = RoutingTable.of(root, self.question, self.children)
            node = take_unchecked(
                routes.ends, routes.places(decisions, columns.shape[1])
            )
            yield (
                node
                if self.feature.take(routes.ends).max() == LEAF
                else self._follow(node, columns)
            )

    def totals(
        self, columns: np.ndarray, roots: Sequence[int] | None = None
    ) -> np.ndarray:
        """Sum each row's leaf scores per category, over all trees or only those with the given roots."""
        totals = np.zeros((columns.shape[1], N_CLASSES))
        for leaves in self._leaves_by_tree(
            self.roots if roots is None else roots, columns
        ):
            totals += self.scores.take(leaves, axis=0)
        return totals


def predict_categories(totals: np.ndarray) -> np.ndarray:
    """Return the highest-scoring category for each row of totals."""
    return (
        (totals >= totals.max(axis=1, keepdims=True) - TIE_TOLERANCE)
        .argmax(axis=1)
        .astype(np.int32)
    )


def to_feature_matrix(arrays: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into the feature matrix that :class:`Trees` expects."""
    return np.stack([array.to_numpy(zero_copy_only=False) for array in arrays])


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _flatten_trees(nodes: pa.Table) -> Trees:
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    arrays = {
        name: nodes[name].to_numpy() for name in nodes.column_names if name != "scores"
    }
    tree_numbers, roots = np.unique(arrays["tree_no"], return_index=True)
    children = np.stack([arrays["left_no"], arrays["right_no"]], axis=1)
    for root, end in zip(roots, [*roots[1:], len(nodes)]):
        children[root:end] = root + np.searchsorted(
            arrays["node_no"][root:end], children[root:end]
        )
    leaves = np.flatnonzero(arrays["feature_no"] == LEAF)
    children[leaves] = leaves[:, None]
    scores = (
        nodes["scores"].combine_chunks().flatten().to_numpy().reshape(-1, N_CLASSES)
    )
    feature = arrays["feature_no"].astype(np.int64)
    threshold = arrays["threshold"]
    condition_keys = feature * len(nodes) + np.unique(threshold, return_inverse=True)[1]
    _, condition_nodes, condition_ids = np.unique(
        condition_keys, return_index=True, return_inverse=True
    )
    condition_ids = condition_ids.astype(np.int32)
    return Trees(
        tree_numbers,
        roots,
        feature,
        threshold,
        children,
        arrays["cover"],
        scores,
        condition_nodes,
        condition_ids,
    )


def tree_scores(nodes: pa.Table, columns: np.ndarray) -> np.ndarray:
    """Return the (row, category) score matrix for the single tree defined by ``nodes``."""
    tree = _flatten_trees(nodes)
    return tree.scores.take(tree.leaves(0, columns), axis=0)


@dataclass(frozen=True)
class TreeModel:
    """A node table with its feature column names (in feature index order) and training settings."""

    nodes: DataFrame
    features: tuple[str, ...] = FEATURES
    settings: Mapping[str, Any] = field(default_factory=dict)

    @cached_property
    def tree_sizes(self) -> dict[int, int]:
        """The node count of each tree, ordered by tree number."""
        return dict(
            sorted(
                collect_small(
                    self.nodes.groupBy("tree_no").count(), "trees", _MAX_TREES
                )
            )
        )

    @cached_property
    def group_ranges(self) -> list[tuple[int, int]]:
        """The first and last tree number of each group. A tree larger than ``GROUP_NODES`` gets its own group."""
        ranges, group_size = [], GROUP_NODES
        for tree_no, size in self.tree_sizes.items():
            if group_size + size > GROUP_NODES:
                ranges.append((tree_no, tree_no))
                group_size = 0
            ranges[-1], group_size = (ranges[-1][0], tree_no), group_size + size
        return ranges

    @cached_property
    def first_group(self) -> Trees:
        """The first group of trees, cached because it is usually the whole model."""
        return self._load(*self.group_ranges[0])

    def groups(self) -> Iterator[Trees]:
        """Yield the model as flat arrays, one group of trees at a time."""
        yield self.first_group
        yield from (self._load(first, last) for first, last in self.group_ranges[1:])

    def _load(self, first: int, last: int) -> Trees:
        return _flatten_trees(
            self.nodes.filter(F.col("tree_no").between(first, last)).toArrow()
        )


def _model_location(folder: str, name: str) -> str:
    return f"{folder}/tree_nodes.parquet/model={name}"


def save_model(model: TreeModel, folder: str, name: str) -> TreeModel:
    """Save a model to a folder's ``tree_nodes`` table, overwriting any with the same name, and reload it."""
    if not name.isidentifier():
        raise ValueError(
            f"a model name may hold only letters, digits and underscores, not {name!r}"
        )
    spark = model.nodes.sparkSession
    location = _model_location(folder, name)
    prepare_output_path(spark, folder, "tree_nodes.parquet")
    model.nodes.write.mode("overwrite").parquet(location)
    write_json_file(
        spark,
        f"{location}/_model.json",
        {"features": model.features, "settings": dict(model.settings)},
    )
    return load_model(spark, folder, name)


def load_model(spark: SparkSession, folder: str, name: str) -> TreeModel:
    """Load a model from a folder's ``tree_nodes`` table, using the default features if it has no metadata file."""
    nodes = (
        read_table(spark, folder, "tree_nodes")
        .filter(F.col("model") == name)
        .drop("model")
    )
    metadata_path = f"{_model_location(folder, name)}/_model.json"
    if name.isidentifier() and exists(spark, metadata_path):
        metadata = read_json_file(spark, metadata_path)
        return TreeModel(nodes, tuple(metadata["features"]), metadata["settings"])
    model = TreeModel(nodes)
    if not model.group_ranges:
        raise ValueError(f"there is no model {name!r} in {folder}")
    return model


def load_models(spark: SparkSession, folder: str) -> dict[str, TreeModel]:
    """Load all models from a folder's ``tree_nodes`` table, keyed by name."""
    names = collect_small(
        read_table(spark, folder, "tree_nodes").select("model").distinct(),
        "model names",
    )
    if not names:
        raise ValueError(f"there are no models in {folder}")
    return {name: load_model(spark, folder, name) for (name,) in sorted(names)}
