"""Exact SHAP values for tree models.

Uses the path-dependent value function of Lundberg, Erion and Lee, "Consistent Individualized Feature
Attribution for Tree Ensembles" (2018): a split on a known feature follows the row's branch, and any
other split takes the cover-weighted average of its children.

A tree's value function is a sum over its leaves. For each feature ``j`` on a leaf's path, let
``z[j]`` be the fraction of the cover that satisfies its splits, and ``o[j]`` be 1 if the row satisfies
them. The leaf's contribution to feature ``i`` is then its score times

    (o[i] - z[i]) * integral from 0 to 1 of the product over j != i of (z[j] + t (o[j] - z[j])) dt.

The integrand is a polynomial, so Gauss-Legendre quadrature with a few points is exact.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import round_off_noise
from hazeline.models.ensemble import LEAF, TreeModel, Trees
from hazeline.models.scoring import SUMS, sum_over_trees, with_prediction
from hazeline.operators.features import feature_vector
from hazeline.operators.ordering import rank_few
from hazeline.standards import N_CLASSES

ALL_CLASSES = tuple(range(N_CLASSES))

# Default condition for a feature that a path never splits on: (exclusive lower, inclusive upper, cover fraction).
_UNTESTED = (-math.inf, math.inf, 1.0)

# Rows are batched to limit the number of path conditions evaluated at once for a tree.
_TESTS_PER_BATCH = 1 << 21

# A task caches a tree's paths across batches if they contain at most this many conditions.
_MAX_CACHED_TESTS = 512


class _Paths(NamedTuple):
    """A tree's splits, leaf scores and root-to-leaf conditions, the latter as (condition, leaf) matrices."""

    splits: list[tuple[int, float]]
    feature: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    share: np.ndarray
    scores: np.ndarray
    quadrature: list[tuple[float, float]]


def _trace_paths(trees: Trees, root: int) -> _Paths:
    splits = set()
    leaves = []
    conditions = []
    stack = [(root, {})]
    while stack:
        node, path = stack.pop()
        feature = int(trees.feature[node])
        threshold = float(trees.threshold[node])
        if feature == LEAF:
            leaves.append(node)
            conditions.append(
                [(feature_no, *condition) for feature_no, condition in path.items()]
            )
            continue
        splits.add((feature, threshold))
        lower, upper, cover_fraction = path.get(feature, _UNTESTED)
        child_bounds = (lower, min(upper, threshold)), (max(lower, threshold), upper)
        for child, bounds in zip(trees.children[node], child_bounds):
            stack.append(
                (
                    child,
                    path
                    | {
                        feature: (
                            *bounds,
                            cover_fraction * trees.cover[child] / trees.cover[node],
                        )
                    },
                )
            )

    width = max(1, *map(len, conditions))
    feature, lower, upper, cover_fraction = np.array(
        [path + [(0, *_UNTESTED)] * (width - len(path)) for path in conditions]
    ).T
    points, weights = np.polynomial.legendre.leggauss((width + 1) // 2)
    quadrature = list(zip((points + 1) / 2, weights / 2))
    return _Paths(
        sorted(splits),
        feature.astype(int),
        lower,
        upper,
        cover_fraction,
        trees.scores[leaves],
        quadrature,
    )


def _tree_attributions(
    paths: _Paths, category: int, feature_matrix: np.ndarray
) -> np.ndarray:
    """Return one tree's (row, feature) SHAP values. Rows with identical split decisions are computed only once."""
    pattern_ids = np.zeros(feature_matrix.shape[1], np.int64)
    for start in range(0, len(paths.splits), 32):
        for feature, threshold in paths.splits[start : start + 32]:
            pattern_ids += pattern_ids + (feature_matrix[feature] > threshold)
        pattern_ids = pd.factorize(pattern_ids)[0]
    unique_rows = np.empty(pattern_ids.max() + 1, np.int64)
    unique_rows[pattern_ids] = np.arange(len(pattern_ids))

    batches = np.array_split(
        unique_rows,
        min(
            len(unique_rows),
            1 + len(unique_rows) * paths.feature.size // _TESTS_PER_BATCH,
        ),
    )
    return np.concatenate(
        [
            _compute_leaf_attributions(paths, category, feature_matrix[:, batch])
            for batch in batches
        ]
    ).take(pattern_ids, axis=0)


def _compute_leaf_attributions(
    paths: _Paths, category: int, feature_matrix: np.ndarray
) -> np.ndarray:
    values = feature_matrix[paths.feature]
    cover_fraction = paths.share[..., None]
    delta = (
        (values > paths.above[..., None]) & (values <= paths.up_to[..., None])
    ) - cover_fraction
    integral = 0
    for point, weight in paths.quadrature:
        factors = cover_fraction + point * delta
        integral += weight * factors.prod(axis=0) / factors
    contributions = delta * integral * paths.scores[:, category, None]

    shap_values = np.zeros(feature_matrix.shape[::-1])
    for feature in np.unique(paths.feature):
        shap_values[:, feature] = contributions[paths.feature == feature].cumsum(
            axis=0
        )[-1]
    return shap_values


def _attributions(
    trees: Trees,
    category: int,
    feature_matrix: np.ndarray,
    path_cache: dict[int, _Paths] | None = None,
) -> np.ndarray:
    """Return (row, feature) SHAP values for a category. ``path_cache`` stores paths by tree number across calls."""
    total = np.zeros(feature_matrix.shape[::-1])
    path_cache = {} if path_cache is None else path_cache
    has_score = np.logical_or.reduceat(trees.scores[:, category] != 0, trees.roots)
    for tree_no, root in zip(
        trees.tree_numbers[has_score].tolist(), trees.roots[has_score]
    ):
        paths = path_cache.get(tree_no) or _trace_paths(trees, root)
        if paths.feature.size <= _MAX_CACHED_TESTS:
            path_cache[tree_no] = paths
        total += _tree_attributions(paths, category, feature_matrix)
    return total


def _expected_totals(trees: Trees) -> np.ndarray:
    """Sum the leaf scores, weighting each leaf by its fraction of the tree's training rows."""
    root_covers = np.repeat(
        trees.cover[trees.roots], np.diff(trees.roots, append=len(trees.cover))
    )
    return (trees.cover / root_covers * (trees.feature == LEAF)) @ trees.scores


class Explainer:
    """SHAP explainer for models and inputs of any size. Trees are sent to the executors to avoid a shuffle."""

    def __init__(self, model: TreeModel):
        self.features = model.features
        self._model = model
        self._expected = sum(map(_expected_totals, model.groups()))

    def base_value(self, category: Column) -> Column:
        """Return the model's expected score for a category when no feature is known."""
        return F.lit(self._expected.tolist())[category]

    def explain_classes(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        classes: Sequence[int] = ALL_CLASSES,
    ) -> DataFrame:
        """Return ``feature_value``, ``shap`` and ``base_value`` per input row, ``class`` and ``feature``."""
        shap_df = self._with_attributions(df, classes)
        shap_df = shap_df.select(
            *keep_cols, feature_vector(self.features).alias("values"), SUMS
        )
        feature_no = F.col("position") % len(self.features)
        category = F.lit(list(classes))[
            (F.col("position") / len(self.features)).cast("int")
        ]
        # posexplode_outer stops Spark from inferring a non-empty filter, which would evaluate the UDF again.
        return shap_df.select(
            "*", F.posexplode_outer(SUMS).alias("position", "shap")
        ).select(
            *keep_cols,
            category.alias("class"),
            F.lit(list(self.features))[feature_no].alias("feature"),
            F.col("values")[feature_no].alias("feature_value"),
            "shap",
            self.base_value(category).alias("base_value"),
        )

    def mean_sizes(self, df: DataFrame) -> DataFrame:
        """Return the ``mean`` absolute SHAP value of ``n`` rows per ``feature`` and ``class``, without exploding them."""
        mean_exprs = (
            F.expr(
                f"struct('{feature}' AS feature, {category} AS class, avg(abs({SUMS}[{position}])) AS mean)"
            )
            for position, (category, feature) in enumerate(
                itertools.product(ALL_CLASSES, self.features)
            )
        )
        means_df = self._with_attributions(df, ALL_CLASSES).agg(
            F.count("*").alias("n"), F.array(*mean_exprs).alias("cells")
        )
        return means_df.where("n > 0").select("n", F.inline("cells"))

    def _with_attributions(self, df: DataFrame, classes: Sequence[int]) -> DataFrame:
        path_cache = {}

        def explain(trees: Trees, feature_matrix: np.ndarray) -> np.ndarray:
            return np.hstack(
                [
                    _attributions(trees, category, feature_matrix, path_cache)
                    for category in classes
                ]
            )

        return sum_over_trees(df, self._model, explain)

    def explain_predictions(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction``, its ``margin`` and ``base_value``, and a ``shap_<feature>`` for each feature.

        Only the predicted category is explained, so a boosted model evaluates only a fifth of its trees.
        """
        path_cache = {}

        def explain(trees: Trees, inputs: np.ndarray) -> np.ndarray:
            feature_matrix = inputs[:-1]
            predictions = inputs[-1].astype(int)
            shap_values = np.zeros(feature_matrix.shape[::-1])
            for category in np.unique(predictions):
                mask = predictions == category
                shap_values[mask] = _attributions(
                    trees, category, feature_matrix.compress(mask, axis=1), path_cache
                )
            return shap_values

        return sum_over_trees(
            with_prediction(df, self._model), self._model, explain, also=["prediction"]
        ).select(
            *df.columns,
            "prediction",
            F.col("score").alias("margin"),
            self.base_value(F.col("prediction")).alias("base_value"),
            *(
                F.col(SUMS)[feature_no].alias(f"shap_{name}")
                for feature_no, name in enumerate(self.features)
            ),
        )


def feature_importance(shap_df: DataFrame) -> DataFrame:
    """Return each feature's mean absolute SHAP value, overall and per class. ``position`` 1 is least important."""
    grouped = shap_df.groupBy("feature", "class")
    return rank_features(
        grouped.agg(F.count("*").alias("n"), F.avg(F.abs("shap")).alias("mean"))
    )


def rank_features(means_df: DataFrame) -> DataFrame:
    """Compute :func:`feature_importance` from pre-aggregated means per feature and class."""
    class_means = (
        F.max(F.when(F.col("class") == code, F.col("mean"))).alias(f"class_{code}")
        for code in ALL_CLASSES
    )
    return (
        means_df.groupBy("feature")
        .agg(
            F.max("n").alias("n_rows"),
            F.avg("mean").alias("mean_abs_shap"),
            *class_means,
        )
        .withColumn(
            "position", rank_few(round_off_noise(F.col("mean_abs_shap")), "feature")
        )
    )


def with_feature_rank(shap_df: DataFrame) -> DataFrame:
    """Add ``feature_rank`` to one class's materialized SHAP values. Rank 1 has the largest mean absolute value."""
    means_df = shap_df.groupBy("feature").agg(
        round_off_noise(F.avg(F.abs("shap"))).alias("mean")
    )
    ranks_df = means_df.select(
        "feature", rank_few(F.desc("mean"), "feature").alias("feature_rank")
    )
    return shap_df.join(F.broadcast(ranks_df), "feature").select(
        *shap_df.columns, "feature_rank"
    )
