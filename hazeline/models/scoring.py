"""Predictions of tree models.

Whatever a model says about a row is a sum over its trees. The model therefore goes to the rows in
groups of bounded size, and each row carries its sums from one group to the next. Nothing is shuffled.

A fully grown forest can be far larger than the rows that it scores, such as one per station. Then the
rows go to the trees, and no node passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import argmax_with_tolerance
from hazeline.models.ensemble import (
    TIE_TOLERANCE,
    TreeModel,
    Trees,
    as_lists,
    to_feature_matrix,
    tree_scores,
    predict_categories,
)
from hazeline.operators.features import filled
from hazeline.sources.scratch import IterationState, materialize
from hazeline.sources.small import create_local_df
from hazeline.standards import HOUR_KEY, N_CLASSES

SUMS = "_sums"

# What a group of trees adds to the sums of some rows, given their (feature, row) matrix.
Term = Callable[[Trees, np.ndarray], np.ndarray]


def _as_matrix(sums: pa.Array) -> np.ndarray:
    return sums.flatten().to_numpy().reshape(len(sums), -1)


def _accumulate_tree_group(
    rows: DataFrame,
    trees: Trees,
    inputs: Sequence[str],
    term: Term,
    finish: Callable[[np.ndarray], pa.Array] = as_lists,
    result_type: str = "array<double>",
) -> DataFrame:
    def add(*columns: pa.Array) -> pa.Array:
        return finish(
            _as_matrix(columns[0]) + term(trees, to_feature_matrix(columns[1:]))
        )

    add.__name__ = term.__name__
    return rows.withColumn(
        SUMS, F.arrow_udf(add, result_type)(SUMS, *map(filled, inputs))
    )


def _iter_tree_groups(
    rows: DataFrame, model: TreeModel, inputs: Sequence[str], term: Term
) -> Iterator[tuple[Trees, DataFrame]]:
    """Each group of trees, with the rows and their sums over the groups before it."""
    state = IterationState()
    rows = rows.withColumn(SUMS, F.array(F.lit(0.0)))
    for number, trees in enumerate(model.groups(), start=1):
        yield trees, rows
        if number < len(model.group_ranges):
            rows = state.advance(_accumulate_tree_group(rows, trees, inputs, term))


def sum_over_trees(
    rows: DataFrame,
    model: TreeModel,
    term: Term,
    also: Sequence[str] = (),
    finish: Callable[[np.ndarray], pa.Array] = as_lists,
    result_type: str = "array<double>",
) -> DataFrame:
    """Add the column ``SUMS``: what ``finish`` makes of the sum of ``term`` over all groups of trees.

    ``term`` sees the model's features, followed by the numeric columns ``also``.
    """
    inputs = [*model.features, *also]
    for trees, so_far in _iter_tree_groups(rows, model, inputs, term):
        last = so_far, trees
    return _accumulate_tree_group(*last, inputs, term, finish, result_type)


def _predict_tree_parallel(rows: DataFrame, model: TreeModel) -> DataFrame:
    """Each tree meets a copy of the rows in a task, and a row's scores are then added in the order of the trees."""
    spark = rows.sparkSession
    features = model.features

    def visit(nodes: pa.Table, visitors: pa.Table) -> pa.Table:
        scores = tree_scores(
            nodes, to_feature_matrix([visitors[name] for name in features])
        )
        return visitors.select(["_row", "tree_no"]).append_column(
            "scores", as_lists(scores)
        )

    numbered = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    trees = create_local_df(
        spark, zip(model.tree_sizes), model.nodes.select("tree_no").schema
    )
    copies = numbered.select("_row", *map(filled, features)).crossJoin(
        F.broadcast(trees)
    )
    n_tasks = max(spark.sparkContext.defaultParallelism, 2 * len(model.group_ranges))
    nodes, visitors = (
        side.repartition(n_tasks, "tree_no").groupBy("tree_no")
        for side in (model.nodes, copies)
    )
    votes = nodes.cogroup(visitors).applyInArrow(
        visit, "_row bigint, tree_no bigint, scores array<double>"
    )

    in_order = F.sort_array(F.collect_list(F.struct("tree_no", "scores")))
    sums = F.aggregate(
        in_order,
        F.lit([0.0] * N_CLASSES),
        lambda so_far, vote: F.zip_with(so_far, vote.scores, lambda a, b: a + b),
    )
    prediction = argmax_with_tolerance(F.col(SUMS), TIE_TOLERANCE).alias("prediction")
    totals = numbered.join(votes.groupBy("_row").agg(sums.alias(SUMS)), "_row")
    return materialize(
        totals.select(*rows.columns, prediction, F.array_max(SUMS).alias("score"))
    )


def with_prediction(rows: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``prediction``, the category with the greatest total or the lowest of several, and that ``score``."""
    if len(model.group_ranges) > 1 and rows.count() * len(model.tree_sizes) <= sum(
        model.tree_sizes.values()
    ):
        return _predict_tree_parallel(rows, model)

    def decide(totals: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [predict_categories(totals), totals.max(axis=1)], ["prediction", "score"]
        )

    voted = sum_over_trees(
        rows,
        model,
        Trees.totals,
        finish=decide,
        result_type="prediction int, score double",
    )
    return voted.select(*rows.columns, f"{SUMS}.*")


def predict_with_models(
    labelled: DataFrame, models: Mapping[str, TreeModel]
) -> DataFrame:
    """A prediction log: one row per model and labelled row."""
    logs = (
        with_prediction(labelled, model).select(
            F.lit(name).alias("model"),
            *HOUR_KEY,
            F.col("category").alias("label"),
            "prediction",
            "score",
        )
        for name, model in models.items()
    )
    return reduce(DataFrame.unionByName, logs)


def loss_by_round(labelled: DataFrame, model: TreeModel) -> DataFrame:
    """Softmax log loss and accuracy of a boosted model after each of its rounds.

    One walk over the trees serves all rounds, and a task emits only its sums per round.
    """
    rows = labelled.select("category", *map(filled, model.features))
    sums = []
    next_trees = [first for first, _ in model.group_ranges[1:]]
    for number, (trees, so_far) in enumerate(
        _iter_tree_groups(rows, model, model.features, Trees.totals)
    ):
        if number < len(next_trees):
            sums.append(
                materialize(
                    _sum_losses(so_far, trees).filter(
                        F.col("round") < next_trees[number] // N_CLASSES
                    )
                )
            )
        else:
            sums.append(_sum_losses(so_far, trees))
    n = F.sum("n")
    return (
        reduce(DataFrame.unionByName, sums)
        .groupBy((F.col("round") + 1).cast("int").alias("round_no"))
        .agg(
            n.alias("n"),
            (F.sum("loss") / n).alias("log_loss"),
            (F.sum("hits") / n).alias("accuracy"),
        )
    )


def _sum_losses(rows: DataFrame, trees: Trees) -> DataFrame:
    """Partial sums after each ``round``, counted from 0, that a group has trees of."""
    round_of_tree = trees.tree_numbers // N_CLASSES

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = to_feature_matrix(batch.columns[1:-1])
            label = batch["category"].to_numpy()
            rows = np.arange(len(label))
            margins = _as_matrix(batch[SUMS])
            sums = []
            for done in np.unique(round_of_tree).tolist():
                margins = margins + trees.totals(
                    columns, trees.roots[round_of_tree == done]
                )
                best = predict_categories(margins)
                relative = margins.T - margins[rows, best]
                loss = np.log(np.exp(relative).sum(axis=0)) - relative[label, rows]
                sums.append(
                    {
                        "round": done,
                        "n": len(label),
                        "loss": loss.sum(),
                        "hits": (best == label).sum(),
                    }
                )
            yield pa.RecordBatch.from_pylist(sums)

    return rows.mapInArrow(
        sum_losses, "round bigint, n bigint, loss double, hits bigint"
    )
