"""Random forests of moderate depth.

Small tables are trained with MLlib. It passes each row through every tree in turn and keeps a histogram
object per active node, so training becomes memory-bound on large tables. For those, the same kind of
forest is built from histograms computed one tree at a time over blocks of one-byte bin indices (:mod:`.crowns`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline import schemas
from hazeline.functions.numbers import argmax_with_tolerance, ratio_or_zero
from hazeline.models.binning import MAX_BINS, NO_FOLD, bin_training_rows
from hazeline.models.crowns import Grove, grow_crowns, node_rows
from hazeline.models.ensemble import LEAF, TIE_TOLERANCE, TreeModel
from hazeline.models.gini import FEATURES_PER_SPLIT, ForestSettings, may_split
from hazeline.operators.features import feature_vector
from hazeline.sources.scratch import materialize, write_intermediate
from hazeline.standards import FEATURES, HOUR_KEY, N_CLASSES, SEED

# A forest averages over the split thresholds of its trees, so it needs fewer bins than boosting.
FOREST_BINS = 32

_ROWS_PER_PARTITION = 100_000
_MIN_PARTITIONS = 8

# Row count above which histogram training is preferred. Each extra partition costs MLlib another set of histograms.
MLLIB_ROWS = _MIN_PARTITIONS * _ROWS_PER_PARTITION

# A tree's histograms double in size with every level; at this depth they take 8 MB with 32 bins.
_MAX_HISTOGRAM_DEPTH = 12


def fit_forest(
    labelled_df: DataFrame,
    trees: int = 100,
    max_depth: int = 10,
    features: Sequence[str] = FEATURES,
    seed: int = SEED,
    bins: int = FOREST_BINS,
) -> TreeModel:
    """Fit Gini trees on bootstrap samples to predict ``category``. Leaves store class probabilities.

    The result depends only on the data and settings, not on the partitioning or the cluster.
    """
    if (
        max_depth <= _MAX_HISTOGRAM_DEPTH
        and bins <= MAX_BINS
        and labelled_df.count() > MLLIB_ROWS
    ):
        return _fit_with_histograms(
            labelled_df, ForestSettings(trees, max_depth), features, seed, bins
        )
    return from_mllib(
        labelled_df.sparkSession,
        fit_mllib(labelled_df, trees, max_depth, features, seed, bins),
        features,
    )


def _fit_with_histograms(
    labelled_df: DataFrame,
    settings: ForestSettings,
    features: Sequence[str],
    seed: int,
    bins: int,
) -> TreeModel:
    """Fit a forest with one scan per level. As in MLlib, a node whose sampled features are constant is a leaf."""
    binned = bin_training_rows(labelled_df, features, seed, bins)
    forest = Grove([NO_FOLD], settings, len(features), seed)
    grow_crowns(
        forest, binned, lambda nodes: may_split(nodes, settings), further_features=False
    )
    arrow_nodes = pa.Table.from_batches(
        node_rows(
            tree_no,
            nodes,
            np.arange(len(nodes)),
            nodes["left"] + np.arange(2)[:, None],
            binned.thresholds,
        )
        for tree_no, nodes in enumerate(forest.crowns)
    )
    nodes_df = materialize(
        labelled_df.sparkSession.createDataFrame(arrow_nodes, schemas.MODEL_NODES)
    )
    return TreeModel(
        nodes_df,
        binned.features,
        {"family": "forest", **asdict(settings), "seed": seed, "bins": bins},
    )


def fit_mllib(
    labelled_df: DataFrame,
    trees: int,
    max_depth: int,
    features: Sequence[str] = FEATURES,
    seed: int = SEED,
    bins: int = FOREST_BINS,
) -> RandomForestClassificationModel:
    """Fit a single seeded MLlib random forest, regardless of table size.

    MLlib samples per partition, so the partitioning and sort order are derived only from the key and
    the row count. This makes the model reproducible across input orders, clusters and retries.
    """
    n_rows = labelled_df.count()
    if not n_rows:
        raise ValueError("there are no rows to train on")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": N_CLASSES}}
    training_df = (
        labelled_df.repartition(
            max(_MIN_PARTITIONS, math.ceil(n_rows / _ROWS_PER_PARTITION)), *HOUR_KEY
        )
        .sortWithinPartitions(*HOUR_KEY)
        .select(
            array_to_vector(feature_vector(features)).alias("features"),
            F.col("category").cast("double").alias("label", metadata=label_metadata),
        )
    )
    params = {"numTrees": trees, "maxDepth": max_depth, "maxBins": bins}
    return RandomForestClassifier(
        **params, featureSubsetStrategy=str(FEATURES_PER_SPLIT), seed=seed
    ).fit(training_df)


def predict_with_mllib(
    df: DataFrame,
    model: RandomForestClassificationModel,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Add ``prediction`` from MLlib's raw predictions, breaking ties by the lowest category."""
    scored_df = model.transform(
        df.withColumn("features", array_to_vector(feature_vector(features)))
    )
    scored_df = scored_df.withColumn("_votes", vector_to_array("rawPrediction"))
    return scored_df.select(
        *df.columns,
        argmax_with_tolerance(F.col("_votes"), TIE_TOLERANCE).alias("prediction"),
    )


def from_mllib(
    spark: SparkSession,
    model: RandomForestClassificationModel,
    features: Sequence[str] = FEATURES,
) -> TreeModel:
    """Convert an MLlib forest to a :class:`TreeModel`."""
    params = asdict(ForestSettings(model.getNumTrees, model.getMaxDepth()))
    settings = {
        "family": "forest",
        **params,
        "seed": model.getSeed(),
        "bins": model.getMaxBins(),
    }
    return TreeModel(_node_table(spark, model), tuple(features), settings)


def _node_table(
    spark: SparkSession, model: RandomForestClassificationModel
) -> DataFrame:
    """Save the model and read its nodes back, since MLlib offers no other public access to them."""
    model_path = write_intermediate(spark, model.save)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    is_leaf = F.col("leftChild") < 0
    cover = F.aggregate("impurityStats", F.lit(0.0), lambda acc, weight: acc + weight)
    probabilities = F.transform(
        "impurityStats",
        lambda weight: ratio_or_zero(F.when(is_leaf, weight), F.col("cover")),
    )
    return nodes_df.withColumn("cover", cover).select(
        F.col("treeID").cast("bigint").alias("tree_no"),
        F.col("id").cast("bigint").alias("node_no"),
        F.when(is_leaf, LEAF)
        .otherwise(F.col("split.featureIndex"))
        .alias("feature_no"),
        F.when(is_leaf, 0.0)
        .otherwise(F.col("split.leftCategoriesOrThreshold")[0])
        .alias("threshold"),
        F.col("leftChild").cast("bigint").alias("left_no"),
        F.col("rightChild").cast("bigint").alias("right_no"),
        F.col("cover").cast("bigint").alias("cover"),
        probabilities.alias("scores"),
    )
