"""Tests for tree model training, selection, persistence and scoring."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from hazeline.models import ensemble
from hazeline.models.ensemble import load_model, save_model
from hazeline.models.forest import fit_forest, fit_mllib, from_mllib
from hazeline.models.scoring import loss_by_round, with_prediction
from hazeline.models.shapley import Explainer
from hazeline.operators.features import feature_vector
from hazeline.operators.sampling import with_folds
from hazeline.plans import evaluation
from hazeline.schemas import TABLES
from hazeline.sources.tables import read_table
from hazeline.standards import FEATURES
from tests.brute_force import expected_scores, build_trees, weighted_f1
from tests.helpers import (
    assert_same_rows,
    ts_at,
    executed_plan,
    load_table,
    sorted_tuples,
)


@pytest.fixture(scope="module")
def labelled(spark, small_tables):
    return with_folds(read_table(spark, small_tables, "labelled_hours"))


def make_labelled_rows(spark, n_rows):
    """Generate synthetic labelled rows with hash-based features and a category driven mostly by pm10 and pm25."""
    features = {
        name: F.pmod(F.xxhash64("id", F.lit(name)), F.lit(1000)) / 1000
        for name in FEATURES
    }
    category = (
        2 * F.col("pm10")
        + 2 * F.col("pm25")
        + F.pmod(F.xxhash64("id"), F.lit(100)) / 100
    ).cast("int")
    keys = {
        "ts": F.lit("2024-01-01").cast("timestamp_ntz"),
        "station": F.col("id").cast("string"),
    }
    df = spark.range(n_rows).withColumns(
        {**keys, **features, "fold": (F.col("id") % 2).cast("int")}
    )
    return df.withColumn("category", category).drop("id")


def compute_f1_gain_over_baseline(predictions, majority_class):
    return weighted_f1(predictions.label, predictions.prediction) - weighted_f1(
        predictions.label, majority_class
    )


def test_converted_forest_matches_mllib_predictions(spark, labelled):
    forest = fit_mllib(labelled, trees=9, max_depth=6, bins=100)
    converted_df = with_prediction(
        labelled, from_mllib(spark, forest)
    ).withColumnRenamed("prediction", "converted")
    scored_df = forest.transform(
        converted_df.withColumn("features", array_to_vector(feature_vector()))
    )
    scored_df = scored_df.select(
        "converted",
        "prediction",
        "score",
        F.array_max(vector_to_array("rawPrediction")).alias("votes"),
    )
    pdf = scored_df.toPandas()
    assert (pdf.converted == pdf.prediction).all() and np.allclose(pdf.score, pdf.votes)
    assert (forest.getSeed(), forest.getNumTrees, forest.getMaxBins()) == (42, 9, 100)


@pytest.mark.parametrize("group_nodes", [1, 100])
def test_model_outputs_are_independent_of_tree_group_size(
    spark, labelled, small_tables, monkeypatch, group_nodes
):
    def compute_outputs():
        model = ensemble.TreeModel(
            load_model(spark, small_tables, "boosted").nodes.where("tree_no < 7")
        )
        explainer = Explainer(model)
        explanations = explainer.explain_classes(
            labelled, ["ts", "station"]
        ), explainer.explain_predictions(labelled)
        return len(model.group_ranges), [
            with_prediction(labelled, model),
            *explanations,
            loss_by_round(labelled, model),
        ]

    _, baseline_outputs = compute_outputs()
    monkeypatch.setattr(ensemble, "GROUP_NODES", group_nodes)
    n_groups, grouped_outputs = compute_outputs()
    assert n_groups > 1 and not any(
        "Join" in executed_plan(df) for df in grouped_outputs
    )
    for actual, expected in zip(grouped_outputs, baseline_outputs):
        assert_same_rows(actual, expected)


def test_save_model_overwrites_and_preserves_metadata(spark, labelled, tmp_path):
    model_dir = str(tmp_path)
    save_model(fit_forest(labelled, 3, 2), model_dir, "mine")
    save_model(
        fit_forest(labelled, 2, 3, features=["aqi", "co", "o3"]), model_dir, "mine"
    )
    model = load_model(spark, model_dir, "mine")
    assert (
        model.features,
        model.settings["max_depth"],
        len(model.first_group.roots),
    ) == (("aqi", "co", "o3"), 3, 2)
    trees = build_trees(model.nodes.toArrow())
    for row in with_prediction(labelled, model).collect():
        class_scores = sum(
            expected_scores(tree, [row.aqi or 0, row.co, row.o3], range(3))
            for tree in trees
        )
        assert (row.prediction, row.score) == (
            class_scores.argmax(),
            class_scores.max(),
        )
    with pytest.raises(ValueError, match="no model 'other'"):
        load_model(spark, model_dir, "other")


def test_holdout_metrics_approximate_full_dataset_metrics(
    spark, medium_tables, tmp_path
):
    prediction_log = evaluation.predict_categories(spark, medium_tables).toPandas()
    metrics = evaluation.evaluate_models(spark, medium_tables, str(tmp_path)).collect()
    assert sorted(row.model for row in metrics) == ["boosted", "forest"]
    for row in metrics:
        predictions = prediction_log[prediction_log.model == row.model]
        assert row.n_test == math.ceil(len(predictions) / 5)
        assert (
            row.accuracy
            == row.recall
            == pytest.approx(
                (predictions.label == predictions.prediction).mean(), abs=0.04
            )
        )
        assert row.f1 == pytest.approx(
            weighted_f1(predictions.label, predictions.prediction), abs=0.04
        )
    assert [
        len(load_table(tmp_path, name))
        for name in ("confusion_matrix", "classification_report")
    ] == [50, 16]


def test_bootstrap_intervals_match_row_level_resampling(spark, small_tables):
    prediction_log = load_table(small_tables, "prediction_log").to_pandas()
    intervals_df = evaluation.metric_confidence_intervals(spark, small_tables)
    assert_same_rows(
        intervals_df, evaluation.metric_confidence_intervals(spark, small_tables), 0
    )
    for row in intervals_df.collect():
        pairs = prediction_log[prediction_log.model == row.model][
            ["label", "prediction"]
        ].values
        resamples = np.random.default_rng(8).choice(pairs, (1000, len(pairs)))
        for name, metric in {
            "accuracy": lambda y_true, y_pred: (y_true == y_pred).mean(),
            "f1": weighted_f1,
        }.items():
            assert row[name] == pytest.approx(metric(*pairs.T))
            bounds = np.quantile(
                [metric(*resample.T) for resample in resamples], [0.025, 0.975]
            )
            assert [row[f"{name}_lo"], row[f"{name}_hi"]] == pytest.approx(
                bounds, abs=0.2 / math.sqrt(row.n)
            )
