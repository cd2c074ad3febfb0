"""Test Shapley values against a brute-force reference, and the summaries derived from them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from hazeline.models.ensemble import TreeModel, load_model
from hazeline.models.shapley import Explainer
from hazeline.plans import evaluation, explanation
from hazeline.schemas import MODEL_NODES
from hazeline.sources.small import create_local_df
from hazeline.sources.tables import read_table
from hazeline.standards import FEATURES
from tests.brute_force import expected_scores, shapley_values, build_trees
from tests.helpers import executed_plan, load_table, save_table, sorted_tuples

KEY = ["ts", "station"]


@pytest.fixture(scope="module")
def attributions(spark, small_tables):
    shap_pdf = explanation.shap_values(spark, small_tables).toPandas()
    return shap_pdf.assign(size=shap_pdf.shap.abs())


def test_attributions_for_two_interacting_features(spark):
    zero_scores = [0.0] * 5
    nodes = [
        (0, 0, 0, 0.5, 1, 2, 100, zero_scores),
        (0, 1, -1, 0.0, -1, -1, 50, zero_scores),
        (0, 2, 1, 0.5, 3, 4, 50, zero_scores),
        (0, 3, -1, 0.0, -1, -1, 25, zero_scores),
        (0, 4, -1, 0.0, -1, -1, 25, [80.0, 0, 0, 0, 0]),
        (1, 0, -1, 0.0, -1, -1, 100, [1.0, 0, 0, 0, 0]),
    ]
    explainer = Explainer(
        TreeModel(create_local_df(spark, nodes, MODEL_NODES), ("x", "y"))
    )
    df = create_local_df(
        spark, [(0.5, 0), (0.5, 1), (1, 0), (1, 1)], "x double, y double"
    )
    actual = sorted_tuples(explainer.explain_classes(df, ["x", "y"], [0]))
    assert [row[-2] for row in actual] == pytest.approx(
        [-10, -10, -30, 10, 10, -30, 30, 30]
    )
    assert {row[-1] for row in actual} == {21}


@pytest.mark.parametrize(("name", "n_trees"), [("boosted", 15), ("forest", 1)])
def test_attributions_match_sum_over_all_feature_subsets(
    spark, small_tables, name, n_trees
):
    model = TreeModel(
        load_model(spark, small_tables, name).nodes.where(f"tree_no < {n_trees}")
    )
    trees = build_trees(model.nodes.toArrow())
    actual = (
        Explainer(model)
        .explain_classes(read_table(spark, small_tables, "labelled_hours"), KEY)
        .toPandas()
    )
    for _, group in list(actual.groupby(KEY))[::250]:
        feature_values = (
            group.groupby("feature").feature_value.first()[list(FEATURES)].values
        )
        shap_matrix = group.pivot(index="feature", columns="class", values="shap").loc[
            list(FEATURES)
        ]
        np.testing.assert_allclose(
            shap_matrix, shapley_values(trees, feature_values), atol=1e-12
        )
        base_values = group.groupby("class").base_value.first()
        np.testing.assert_allclose(
            base_values,
            sum(expected_scores(tree, feature_values, ()) for tree in trees),
            atol=1e-12,
        )


def test_explainer_uses_single_udf_without_shuffle(spark, small_tables):
    explainer = Explainer(load_model(spark, small_tables, "boosted"))
    df = read_table(spark, small_tables, "labelled_hours")
    for explained_df in (
        explainer.explain_classes(df, KEY),
        explainer.explain_predictions(df),
    ):
        plan = executed_plan(explained_df)
        assert plan.count("explain(") == 1
        assert "Exchange" not in plan


def test_attributions_sum_to_predicted_margin(spark, small_tables, attributions):
    predictions = (
        evaluation.predict_categories(spark, small_tables)
        .where("model = 'boosted'")
        .toPandas()
    )
    predicted_class_shap = attributions.merge(
        predictions, left_on=[*KEY, "class"], right_on=[*KEY, "prediction"]
    )
    sums = predicted_class_shap.groupby(KEY).agg(
        shap=("shap", "sum"), base=("base_value", "first"), score=("score", "first")
    )
    assert len(attributions) == 55 * len(sums) == 55 * len(predictions)
    np.testing.assert_allclose(sums.shap + sums.base, sums.score, atol=1e-12)

    groups = predicted_class_shap.groupby(["station", "feature"])
    expected = groups.agg(
        n=("shap", "size"), signed=("shap", "mean"), size=("size", "mean")
    )
    expected["rank"] = (
        expected["size"]
        .round(9)
        .groupby("station")
        .rank(method="first", ascending=False)
    )
    actual = explanation.station_prediction_drivers(spark, small_tables).toPandas()
    np.testing.assert_allclose(
        actual.set_index(["station", "feature"]).sort_index(), expected, atol=1e-12
    )


def test_importance_is_mean_absolute_attribution(
    spark, small_tables, attributions, tmp_path
):
    expected = attributions.pivot_table("size", "feature", "class")
    actual = (
        explanation.global_feature_importance(spark, small_tables)
        .toPandas()
        .set_index("feature")
        .sort_index()
    )
    np.testing.assert_allclose(actual.filter(like="class_"), expected, atol=1e-12)
    np.testing.assert_allclose(actual.mean_abs_shap, expected.mean(axis=1))
    assert (actual.position == actual.mean_abs_shap.rank(method="first")).all()

    sampled = (
        explanation.explain_model(spark, small_tables, str(tmp_path))
        .toPandas()
        .set_index("feature")
        .sort_index()
    )
    np.testing.assert_allclose(
        sampled[["mean_abs_shap", "position"]], actual[["mean_abs_shap", "position"]]
    )
    assert (
        sampled.n_rows.sum()
        == len(load_table(tmp_path, "good_air_attributions"))
        == len(attributions) / 5
    )


def test_sampled_importance_approximates_full_table_importance(spark, medium_tables):
    sampled = sorted_tuples(explanation.explain_model(spark, medium_tables))
    exact = sorted_tuples(explanation.global_feature_importance(spark, medium_tables))
    assert {row[1] for row in sampled} == {2000}
    assert [row[2] for row in sampled] == pytest.approx(
        [row[1] for row in exact], rel=0.1
    )


def test_good_air_attributions_include_feature_values_and_ranks(
    spark, small_tables, attributions
):
    feature_values = (
        load_table(small_tables, "labelled_hours")
        .to_pandas()
        .melt(KEY, FEATURES, "feature", "feature_value")
    )
    expected = (
        attributions[attributions["class"] == 0]
        .merge(feature_values)
        .sort_values([*KEY, "feature"])
    )
    ranks = (
        expected.groupby("feature")["size"]
        .mean()
        .round(9)
        .rank(method="first", ascending=False)
    )
    actual = (
        explanation.class_attributions(spark, small_tables)
        .toPandas()
        .sort_values([*KEY, "feature"])
    )
    np.testing.assert_array_equal(
        actual[["feature_value", "shap"]], expected[["feature_value", "shap"]]
    )
    assert (actual.feature_rank == actual.feature.map(ranks)).all()


def test_trained_model_explanations_match_saved_model(spark, small_tables, tmp_path):
    table = load_table(small_tables, "labelled_hours")
    table = table.set_column(
        table.column_names.index("co"), "co", pa.array([0.25] * len(table))
    )
    duplicates = table.set_column(
        1,
        "station",
        pa.array([f"{name} twin" for name in table["station"].to_pylist()]),
    )
    source = save_table(
        tmp_path / "source", "labelled_hours", pa.concat_tables([table, duplicates])
    )

    actual = explanation.explain_trained_model(
        spark, source, str(tmp_path), trees=6
    ).toPandas()
    shap_matrix = actual.filter(like="shap_")
    np.testing.assert_allclose(
        actual.base_value + shap_matrix.sum(axis=1), actual.margin, atol=1e-9
    )
    assert (actual.shap_co == 0).all()
    assert (actual.groupby("prediction").base_value.nunique() == 1).all()
    assert len(
        actual.assign(
            station=actual.station.str.removesuffix(" twin")
        ).drop_duplicates()
    ) == len(table)
    assert (actual.prediction == actual.label).mean() > actual.label.value_counts(
        normalize=True
    ).max()

    row = actual.merge(table.to_pandas(), on=KEY).iloc[0]
    expected = shapley_values(
        build_trees(load_table(tmp_path, "tree_nodes")), row[list(FEATURES)].tolist()
    )
    np.testing.assert_allclose(
        row[shap_matrix.columns].astype(float), expected[:, row.prediction], atol=1e-12
    )
