"""Jobs that explain a boosted model's predictions using exact Shapley (SHAP) values of its margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.numbers import round_off_noise
from hazeline.models.boosting import BoostingSettings, fit_boosted
from hazeline.models.ensemble import TreeModel, load_model, save_model
from hazeline.models.shapley import (
    Explainer,
    feature_importance,
    rank_features,
    with_feature_rank,
)
from hazeline.operators.sampling import exact_sample
from hazeline.plans.evaluation import read_for_scoring
from hazeline.plans.features import SAMPLE_SIZE
from hazeline.sources.scratch import materialize, new_scratch_path
from hazeline.sources.tables import read_table, write_table
from hazeline.standards import GOOD_CATEGORY, HOUR_KEY

__all__ = [
    "explain_model",
    "shap_values",
    "global_feature_importance",
    "class_attributions",
    "station_prediction_drivers",
    "explain_trained_model",
]

_ATTRIBUTION_COLUMNS = (*HOUR_KEY, "feature", "feature_value", "shap")


def write_explanation(
    labelled: DataFrame, model: TreeModel, output: str, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Write ``feature_importance`` and ``good_air_attributions`` for a sample of the labelled rows."""
    sample = exact_sample(
        labelled.select(*HOUR_KEY, *model.features), sample_size
    ).repartition(*HOUR_KEY)
    attributions = materialize(Explainer(model).explain_classes(sample, HOUR_KEY))
    good_air_attributions = attributions.filter(F.col("class") == GOOD_CATEGORY).select(
        *_ATTRIBUTION_COLUMNS
    )
    write_table(good_air_attributions, output, "good_air_attributions")
    importance = feature_importance(attributions).select(
        "feature", "n_rows", "mean_abs_shap", "position"
    )
    return write_table(importance, output, "feature_importance")


def explain_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str = "boosted",
    sample_size: int = SAMPLE_SIZE,
    models: str | None = None,
) -> DataFrame:
    """Compute a stored model's global feature importance and good-air category SHAP values on a sample."""
    labelled = read_table(spark, source, "labelled_hours")
    output = output or new_scratch_path(spark, "explain_model")
    return write_explanation(
        labelled, load_model(spark, models or source, model), output, sample_size
    )


def shap_values(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str = "boosted",
    models: str | None = None,
) -> DataFrame:
    """Compute SHAP values of a stored model's margins for every labelled row and category."""
    explainer = Explainer(load_model(spark, models or source, model))
    attributions = explainer.explain_classes(read_for_scoring(spark, source), HOUR_KEY)
    return write_table(
        attributions.drop("feature_value"),
        output or new_scratch_path(spark, "shap_values"),
        "attributions",
    )


def global_feature_importance(
    spark: SparkSession, source: str, model: str = "boosted", models: str | None = None
) -> DataFrame:
    """Rank the features by mean absolute SHAP value over the whole labelled table."""
    explainer = Explainer(load_model(spark, models or source, model))
    return rank_features(explainer.mean_sizes(read_for_scoring(spark, source))).drop(
        "n_rows"
    )


def class_attributions(
    spark: SparkSession,
    source: str,
    model: str = "boosted",
    category: int = GOOD_CATEGORY,
    models: str | None = None,
) -> DataFrame:
    """Return one category's SHAP values with their feature values, to show which values increase its margin."""
    explainer = Explainer(load_model(spark, models or source, model))
    attributions = explainer.explain_classes(
        read_for_scoring(spark, source), HOUR_KEY, [category]
    )
    return with_feature_rank(materialize(attributions.select(*_ATTRIBUTION_COLUMNS)))


def station_prediction_drivers(
    spark: SparkSession, source: str, model: str = "boosted", models: str | None = None
) -> DataFrame:
    """Rank the features per station by mean absolute SHAP value for a stored model's predicted categories."""
    explainer = Explainer(load_model(spark, models or source, model))
    feature_aggs = (
        F.struct(
            F.lit(feature).alias("feature"),
            F.count("*").alias("n"),
            F.avg(f"shap_{feature}").alias("mean_shap"),
            F.avg(F.abs(f"shap_{feature}")).alias("mean_abs_shap"),
        )
        for feature in explainer.features
    )
    rank_window = Window.partitionBy("station").orderBy(
        round_off_noise(F.col("mean_abs_shap")).desc(), "feature"
    )
    return (
        explainer.explain_predictions(read_for_scoring(spark, source))
        .groupBy("station")
        .agg(F.array(*feature_aggs).alias("features"))
        .select("station", F.inline("features"))
        .withColumn("feature_rank", F.row_number().over(rank_window))
    )


def explain_trained_model(
    spark: SparkSession, source: str, output: str | None = None, trees: int = 100
) -> DataFrame:
    """Train and save a new boosted model, then explain the saved model's prediction for every row."""
    model = fit_boosted(
        read_table(spark, source, "labelled_hours"), BoostingSettings(trees)
    )
    explainer = Explainer(
        save_model(
            model, output or new_scratch_path(spark, "explain_trained_model"), "boosted"
        )
    )
    return explainer.explain_predictions(read_for_scoring(spark, source)).select(
        *HOUR_KEY,
        F.col("category").alias("label"),
        "prediction",
        "margin",
        "base_value",
        *(f"shap_{feature}" for feature in explainer.features),
    )
