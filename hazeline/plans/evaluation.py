"""Jobs for batch scoring with stored models and for evaluating current and previous models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.times import month_of
from hazeline.models.ensemble import TreeModel, load_model, load_models
from hazeline.models.scoring import loss_by_round, predict_with_models, with_prediction
from hazeline.operators import metrics
from hazeline.operators.features import collect_scaler, label_station_hours, to_features
from hazeline.operators.partitioning import ensure_parallelism
from hazeline.operators.sampling import with_split
from hazeline.sources.scratch import new_scratch_path
from hazeline.sources.tables import read_table, write_table
from hazeline.standards import HOUR_KEY, SEED

__all__ = [
    "predict_categories",
    "score_new_readings",
    "evaluate_models",
    "boosting_loss_curve",
    "confusion_matrix",
    "classification_report",
    "compare_models",
    "metric_confidence_intervals",
    "station_month_metrics",
]

_BY_MODEL = ["model"]


def read_for_scoring(spark: SparkSession, source: str) -> DataFrame:
    """Read the labelled table with enough partitions to use all cores."""
    return ensure_parallelism(read_table(spark, source, "labelled_hours"), *HOUR_KEY)


def predict_categories(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Score every labelled station-hour with each stored model, and write the result as ``prediction_log``."""
    predictions = predict_with_models(
        read_for_scoring(spark, source), load_models(spark, models or source)
    )
    return write_table(
        predictions,
        output or new_scratch_path(spark, "predict_categories"),
        "prediction_log",
    )


def score_new_readings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str = "forest",
    models: str | None = None,
    scaler: str | None = None,
) -> DataFrame:
    """Score raw readings with the stored scaler and model, and compare predicted with computed categories."""
    scaler_params = collect_scaler(
        read_table(spark, scaler or models or source, "stored_scaler")
    )
    features = to_features(
        label_station_hours(read_table(spark, source, "readings")), scaler_params
    )
    scored = with_prediction(
        features, load_model(spark, models or source, model)
    ).select(
        *HOUR_KEY,
        "prediction",
        "category",
        (F.col("prediction") == F.col("category")).alias("agrees"),
    )
    return write_table(
        scored, output or new_scratch_path(spark, "score_new_readings"), "scored_hours"
    )


def write_evaluation(
    labelled: DataFrame, models: Mapping[str, TreeModel], output: str
) -> DataFrame:
    """Evaluate the given models on the test split and write their metrics."""
    return write_metrics(
        predict_with_models(
            with_split(labelled).filter(F.col("split") == "test"), models
        ),
        output,
    )


def write_metrics(prediction_log: DataFrame, output: str) -> DataFrame:
    """Write ``confusion_matrix``, ``classification_report`` and ``model_metrics``, and return ``model_metrics``."""
    outcome_counts = metrics.count_outcomes(prediction_log, _BY_MODEL)
    matrix = write_table(
        metrics.full_matrix(outcome_counts, _BY_MODEL), output, "confusion_matrix"
    )
    write_table(
        metrics.category_report(matrix, _BY_MODEL), output, "classification_report"
    )
    model_metrics = metrics.comparison_table(matrix, _BY_MODEL).withColumnRenamed(
        "n", "n_test"
    )
    return write_table(model_metrics, output, "model_metrics")


def evaluate_models(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Evaluate every stored model on a stratified 20% test split of the labelled table."""
    output = output or new_scratch_path(spark, "evaluate_models")
    return write_evaluation(
        read_table(spark, source, "labelled_hours"),
        load_models(spark, models or source),
        output,
    )


def boosting_loss_curve(
    spark: SparkSession, source: str, model: str = "boosted", models: str | None = None
) -> DataFrame:
    """Compute log loss and accuracy after each boosting round, to help choose the number of rounds."""
    return loss_by_round(
        read_for_scoring(spark, source), load_model(spark, models or source, model)
    )


def _count_logged_outcomes(spark: SparkSession, source: str) -> DataFrame:
    return metrics.count_outcomes(
        read_table(spark, source, "prediction_log"), _BY_MODEL
    )


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Build a dense confusion matrix of actual versus predicted categories for each logged model."""
    return metrics.full_matrix(_count_logged_outcomes(spark, source), _BY_MODEL)


def classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Report precision, recall, F1 and support per category and overall for each logged model."""
    return metrics.category_report(_count_logged_outcomes(spark, source), _BY_MODEL)


def compare_models(spark: SparkSession, source: str) -> DataFrame:
    """Compare the logged models by accuracy and weighted F1, precision and recall."""
    return metrics.comparison_table(_count_logged_outcomes(spark, source), _BY_MODEL)


def metric_confidence_intervals(
    spark: SparkSession, source: str, resamples: int = 2000, seed: int = SEED
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each logged model's accuracy and F1.

    The intervals help distinguish real differences between models from sampling noise.
    """
    return metrics.bootstrap_intervals(
        _count_logged_outcomes(spark, source), resamples, seed
    )


def station_month_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute each logged model's metrics by station and month, including false negatives for unhealthy air."""
    group_cols = ["model", "station", "month"]
    predictions = read_table(spark, source, "prediction_log").withColumn(
        "month", month_of(F.col("ts"))
    )
    return metrics.summarize(
        metrics.count_outcomes(predictions, group_cols), group_cols
    ).drop("precision", "recall")
