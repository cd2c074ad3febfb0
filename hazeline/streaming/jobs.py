"""Structured Streaming jobs.

Readings arrive up to two months late and must never be dropped, so a watermark cannot be used to evict
Spark's state. Instead, the jobs keep their state in a store's partitioned tables and update it
incrementally. Each job processes the available input and returns the stored result, or keeps running if
given a trigger interval ``every``. Restarting with the same ``output`` resumes from the checkpoint.
``models``, ``scaler`` and ``stations`` are the folders of those tables if they are not in ``source``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.times import day_of
from hazeline.models.ensemble import load_model
from hazeline.operators.features import collect_scaler
from hazeline.sources.store import Store, Table, keep_latest_revision
from hazeline.sources.tables import read_table
from hazeline.streaming.feed import run_stream
from hazeline.updates import (
    alerts,
    model_refresh,
    reports,
    station_hours,
    station_map,
    summaries,
)

__all__ = [
    "stream_ingest_reports",
    "stream_station_hours",
    "stream_daily_means",
    "stream_sliding_exposures",
    "stream_aqi",
    "stream_station_status",
    "stream_map_refresh",
    "stream_unhealthy_alerts",
    "stream_scoring",
    "stream_model_quality",
    "stream_model_refresh",
]

DAILY_QUALITY = Table(
    "daily_quality",
    "model string, day date, n bigint, n_correct bigint, n_under bigint, revision bigint",
    merge=keep_latest_revision("model", "day"),
)


def stream_ingest_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append readings from incoming report pages to a stored table, tagged with their page ID."""
    store = Store.of_job(spark, output, "stream_ingest_reports")
    run_stream(store, source, "report_pages", reports.append_pages, every)
    return store.read(reports.PAGE_READINGS)


def stream_station_hours(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the wide station-hour table as readings arrive."""
    store = Store.of_job(spark, output, "stream_station_hours")
    run_stream(store, source, "readings", station_hours.update_station_hours, every)
    return station_hours.read_station_hours(store)


def stream_daily_means(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily means per station and pollutant, both current and as of the end of each day."""
    store = Store.of_job(spark, output, "stream_daily_means")
    run_stream(store, source, "readings", summaries.update_daily_means, every)
    return summaries.read_daily_means(store)


def stream_sliding_exposures(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain mean exposures over 24-hour and 8-hour sliding windows ending at each clock hour."""
    store = Store.of_job(spark, output, "stream_sliding_exposures")
    run_stream(store, source, "readings", summaries.update_sliding_exposures, every)
    return summaries.read_sliding_exposures(store)


def stream_aqi(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the AQI and category of every station-hour, matching the batch job's output."""
    store = Store.of_job(spark, output, "stream_aqi")
    run_stream(store, source, "readings", station_hours.update_index, every)
    return store.read(station_hours.INDEX).drop("revision")


def stream_station_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    stations: str | None = None,
) -> DataFrame:
    """Publish the latest value per registered station and pollutant as JSON after every batch.

    ``Store.published("station_status")`` points to the current version, which is always fully written.
    """
    stations_df = read_table(spark, stations or source, "stations")

    def update_and_publish(store: Store, readings: DataFrame) -> None:
        summaries.update_sensor_status(store, readings)
        store.publish(
            "station_status", summaries.read_sensor_status(store, stations_df)
        )

    store = Store.of_job(spark, output, "stream_station_status")
    run_stream(store, source, "readings", update_and_publish, every)
    return summaries.read_sensor_status(store, stations_df)


def stream_map_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    model: str = "forest",
    models: str | None = None,
    scaler: str | None = None,
    stations: str | None = None,
) -> DataFrame:
    """Publish the station map as JSON after every batch of report pages. Superseded fetches are fully replaced.

    ``Store.published("station_map")`` points to the current version, which is always fully written.
    """
    build_map_records = partial(
        station_map.map_records,
        stations=read_table(spark, stations or source, "stations"),
        scaler=collect_scaler(
            read_table(spark, scaler or models or source, "stored_scaler")
        ),
        model=load_model(spark, models or source, model),
    )

    def update_and_publish(store: Store, pages: DataFrame) -> None:
        station_map.update_map(store, pages)
        store.publish("station_map", build_map_records(store))

    store = Store.of_job(spark, output, "stream_map_refresh")
    run_stream(store, source, "report_pages", update_and_publish, every)
    return build_map_records(store)


def stream_unhealthy_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Raise an alert when a station enters an unhealthy category from a better one; late rows can retract it."""
    store = Store.of_job(spark, output, "stream_unhealthy_alerts")
    run_stream(store, source, "labelled_hours", alerts.update_alerts, every)
    return alerts.read_alerts(store)


def stream_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    model: str = "forest",
    models: str | None = None,
    scaler: str | None = None,
) -> DataFrame:
    """Incrementally score every station-hour with a stored model. Outliers are not removed."""
    update = partial(
        station_hours.update_predictions,
        scaler=collect_scaler(
            read_table(spark, scaler or models or source, "stored_scaler")
        ),
        model=load_model(spark, models or source, model),
    )
    store = Store.of_job(spark, output, "stream_scoring")
    run_stream(store, source, "readings", update, every)
    return store.read(station_hours.PREDICTIONS).drop("revision")


def stream_model_quality(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each model's daily and cumulative accuracy.

    With one row per model and day, the aggregate is small enough to keep in Spark's streaming state.
    """

    def aggregate_daily_counts(prediction_log: DataFrame) -> DataFrame:
        label = F.col("label")
        prediction = F.col("prediction")
        return prediction_log.groupBy("model", day_of(F.col("ts")).alias("day")).agg(
            F.count("*").alias("n"),
            F.count_if(prediction == label).alias("n_correct"),
            F.count_if(prediction < label).alias("n_under"),
        )

    def upsert_daily_counts(store: Store, daily_counts: DataFrame) -> None:
        store.write(
            DAILY_QUALITY, daily_counts.select("*", store.revision()), merged=True
        )

    store = Store.of_job(spark, output, "stream_model_quality")
    run_stream(
        store,
        source,
        "prediction_log",
        upsert_daily_counts,
        every,
        prepare=aggregate_daily_counts,
    )
    cumulative_window = Window.partitionBy("model").orderBy("day")
    return (
        store.read(DAILY_QUALITY)
        .drop("revision")
        .withColumns(
            {
                "accuracy": F.col("n_correct") / F.col("n"),
                "running_accuracy": F.sum("n_correct").over(cumulative_window)
                / F.sum("n").over(cumulative_window),
            }
        )
    )


def stream_model_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    model: str = "forest",
    trees: int = 24,
    max_depth: int = 10,
    min_growth: float = 0.0,
    max_f1_drop: float = 0.05,
    models: str | None = None,
) -> DataFrame:
    """Retrain on incoming labels and promote the new forest whenever it outperforms the live model.

    Scoring starts with the stored ``model``. The result has one row per batch: the model that
    scored it, the challenger if one was trained, the holdout weighted F1 of both, and whether the
    challenger was promoted. Every batch triggers retraining unless ``min_growth`` requires the label count
    to grow by that fraction first; a drop in live F1 of more than ``max_f1_drop`` always triggers it.
    """
    update = partial(
        model_refresh.refresh_model,
        initial=load_model(spark, models or source, model),
        retraining=model_refresh.Retraining(trees, max_depth, min_growth, max_f1_drop),
    )
    store = Store.of_job(spark, output, "stream_model_refresh")
    run_stream(store, source, "labelled_hours", update, every)
    return store.read(model_refresh.DECISIONS)
