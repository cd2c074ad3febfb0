"""Model features and labels: cleaned, standardized concentrations, cyclic time features and the AQI."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.numbers import zero_if_negligible
from hazeline.functions.times import cyclic_encode
from hazeline.operators.aqi import with_index
from hazeline.operators.cleaning import (
    Fence,
    fit_fences,
    is_within_fences,
    remove_outliers,
)
from hazeline.operators.pivot import (
    group_by_station_hour,
    aggregate_per_pollutant,
    pivot_station_hours,
)
from hazeline.schemas import TABLES
from hazeline.sources.scratch import materialize
from hazeline.sources.small import collect_small, create_local_df
from hazeline.standards import (
    CONCENTRATIONS,
    CYCLIC_FEATURES,
    FEATURES,
    HOUR_KEY,
    POLLUTANT_COLUMNS,
    POLLUTANTS,
)


class ScaleParams(NamedTuple):
    """Parameters for ``z = (concentration - centre) / spread``. If ``spread`` is 0, every z-score is 0."""

    centre: float | None
    spread: float | None


Scaler = Mapping[str, ScaleParams]


def filled(column: str) -> Column:
    """Fill nulls with 0. This precedes scaling, so filled values count towards the mean and standard deviation."""
    return F.coalesce(F.col(column), F.lit(0.0)).alias(column)


def feature_vector(features: Sequence[str] = FEATURES) -> Column:
    return F.array(*map(filled, features))


def clean_station_hours(readings: DataFrame) -> DataFrame:
    """Return unscaled concentrations with outliers removed; null where a pollutant has no remaining reading."""
    return pivot_station_hours(remove_outliers(readings))


def compute_concentration_stats(
    station_hours: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each pollutant's row count ``n``, null count ``n_filled``, and zero-filled ``centre`` and ``spread``."""

    def build_stats_sql(pollutant: str, column: str) -> str:
        value = f"coalesce(`{column}`, 0D)"
        return f"""struct(
            '{pollutant}' AS pollutant, count(*) AS n, count(*) - count(`{column}`) AS n_filled, avg({value}) AS centre,
            if(min({value}) = max({value}), 0D, stddev_pop({value})) AS spread)"""

    pollutant_stats = F.array(
        *(F.expr(build_stats_sql(*names)) for names in POLLUTANT_COLUMNS.items())
    )
    return (
        station_hours.groupBy(*group_keys)
        .agg(pollutant_stats.alias("pollutants"))
        .select(*group_keys, F.inline("pollutants"))
        .withColumns(
            {name: zero_if_negligible(F.col(name)) for name in ("centre", "spread")}
        )
    )


def collect_scaler(stats_df: DataFrame) -> Scaler:
    """Collect a scaler from a fitted or stored table with ``pollutant``, ``centre`` and ``spread`` columns."""
    scaler = {
        row.pollutant: ScaleParams(row.centre, row.spread)
        for row in collect_small(stats_df, "scaler statistics")
    }
    if missing := [pollutant for pollutant in POLLUTANTS if pollutant not in scaler]:
        raise ValueError(f"the scaler lacks {', '.join(missing)}")
    return {pollutant: scaler[pollutant] for pollutant in POLLUTANTS}


def scaler_table(spark: SparkSession, scaler: Scaler) -> DataFrame:
    return create_local_df(
        spark,
        [(pollutant, *params) for pollutant, params in scaler.items()],
        TABLES["stored_scaler"],
    )


def to_features(station_hours: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace concentrations with z-scores, and add hour and month with their cyclic encodings."""

    def z_score(column: str, params: ScaleParams) -> Column:
        return (
            (filled(column) - params.centre) / params.spread
            if params.spread
            else F.lit(0.0)
        )

    hour, month = F.hour("ts"), F.month("ts")
    z_scores = {
        column: z_score(column, scaler[pollutant])
        for pollutant, column in POLLUTANT_COLUMNS.items()
    }
    cyclic_encodings = dict(
        zip(
            CYCLIC_FEATURES,
            (*cyclic_encode(F.col("hour"), 24), *cyclic_encode(F.col("month"), 12)),
        )
    )
    other_columns = [
        column
        for column in station_hours.columns
        if column not in (*HOUR_KEY, *CONCENTRATIONS)
    ]
    return (
        station_hours.withColumns({"hour": hour, "month": month})
        .withColumns(
            {
                name: zero_if_negligible(value)
                for name, value in (z_scores | cyclic_encodings).items()
            }
        )
        .select(
            *HOUR_KEY,
            *CONCENTRATIONS,
            "hour",
            "month",
            *CYCLIC_FEATURES,
            *other_columns,
        )
    )


def standardize(station_hours: DataFrame) -> tuple[DataFrame, Scaler]:
    """Fit a scaler and use it to build features. The input is materialized so that it is computed only once."""
    materialized = materialize(station_hours)
    scaler = collect_scaler(compute_concentration_stats(materialized))
    return to_features(materialized, scaler), scaler


def label_station_hours(
    readings: DataFrame, fences: Mapping[str, Fence] | None = None
) -> DataFrame:
    """Return the rows of :func:`clean_station_hours` with ``aqi`` and ``category`` labels.

    Labels include outliers, while features exclude them. One pivot computes both sets of means to
    avoid a join. An hour with only outliers is dropped after it has contributed to later exposure windows.
    By default, ``fences`` are fitted to ``readings``. A pollutant without fences keeps its outliers.
    """
    is_clean = F.coalesce(
        is_within_fences(fit_fences(readings) if fences is None else fences),
        F.lit(True),
    )
    flagged = readings.withColumn("clean", F.when(is_clean, F.col("value")))
    raw_and_clean_means = group_by_station_hour(flagged).agg(
        *aggregate_per_pollutant(F.avg, F.col("value")),
        *aggregate_per_pollutant(F.avg, F.col("clean"), "clean_{}"),
    )
    clean_columns = [
        F.col(f"clean_{column}").alias(column) for column in CONCENTRATIONS
    ]
    return (
        with_index(raw_and_clean_means)
        .select(*HOUR_KEY, *clean_columns, "aqi", "category")
        .dropna("all", subset=CONCENTRATIONS)
    )


def attach_labels(features: DataFrame, aqi_df: DataFrame) -> DataFrame:
    """Join an existing feature table with the AQI and category of each station-hour."""
    return features.join(aqi_df.select(*HOUR_KEY, "aqi", "category"), list(HOUR_KEY))
