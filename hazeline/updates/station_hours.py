"""Incremental updates to the wide station-hour table and the AQI and predictions derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions.times import day_of
from hazeline.models.ensemble import TreeModel
from hazeline.models.scoring import with_prediction
from hazeline.operators.aqi import (
    EXPOSURE_LOOKBACK_HOURS,
    finalize_exposures,
    rolling_means,
    score_exposures,
)
from hazeline.operators.cleaning import filter_usable
from hazeline.operators.features import Scaler, to_features
from hazeline.operators.partitioning import estimate_task_count
from hazeline.operators.pivot import aggregate_per_pollutant
from hazeline.operators.windows import with_lookback
from hazeline.schemas import schema_fragment
from hazeline.sources.store import (
    Store,
    Table,
    month_partition,
    keep_latest_revision,
    totals,
)
from hazeline.standards import CONCENTRATIONS, HOUR_KEY
from hazeline.updates.series import (
    SERIES_KEY,
    calendar_table,
    series_table,
    upsert_with_neighbours,
)

SUM_COLUMNS = [f"sum_{column}" for column in CONCENTRATIONS]
COUNT_COLUMNS = [f"n_{column}" for column in CONCENTRATIONS]

# Store sums and counts rather than means so that late-arriving readings can be merged incrementally.
HOUR_TOTALS = series_table(
    "station_hours",
    f"ts timestamp_ntz, station string, day date, {schema_fragment(SUM_COLUMNS, 'double')}, "
    f"{schema_fragment(COUNT_COLUMNS, 'bigint')}, last_received_at timestamp_ntz, revision bigint",
    totals(*SERIES_KEY, last_received_at=F.max, revision=F.max),
)
INDEX = Table(
    "index",
    "ts timestamp_ntz, station string, aqi double, category int, revision bigint",
    month_partition("ts"),
    keep_latest_revision(*HOUR_KEY),
)
INDEX_TABLES = (HOUR_TOTALS, calendar_table(HOUR_TOTALS), INDEX)

PREDICTIONS = Table(
    "predictions",
    "ts timestamp_ntz, station string, prediction int, revision bigint",
    month_partition("ts"),
    keep_latest_revision(*HOUR_KEY),
)


def to_partial_aggregates(
    store: Store, readings: DataFrame, *extra_columns: str | Column
) -> DataFrame:
    """Convert each usable reading to partial sums and counts for its station-hour."""
    return filter_usable(readings).select(
        *extra_columns,
        *HOUR_KEY,
        day_of(F.col("ts")).alias("day"),
        *aggregate_per_pollutant(F.zeroifnull, F.col("value"), "sum_{}"),
        *aggregate_per_pollutant(F.zeroifnull, F.lit(1), "n_{}"),
        store.revision(),
    )


def _to_partials_with_arrival(store: Store, readings: DataFrame) -> DataFrame:
    return to_partial_aggregates(
        store, readings, F.col("received_at").alias("last_received_at")
    )


def mean_concentration_columns() -> list[Column]:
    """Return expressions that compute mean concentrations from the sum and count columns."""
    return [
        F.try_divide(sum_col, count_col).alias(column)
        for column, sum_col, count_col in zip(
            CONCENTRATIONS, SUM_COLUMNS, COUNT_COLUMNS
        )
    ]


def update_station_hours(store: Store, readings: DataFrame) -> None:
    """Merge usable readings into the station-hour aggregates."""
    store.write(HOUR_TOTALS, _to_partials_with_arrival(store, readings))


def read_station_hours(store: Store) -> DataFrame:
    n_readings = sum(map(F.col, COUNT_COLUMNS)).alias("n_readings")
    return store.read(HOUR_TOTALS).select(
        *HOUR_KEY, *mean_concentration_columns(), n_readings, "last_received_at"
    )


def update_index(store: Store, readings: DataFrame) -> None:
    """Upsert the AQI for changed station-hours and for those whose exposure windows include them."""

    def build_exposure_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            **rolling_means(window),
            "affected": F.max("changed").over(
                window.rowsBetween(-EXPOSURE_LOOKBACK_HOURS, 0)
            ),
        }

    hours_with_neighbours = upsert_with_neighbours(
        store,
        HOUR_TOTALS,
        _to_partials_with_arrival(store, readings),
        EXPOSURE_LOOKBACK_HOURS,
    )
    exposures_df = with_lookback(
        hours_with_neighbours.select(
            *HOUR_KEY, *mean_concentration_columns(), "changed"
        ),
        ["station"],
        EXPOSURE_LOOKBACK_HOURS,
        build_exposure_columns,
    )
    aqi_df = score_exposures(finalize_exposures(exposures_df.filter("affected")))
    store.write(
        INDEX,
        aqi_df.select(*HOUR_KEY, "aqi", "category", store.revision()),
        merged=True,
    )


def update_predictions(
    store: Store, readings: DataFrame, scaler: Scaler, model: TreeModel
) -> None:
    """Upsert the predicted category for each station-hour changed by the readings.

    Aggregates in new day partitions are complete as written, so only existing partitions need a join and a merge.
    """
    existing_partitions = store.partitions(HOUR_TOTALS)
    written_partitions = set(
        store.write(HOUR_TOTALS, _to_partials_with_arrival(store, readings))
    )
    new_partitions_df = store.just_written(
        HOUR_TOTALS, written_partitions - existing_partitions
    )
    # Every task loads the model, so coalesce the small daily files into fewer tasks.
    changed_hours = new_partitions_df.coalesce(estimate_task_count(new_partitions_df))
    if updated_partitions := written_partitions & existing_partitions:
        updated_keys = store.just_written(HOUR_TOTALS, updated_partitions).select(
            *SERIES_KEY
        )
        changed_hours = changed_hours.unionByName(
            store.read(HOUR_TOTALS, updated_partitions, updated_keys)
        )
    predictions_df = with_prediction(
        to_features(
            changed_hours.select(*HOUR_KEY, *mean_concentration_columns()), scaler
        ),
        model,
    )
    store.write(
        PREDICTIONS,
        predictions_df.select(*HOUR_KEY, "prediction", store.revision()),
        merged=True,
    )
