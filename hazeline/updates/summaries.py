"""Incremental aggregates of the readings, stored as sums and counts so that batches merge additively."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.numbers import lookup
from hazeline.functions.times import day_of, epoch_hour, from_epoch_hour
from hazeline.operators.cleaning import is_pollutant, filter_usable
from hazeline.operators.partitioning import estimate_task_count
from hazeline.operators.spatial import with_coordinates
from hazeline.sources.store import Store, Table, month_partition, totals
from hazeline.standards import EXPOSURES

_SENSOR_KEY = ("station", "pollutant")

DAILY_TOTALS = Table(
    "daily_means",
    "station string, pollutant string, day date, n bigint, total double, n_late bigint, total_on_time double",
    month_partition("day"),
    totals(*_SENSOR_KEY, "day"),
)


def update_daily_means(store: Store, readings: DataFrame) -> None:
    """Add readings to the daily totals. A reading is late if it arrives on a later day than it was taken."""
    day = day_of(F.col("ts"))
    is_late = F.coalesce(day_of(F.col("received_at")) > day, F.lit(False))
    value = F.col("value")
    metrics = {
        "n": F.lit(1),
        "total": value,
        "n_late": is_late.cast("int"),
        "total_on_time": F.when(~is_late, value),
    }
    store.write(
        DAILY_TOTALS,
        filter_usable(readings)
        .withColumns(metrics)
        .select(*_SENSOR_KEY, day.alias("day"), *metrics),
    )


def read_daily_means(store: Store) -> DataFrame:
    n = F.col("n")
    return store.read(DAILY_TOTALS).select(
        *_SENSOR_KEY,
        "day",
        n,
        (F.col("total") / n).alias("mean_value"),
        "n_late",
        F.try_divide("total_on_time", n - F.col("n_late")).alias("mean_at_midnight"),
    )


WINDOW_TOTALS = Table(
    "exposures",
    "station string, pollutant string, window_end timestamp_ntz, n bigint, total double",
    month_partition("window_end"),
    totals(*_SENSOR_KEY, "window_end"),
    ranges=("window_end", "station"),
)


def update_sliding_exposures(store: Store, readings: DataFrame) -> None:
    """Add readings to the 24-hour or 8-hour sliding windows that contain them; one window ends on every hour.

    Readings are pre-aggregated by clock hour, so a sensor has at most 8,784 rows a year regardless of its
    reporting rate. Each hour is exploded to fill the gap after it, as far as the windows that include it extend.
    """
    window_sizes = {
        exposure.pollutant: exposure.hours
        for exposure in EXPOSURES
        if exposure.hours > 1
    }
    window_size = lookup(F.col("pollutant"), window_sizes)
    hour = F.col("hour")
    sensor_window = Window.partitionBy(*_SENSOR_KEY).orderBy(hour)
    hourly_df = (
        filter_usable(readings)
        .filter(is_pollutant(list(window_sizes)))
        .groupBy(*_SENSOR_KEY, epoch_hour(F.col("ts")).alias("hour"))
        .agg(F.count("*").alias("n"), F.sum("value").alias("total"))
        .repartition(estimate_task_count(readings), *_SENSOR_KEY)
        .withColumn(
            "span", F.least(F.lead(hour).over(sensor_window) - hour, window_size)
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .withColumns(
            {name: F.when(F.col("offset") == 0, F.col(name)) for name in ("n", "total")}
        )
        .withColumn("hour", hour + F.col("offset"))
    )

    def rolling_sum(column: str) -> Column:
        sums = {
            size: F.sum(column).over(sensor_window.rangeBetween(1 - size, 0))
            for size in set(window_sizes.values())
        }
        return lookup(window_size, sums).alias(column)

    windows_df = hourly_df.select(
        *_SENSOR_KEY,
        from_epoch_hour(hour + 1).alias("window_end"),
        rolling_sum("n"),
        rolling_sum("total"),
    )
    store.write(WINDOW_TOTALS, windows_df, merged=True)


def read_sliding_exposures(store: Store) -> DataFrame:
    exposure = F.col("total") / F.col("n")
    return store.read(WINDOW_TOTALS).select(
        *_SENSOR_KEY, "window_end", "n", exposure.alias("exposure")
    )


def _merge_sensor_status(rows: DataFrame) -> DataFrame:
    """Sum the totals per sensor, keeping the ``newest_`` sums only for its latest timestamp."""
    latest_aggs = {
        name: lambda column: F.max_by(column, "ts")
        for name in ("newest_n", "newest_total")
    }
    return totals(*_SENSOR_KEY, ts=F.max, **latest_aggs)(
        totals(*_SENSOR_KEY, "ts")(rows)
    )


SENSOR_STATUS = Table(
    "sensor_status",
    "station string, pollutant string, ts timestamp_ntz, newest_n bigint, newest_total double, n bigint, total double",
    merge=_merge_sensor_status,
)


def update_sensor_status(store: Store, readings: DataFrame) -> None:
    """Add readings to each sensor's running mean; only those at the latest timestamp set the current value."""
    metrics = {
        "newest_n": F.lit(1),
        "newest_total": F.col("value"),
        "n": F.lit(1),
        "total": F.col("value"),
    }
    store.write(
        SENSOR_STATUS,
        filter_usable(readings)
        .withColumns(metrics)
        .select(*_SENSOR_KEY, "ts", *metrics),
    )


def read_sensor_status(store: Store, stations: DataFrame) -> DataFrame:
    return with_coordinates(store.read(SENSOR_STATUS), stations).select(
        *_SENSOR_KEY,
        "lat",
        "lon",
        "ts",
        (F.col("newest_total") / F.col("newest_n")).alias("value"),
        "n",
        (F.col("total") / F.col("n")).alias("mean_value"),
    )
