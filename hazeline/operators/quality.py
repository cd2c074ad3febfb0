"""Data quality checks for issues that cleaning does not reveal: duplicates, gaps, outages and stuck sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.numbers import round_off_noise
from hazeline.functions.times import (
    day_of,
    epoch_hour,
    hour_bit,
    hours_between,
    month_of,
)
from hazeline.operators.cleaning import has_station_and_time, is_valid, filter_usable
from hazeline.operators.partitioning import estimate_task_count
from hazeline.operators.pivot import (
    aggregate_per_pollutant,
    pivot_station_hours,
    unpivot,
)
from hazeline.operators.windows import find_consecutive_runs, time_slice_id
from hazeline.standards import CONCENTRATIONS, HOUR_KEY, POLLUTANTS


def find_duplicates(readings: DataFrame) -> DataFrame:
    """Find readings delivered more than once and summarize how their values differ.

    Duplicates are rare, so map-side aggregation would only widen the rows. The raw rows are shuffled once instead.
    """
    return (
        filter_usable(readings)
        .repartition(estimate_task_count(readings), *HOUR_KEY)
        .groupBy(*HOUR_KEY, "pollutant")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("n_rows") > 1)
    )


def monthly_completeness(readings: DataFrame) -> DataFrame:
    """Count the clock hours with any row and those with a valid value, per station, month and pollutant.

    The hours of each station-day are packed into an integer bitmask, so only station-days are shuffled.
    """
    daily_bitmasks = (
        readings.filter(has_station_and_time())
        .withColumn("hour_bit", hour_bit("ts"))
        .withColumn("valid_bit", F.when(is_valid(), F.col("hour_bit")))
        .groupBy("station", day_of(F.col("ts")).alias("day"))
        .agg(
            F.bit_or("hour_bit").alias("hours_reported"),
            *aggregate_per_pollutant(F.bit_or, F.col("valid_bit")),
        )
    )
    monthly_counts = daily_bitmasks.groupBy(
        "station", month_of(F.col("day")).alias("month")
    ).agg(
        *(
            F.zeroifnull(F.sum(F.bit_count(column))).alias(column)
            for column in ("hours_reported", *CONCENTRATIONS)
        )
    )
    hours_reported = F.col("hours_reported")
    hours_valid = F.col("hours_valid")
    return monthly_counts.select(
        "*", F.posexplode(F.array(*CONCENTRATIONS)).alias("number", "hours_valid")
    ).select(
        "station",
        "month",
        F.lit(list(POLLUTANTS))[F.col("number")].alias("pollutant"),
        hours_reported,
        hours_valid,
        (100 * (hours_reported - hours_valid) / hours_reported).alias("pct_missing"),
    )


def find_outages(readings: DataFrame, min_hours: int = 2) -> DataFrame:
    """Find gaps of at least ``min_hours`` between a station's usable readings.

    Such a gap cannot fit inside a time bucket of ``min_hours``, so only each bucket's first and last timestamps
    matter. This limits a station's window to a few thousand rows per year, regardless of reporting frequency.
    """
    time_bucket = F.floor(epoch_hour(F.col("ts")) / min_hours)
    return (
        filter_usable(readings)
        .groupBy("station", time_bucket)
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .withColumn(
            "next_ts",
            F.lead("first_ts").over(Window.partitionBy("station").orderBy("first_ts")),
        )
        .select(
            "station",
            "last_ts",
            "next_ts",
            hours_between(F.col("last_ts"), F.col("next_ts")).alias("gap_hours"),
        )
        .filter(F.col("gap_hours") >= min_hours)
    )


def find_stuck_sensors(readings: DataFrame, min_points: int = 6) -> DataFrame:
    """Find runs of at least ``min_points`` identical values from one sensor, regardless of the gaps between them."""
    sensor_keys = ["station", "pollutant"]
    # Partition by time slice up front, so that averaging and run detection share one shuffle.
    wide_df = pivot_station_hours(readings, time_slice_id(readings))
    points = (
        unpivot(wide_df, HOUR_KEY, "value")
        .dropna()
        .withColumn("value", round_off_noise(F.col("value")))
    )
    runs = find_consecutive_runs(
        points, sensor_keys, "value", keep=F.col("n") >= min_points
    )
    return runs.select(
        *sensor_keys, "start_ts", "end_ts", F.col("n").alias("n_points"), "value"
    )
