"""Data profiling for readings: record counts, daily series, seasonal and diurnal cycles, and percentiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.numbers import finite_or_null, zero_if_negligible
from hazeline.functions.times import day_of, epoch_hour, month_of
from hazeline.operators.cleaning import filter_usable
from hazeline.operators.pivot import pivot_network_hours, unpivot
from hazeline.operators.quantiles import exact_quantiles
from hazeline.sources.scratch import materialize
from hazeline.sources.small import create_local_df
from hazeline.standards import CONCENTRATIONS, HOUR_KEY


def records_per_station(readings: DataFrame) -> DataFrame:
    """Count the rows per station, including invalid readings."""
    return (
        readings.filter(F.col("station").isNotNull())
        .groupBy("station")
        .agg(F.count("*").alias("n"))
    )


def missing_percent(readings: DataFrame) -> DataFrame:
    """Return, per pollutant, the percentage of timestamps with any measurement at which no station reported it."""
    null_percentages = (
        (F.avg(F.col(column).isNull().cast("int")) * 100).alias(column)
        for column in CONCENTRATIONS
    )
    return unpivot(
        pivot_network_hours(readings).agg(*null_percentages), [], "pct_missing"
    )


def select_series(readings: DataFrame, station: str, pollutant: str) -> DataFrame:
    return readings.filter(
        (F.col("station") == station) & (F.col("pollutant") == pollutant)
    )


def daily_means(
    readings: DataFrame, group_keys: Sequence[str] = ("station", "pollutant")
) -> DataFrame:
    """Compute each series' daily count and mean of finite values, including empty days within its date range.

    Each day with readings is exploded to fill the gap up to the next one, which avoids joining
    a calendar table.
    """
    value = finite_or_null(F.col("value"))
    day = F.col("day")
    next_observed_day = F.lead(day).over(Window.partitionBy(*group_keys).orderBy(day))
    is_observed_day = F.col("offset") == 0
    return (
        readings.filter(F.col("ts").isNotNull())
        .groupBy(*group_keys, day_of(F.col("ts")).alias("day"))
        .agg(
            F.count(value).alias("n"),
            zero_if_negligible(F.avg(value)).alias("mean_value"),
        )
        .withColumn("empty_days", F.zeroifnull(F.datediff(next_observed_day, day) - 1))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "empty_days")))
        .select(
            *group_keys,
            F.date_add(day, "offset").alias("day"),
            F.when(is_observed_day, F.col("n")).otherwise(0).alias("n"),
            F.when(is_observed_day, F.col("mean_value")).alias("mean_value"),
        )
    )


def cycle_profile(station_hours: DataFrame) -> DataFrame:
    """Compute the count, mean and exact median of each pollutant by month of year and hour of day."""
    keys = ["pollutant", "month", "hour"]
    value_counts = materialize(
        unpivot(station_hours, HOUR_KEY, "value")
        .filter(F.col("value").isNotNull())
        .groupBy(
            "pollutant",
            F.month("ts").alias("month"),
            F.hour("ts").alias("hour"),
            "value",
        )
        .count()
    )
    medians = create_local_df(
        station_hours.sparkSession,
        [
            (*key, median)
            for key, (_, (median,)) in exact_quantiles(
                value_counts, keys, [0.5], "count"
            ).items()
        ],
        "pollutant string, month int, hour int, median_value double",
    )
    n = F.sum("count")
    means = value_counts.groupBy(*keys).agg(
        n.alias("n"), (F.sum(F.col("value") * F.col("count")) / n).alias("mean_value")
    )
    return means.join(F.broadcast(medians), keys)


def compare_with_prior_year(station_hours: DataFrame) -> DataFrame:
    """Compare monthly means per station and pollutant with the same month of the prior year."""
    summaries = (
        F.struct(F.count(column).alias("n"), F.avg(column).alias("mean_value")).alias(
            column
        )
        for column in CONCENTRATIONS
    )
    monthly_stats = station_hours.groupBy(
        "station", month_of(F.col("ts")).alias("month")
    ).agg(*summaries)
    series_window = Window.partitionBy("station", "pollutant").orderBy(
        F.year("month") * 12 + F.month("month")
    )
    return (
        unpivot(monthly_stats, ["station", "month"], "summary")
        .select("station", "pollutant", "month", "summary.*")
        .filter(F.col("n") > 0)
        .withColumn(
            "prior_mean", F.max("mean_value").over(series_window.rangeBetween(-12, -12))
        )
        .withColumn("ratio", F.try_divide("mean_value", "prior_mean"))
    )


def estimate_yearly_percentiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p95 and p98 per station, pollutant and year, with a relative rank error of ``1 / accuracy``."""
    percentiles = (50, 95, 98)
    estimates = F.percentile_approx(
        "value", [percent / 100 for percent in percentiles], accuracy
    )
    return (
        filter_usable(readings)
        .groupBy("station", "pollutant", F.year("ts").alias("year"))
        .agg(
            F.count("*").alias("n"),
            F.max("value").alias("max_value"),
            estimates.alias("estimates"),
        )
        .withColumns(
            {
                f"p{percent}": F.col("estimates")[index]
                for index, percent in enumerate(percentiles)
            }
        )
        .drop("estimates")
    )


def estimate_coverage(readings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct station-hours per month and pollutant, including totals, to within about one percent.

    HyperLogLog sketches are built once at the finest grain, then merged to produce the totals.
    """
    station_hour_hash = F.xxhash64("station", epoch_hour(F.col("ts")))
    monthly_sketches = (
        filter_usable(readings)
        .groupBy(month_of(F.col("ts")).alias("month"), "pollutant")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg(station_hour_hash, precision_bits).alias("sketch"),
        )
        .withColumn("month", F.substring(F.col("month").cast("string"), 1, 7))
    )
    totals = monthly_sketches.cube("month", "pollutant").agg(
        F.sum("n").alias("n_readings"), F.hll_union_agg("sketch").alias("sketch")
    )
    # The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    # makes the estimate depend only on the set of station-hours.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return totals.fillna("all").select(
        "month", "pollutant", "n_readings", estimate.alias("station_hours")
    )
