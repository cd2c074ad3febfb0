"""Jobs that profile the readings: row counts, pivots, daily series, seasonality and percentiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.concurrency import run_together
from hazeline.operators import profiling
from hazeline.operators.cleaning import has_station_and_time, is_pollutant
from hazeline.operators.features import clean_station_hours
from hazeline.operators.ordering import number_rows, rank_few
from hazeline.operators.pivot import (
    latest_non_null,
    pivot_network_hours,
    pivot_station_hours,
)
from hazeline.sources.scratch import new_scratch_path
from hazeline.sources.tables import read_table, write_table
from hazeline.standards import CONCENTRATIONS

__all__ = [
    "explore_readings",
    "network_hourly_means",
    "station_hour_pivot",
    "latest_per_station",
    "daily_mean_series",
    "hour_month_profile",
    "year_over_year",
    "approx_station_percentiles",
    "approx_monthly_coverage",
]


def explore_readings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    station: str = "movil_flota_9na",
    pollutant: str = "PM2.5",
) -> DataFrame:
    """Profile the raw readings: row count per station, percent missing per pollutant, and one daily series.

    Each section is written to a separate table, sorted by ``position``.
    """
    output = output or new_scratch_path(spark, "explore_readings")
    readings = read_table(spark, source, "readings")

    def count_station_records() -> DataFrame:
        return number_rows(profiling.records_per_station(readings), ["n", "station"])

    def compute_missing_percent() -> DataFrame:
        return profiling.missing_percent(readings).withColumn(
            "position", rank_few("pct_missing", "pollutant")
        )

    def build_daily_series() -> DataFrame:
        daily_means = profiling.daily_means(
            profiling.select_series(readings, station, pollutant)
        )
        return daily_means.select("day", "mean_value", rank_few("day"))

    series_name = "daily_" + "".join(filter(str.isalnum, pollutant.lower()))
    sections = {
        "station_records": count_station_records,
        "missing_percent": compute_missing_percent,
        series_name: build_daily_series,
    }

    def write_section(name: str) -> DataFrame:
        section_df = sections[name]().toDF("item", "value", "position")
        typed_df = section_df.selectExpr(
            "cast(item AS string)", "cast(value AS double)", "cast(position AS bigint)"
        )
        return write_table(typed_df.orderBy("position"), output, name).select(
            F.lit(name).alias("section"), "*"
        )

    return reduce(DataFrame.unionByName, run_together(spark, write_section, sections))


def network_hourly_means(spark: SparkSession, source: str) -> DataFrame:
    """Average each pollutant across all stations per timestamp, before any cleaning."""
    return pivot_network_hours(read_table(spark, source, "readings"))


def station_hour_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Pivot the valid readings to one row per station and timestamp, with a column per pollutant."""
    return pivot_station_hours(read_table(spark, source, "readings"))


def latest_per_station(spark: SparkSession, source: str) -> DataFrame:
    """Return each station's latest timestamp and its latest non-null concentration of every pollutant."""
    return (
        station_hour_pivot(spark, source)
        .groupBy("station")
        .agg(*latest_non_null(["ts", *CONCENTRATIONS]))
    )


def daily_mean_series(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily means of the raw readings per station and pollutant, including days with no data."""
    return profiling.daily_means(
        read_table(spark, source, "readings").filter(
            is_pollutant() & has_station_and_time()
        )
    )


def hour_month_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each pollutant's cleaned readings by month and hour of day, with exact medians."""
    return profiling.cycle_profile(
        clean_station_hours(read_table(spark, source, "readings"))
    )


def year_over_year(spark: SparkSession, source: str) -> DataFrame:
    """Compare each station's cleaned monthly means with those of the same month a year earlier."""
    return profiling.compare_with_prior_year(
        clean_station_hours(read_table(spark, source, "readings"))
    )


def approx_station_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the yearly median and upper percentiles per station and pollutant."""
    return profiling.estimate_yearly_percentiles(read_table(spark, source, "readings"))


def approx_monthly_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct station-hour counts per month and pollutant, with totals labelled ``all``."""
    return profiling.estimate_coverage(read_table(spark, source, "readings"))
