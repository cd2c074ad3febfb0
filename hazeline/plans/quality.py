"""Cleaning jobs and data quality checks for the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import cleaning, quality
from hazeline.operators.pivot import pivot_station_hours
from hazeline.operators.spatial import NEIGHBOURHOOD_KM, estimate_from_neighbours
from hazeline.sources.scratch import new_scratch_path
from hazeline.sources.tables import read_table, write_job_report, write_table

__all__ = [
    "outlier_fences",
    "approx_outlier_fences",
    "repeated_outlier_trim",
    "clean_readings",
    "cleaning_audit",
    "repeated_readings",
    "station_completeness",
    "station_outages",
    "stuck_sensor_runs",
    "neighbour_gap_fill",
]


def outlier_fences(spark: SparkSession, source: str) -> DataFrame:
    """Compute each pollutant's exact quartiles and outlier bounds, and count the readings outside the bounds."""
    return cleaning.count_outliers(read_table(spark, source, "readings"))


def approx_outlier_fences(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each pollutant's quartiles and outlier bounds in a single pass."""
    return cleaning.estimate_fences(read_table(spark, source, "readings"))


def repeated_outlier_trim(spark: SparkSession, source: str) -> DataFrame:
    """Repeat outlier removal until convergence, to show what a single pass misses."""
    return cleaning.trim_until_stable(read_table(spark, source, "readings"))


def clean_readings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the readings of the seven pollutants, excluding missing values, negative values and outliers."""
    output = output or new_scratch_path(spark, "clean_readings")
    readings_df = read_table(spark, source, "readings").drop("received_at")
    bounds, _, stats_before, stats_after = cleaning.summarize_outliers(readings_df)
    cleaned_df = write_table(
        cleaning.remove_outliers(readings_df, bounds), output, "clean_readings"
    )
    write_job_report(
        spark,
        output,
        "clean_readings",
        before_cleaning=stats_before,
        after_cleaning=stats_after,
    )
    return cleaned_df


def cleaning_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows remaining after each stage, from the raw readings to the labelled table."""
    return cleaning.count_stages(read_table(spark, source, "readings"))


def repeated_readings(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate readings, which the pivot silently averages."""
    return quality.find_duplicates(read_table(spark, source, "readings"))


def station_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Compute each pollutant's missing-data rate per station and month."""
    return quality.monthly_completeness(read_table(spark, source, "readings"))


def station_outages(spark: SparkSession, source: str, min_hours: int = 2) -> DataFrame:
    """List gaps in each station's time series, which cause row-based exposure windows to include older data."""
    return quality.find_outages(read_table(spark, source, "readings"), min_hours)


def stuck_sensor_runs(
    spark: SparkSession, source: str, min_points: int = 6
) -> DataFrame:
    """Find sensors stuck at a constant value, a fault that outlier bounds cannot detect."""
    return quality.find_stuck_sensors(read_table(spark, source, "readings"), min_points)


def neighbour_gap_fill(
    spark: SparkSession,
    source: str,
    column: str = "pm25",
    radius_km: float = NEIGHBOURHOOD_KM,
) -> DataFrame:
    """Impute missing concentrations from nearby stations, as an alternative to zero-filling."""
    station_hours_df = pivot_station_hours(read_table(spark, source, "readings"))
    return estimate_from_neighbours(
        station_hours_df, read_table(spark, source, "stations"), column, radius_km
    )
