"""Air quality index (AQI) jobs over raw readings, using default, corrected or custom rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.index import describe_category
from hazeline.operators import aqi
from hazeline.operators.ordering import share_of
from hazeline.operators.pivot import pivot_station_hours
from hazeline.operators.sampling import count_by_category
from hazeline.sources.scratch import new_scratch_path
from hazeline.sources.tables import read_table, write_job_report, write_table
from hazeline.standards import CONCENTRATIONS, EXPOSURES, HOUR_KEY, UNHEALTHY_CATEGORY

__all__ = [
    "compute_aqi",
    "category_distribution",
    "corrected_aqi",
    "aqi_rule_impact",
    "aqi_by_custom_bands",
    "dominant_pollutant",
]


def compute_aqi(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each station-hour's exposures, sub-indices, AQI and health category to the ``aqi`` table."""
    output = output or new_scratch_path(spark, "compute_aqi")
    aqi_df = write_table(
        aqi.index_readings(read_table(spark, source, "readings")), output, "aqi"
    )
    write_job_report(
        spark, output, "compute_aqi", rows_per_category=count_by_category(aqi_df)
    )
    return aqi_df


def category_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count the station-hours per health category, and how many defaulted to it because their AQI is null."""
    return (
        aqi.index_readings(read_table(spark, source, "readings"))
        .groupBy("category")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("aqi").isNull()).alias("n_without_aqi"),
        )
        .select(
            *describe_category(F.col("category")),
            "n",
            share_of("n").alias("share"),
            "n_without_aqi",
        )
    )


def corrected_aqi(spark: SparkSession, source: str) -> DataFrame:
    """Compute the AQI with time-based windows, no zeros between bands, and a null category for a null AQI."""
    rolling_avg_columns = (
        exposure.column for exposure in EXPOSURES if exposure.hours > 1
    )
    aqi_df = aqi.index_readings(
        read_table(spark, source, "readings"), aqi.CORRECTED_RULES
    )
    return aqi_df.select(*HOUR_KEY, *rolling_avg_columns, "aqi", "category")


def aqi_rule_impact(spark: SparkSession, source: str) -> DataFrame:
    """Count category transitions per station under the corrected rules; -1 represents a null category."""
    default_aqi_df = aqi.index_readings(read_table(spark, source, "readings"))
    baseline_df = default_aqi_df.select(
        *HOUR_KEY, *CONCENTRATIONS, F.col("category").alias("before")
    )
    comparison_df = aqi.with_index(baseline_df, aqi.CORRECTED_RULES)
    corrected_category = F.coalesce("category", F.lit(-1)).alias("corrected_category")
    return (
        comparison_df.groupBy(
            "station", F.col("before").alias("category"), corrected_category
        )
        .agg(F.count("*").alias("n"))
        .withColumn("share", share_of("n", "station"))
    )


def aqi_by_custom_bands(spark: SparkSession, source: str) -> DataFrame:
    """Compute the AQI for each scheme in the ``index_bands`` table."""
    exposures_df = aqi.with_exposures(
        pivot_station_hours(read_table(spark, source, "readings"))
    )
    return aqi.index_by_schemes(
        exposures_df, aqi.collect_schemes(read_table(spark, source, "index_bands"))
    )


def dominant_pollutant(spark: SparkSession, source: str) -> DataFrame:
    """Count how often each pollutant determines a station's AQI, overall and during unhealthy hours."""
    return (
        aqi.index_readings(read_table(spark, source, "readings"))
        .groupBy("station", aqi.leading_pollutant().alias("pollutant"))
        .agg(
            F.count("aqi").alias("n"),
            F.count_if(F.col("category") >= UNHEALTHY_CATEGORY).alias("n_unhealthy"),
            F.avg("aqi").alias("mean_aqi"),
        )
        .filter(F.col("n") > 0)
        .select(
            "station",
            "pollutant",
            "n",
            share_of("n", "station").alias("share"),
            "n_unhealthy",
            "mean_aqi",
        )
    )
