"""Jobs that prepare training data: features, labels, splits and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.numbers import lookup, zero_if_negligible
from hazeline.functions.text import spaced
from hazeline.functions.times import format_to_minute, month_of
from hazeline.operators import sampling
from hazeline.operators.cleaning import remove_outliers, summarize_outliers
from hazeline.operators.features import (
    clean_station_hours,
    collect_scaler,
    compute_concentration_stats,
    feature_vector,
    label_station_hours,
    standardize,
)
from hazeline.operators.ordering import number_rows, rank_few
from hazeline.operators.pivot import pivot_station_hours
from hazeline.schemas import TABLES
from hazeline.sources.scratch import materialize, new_scratch_path
from hazeline.sources.tables import (
    resolve_input_table,
    read_csv,
    read_table,
    write_job_report,
    write_csv,
    write_table,
)
from hazeline.standards import FEATURES, HOUR_KEY, SEED

__all__ = [
    "build_features",
    "build_labelled_table",
    "scaler_statistics",
    "feature_preview",
    "feature_drift",
    "design_matrix",
    "stratified_split",
    "stratified_folds",
    "sample_rows",
]

SAMPLE_SIZE = 2000


def _load_parsed_readings(
    spark: SparkSession, source: str, time_format: str | None
) -> DataFrame:
    """Load the readings, materializing CSV input so that repeated scans do not parse it again."""
    table = resolve_input_table(spark, source, "readings", time_format)
    return materialize(table.read()) if table.format == "csv" else table.read()


def build_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    time_format: str | None = None,
) -> DataFrame:
    """Clean the readings, pivot them to station-hours, standardize them and write ``features.csv``.

    Timestamps in raw CSV may be in ISO format or in ``time_format``, a pattern such as ``dd/MM/yyyy HH:mm``.
    """
    output = output or new_scratch_path(spark, "build_features")
    readings = _load_parsed_readings(spark, source, time_format)
    outlier_bounds, _, before, after = summarize_outliers(readings)
    features, _ = standardize(
        pivot_station_hours(remove_outliers(readings, outlier_bounds))
    )
    n_rows = write_csv(features, output, "features")
    write_job_report(
        spark,
        output,
        "build_features",
        before_cleaning=before,
        after_cleaning=after,
        station_hours=n_rows,
    )
    return read_csv(spark, output, "features", TABLES["features"])


def build_labelled_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    time_format: str | None = None,
) -> DataFrame:
    """Write ``labelled_hours.csv``: the features plus the AQI and category computed from unscaled readings."""
    output = output or new_scratch_path(spark, "build_labelled_table")
    labelled, _ = standardize(
        label_station_hours(_load_parsed_readings(spark, source, time_format))
    )
    n_rows = write_csv(labelled.orderBy("station", "ts"), output, "labelled_hours")
    write_job_report(spark, output, "build_labelled_table", labelled_rows=n_rows)
    return read_csv(spark, output, "labelled_hours", TABLES["labelled_hours"])


def scaler_statistics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each pollutant's mean and standard deviation, and save them as ``stored_scaler`` to scale new data."""
    statistics = compute_concentration_stats(
        clean_station_hours(read_table(spark, source, "readings"))
    )
    return write_table(
        statistics,
        output or new_scratch_path(spark, "scaler_statistics"),
        "stored_scaler",
    )


def feature_preview(spark: SparkSession, source: str, n_rows: int = 10) -> DataFrame:
    """Return the first rows of the feature table, formatted for a report."""
    features, _ = standardize(
        clean_station_hours(read_table(spark, source, "readings"))
    )
    first_rows = features.orderBy(*HOUR_KEY).limit(n_rows)
    return first_rows.select(
        rank_few(*HOUR_KEY).alias("position"),
        format_to_minute(F.col("ts")).alias("ts_text"),
        spaced(F.col("station")).alias("station_text"),
        *(F.bround(feature, 3).alias(feature) for feature in FEATURES),
    )


def feature_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compute the monthly mean and standard deviation of each pollutant's z-scores under the stored scaler.

    Without drift, the mean stays near 0 and the standard deviation near 1.
    """
    scaler = collect_scaler(read_table(spark, source, "stored_scaler"))
    scaler_mean = lookup(
        F.col("pollutant"),
        {pollutant: scale.centre for pollutant, scale in scaler.items()},
    )
    scaler_stddev = lookup(
        F.col("pollutant"),
        {pollutant: scale.spread for pollutant, scale in scaler.items()},
    )
    station_hours = clean_station_hours(read_table(spark, source, "readings"))
    return compute_concentration_stats(
        station_hours.withColumn("month", month_of(F.col("ts"))), ["month"]
    ).select(
        "month",
        "pollutant",
        "n",
        (F.col("n_filled") / F.col("n")).alias("filled_share"),
        zero_if_negligible(
            F.try_divide(F.col("centre") - scaler_mean, scaler_stddev)
        ).alias("mean_z"),
        zero_if_negligible(F.try_divide("spread", scaler_stddev)).alias("sd_z"),
    )


def design_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Build the design matrix from the labelled table: a row number, an ordered 11-feature vector and the label."""
    labelled = read_table(spark, source, "labelled_hours").select(
        *HOUR_KEY, *FEATURES, "category"
    )
    return number_rows(labelled, ["station", "ts"]).select(
        *HOUR_KEY,
        "position",
        feature_vector().alias("features"),
        F.col("category").alias("label"),
    )


def stratified_split(spark: SparkSession, source: str, seed: int = SEED) -> DataFrame:
    """Randomly split the labelled table into 80% training and 20% test rows, stratified by category."""
    return sampling.with_split(
        read_table(spark, source, "labelled_hours").select(*HOUR_KEY, "category"),
        seed=seed,
    )


def stratified_folds(
    spark: SparkSession, source: str, n_folds: int = sampling.N_FOLDS
) -> DataFrame:
    """Assign stratified, unshuffled cross-validation folds."""
    return sampling.with_folds(
        read_table(spark, source, "labelled_hours").select(*HOUR_KEY, "category"),
        n_folds,
    )


def sample_rows(
    spark: SparkSession, source: str, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible uniform sample of feature rows for expensive analyses."""
    return sampling.exact_sample(
        read_table(spark, source, "labelled_hours").select(*HOUR_KEY, *FEATURES),
        size,
        seed,
    )
