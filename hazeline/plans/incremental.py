"""Jobs that update a stored table incrementally in atomic batches.

The initial load is processed in arrival order, split into batches at the cutoff times in ``cuts``. Given
the ``output`` of a previous run, a job resumes from the last committed batch and reads only new files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.sources.deliveries import process_new_files
from hazeline.sources.store import Store
from hazeline.sources.tables import resolve_input_table
from hazeline.standards import HOUR_KEY
from hazeline.updates import corrections, reports, station_hours

__all__ = [
    "resume_report_backfill",
    "upsert_refetched_reports",
    "merge_reading_corrections",
    "refresh_aqi_incrementally",
]


def resume_report_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cuts: Sequence[str] = ("2025-01-01",),
) -> DataFrame:
    """Backfill the page archive, loading each page exactly once, and return the load result per page.

    One batch loads the pages fetched before each cutoff, and a final batch loads the rest. Each batch
    identifies completed pages from persisted state alone, so a rerun is a no-op.
    """
    store = Store.of_job(spark, output, "resume_report_backfill")
    process_new_files(
        store,
        resolve_input_table(spark, source, "report_pages"),
        reports.load_unfinished_pages,
        "fetched_at",
        cuts,
    )
    return reports.backfill_progress(store)


def upsert_refetched_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cuts: Sequence[str] = ("2025-01-01",),
) -> DataFrame:
    """Upsert the readings from each report's latest usable fetch. The upsert is idempotent."""
    store = Store.of_job(spark, output, "upsert_refetched_reports")
    process_new_files(
        store,
        resolve_input_table(spark, source, "report_pages"),
        reports.upsert_reports,
        "fetched_at",
        cuts,
    )
    return reports.read_current_report_readings(store)


def merge_reading_corrections(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cuts: Sequence[str] = ("2025-01-01",),
) -> DataFrame:
    """Merge corrections idempotently, keeping the latest received value per timestamp, station and variable."""
    store = Store.of_job(spark, output, "merge_reading_corrections")
    process_new_files(
        store,
        resolve_input_table(spark, source, "readings"),
        corrections.merge_corrections,
        "received_at",
        cuts,
    )
    return store.read(corrections.CURRENT_READINGS)


def refresh_aqi_incrementally(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cuts: Sequence[str] = ("2025-03-01",),
) -> DataFrame:
    """Apply new and late-arriving readings to the stored AQI, and return values before and after the last update.

    Add readings as new files in the input table, in any order and with any arrival times; no reading is
    counted twice. Rewriting or deleting a previously processed file triggers a full rebuild.
    """
    store = Store.of_job(spark, output, "refresh_aqi_incrementally")
    readings = resolve_input_table(spark, source, "readings")
    process_new_files(
        store,
        readings,
        station_hours.update_index,
        "received_at",
        cuts,
        station_hours.INDEX_TABLES,
    )
    previous_aqi = store.read_previous(station_hours.INDEX).select(
        *HOUR_KEY,
        F.col("aqi").alias("previous_aqi"),
        F.col("category").alias("previous_category"),
    )
    return (
        store.read(station_hours.INDEX)
        .drop("revision")
        .join(previous_aqi, list(HOUR_KEY), "left")
    )
