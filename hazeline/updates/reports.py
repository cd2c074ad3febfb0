"""Incremental ingestion of readings from report pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.joins import join_lookup
from hazeline.operators.partitioning import ensure_parallelism
from hazeline.schemas import RAW_READINGS
from hazeline.sources.report_pages import (
    select_dated_readings,
    extract_entries,
    readings_by_page,
    select_undated_entries,
)
from hazeline.sources.scratch import cached, materialize
from hazeline.sources.store import Store, Table, day_partition

PAGE_READINGS = Table(
    "readings", f"page_id bigint, {RAW_READINGS}", day_partition("ts")
)
UNDATED_ENTRIES = Table(
    "undated_entries",
    "page_id bigint, station string, pollutant string, value double, time_text string",
)
PROCESSED_PAGES = Table(
    "finished_pages", "page_id bigint, fetched_at timestamp_ntz, run_no int"
)


def append_pages(store: Store, pages: DataFrame) -> None:
    """Append the readings from every page and quarantine entries without a valid timestamp."""
    with cached(
        extract_entries(ensure_parallelism(pages.select("page_id", "html"), "page_id"))
    ) as entries:
        store.write(PAGE_READINGS, select_dated_readings(entries))
        store.write(UNDATED_ENTRIES, select_undated_entries(entries))


def load_unfinished_pages(store: Store, pages: DataFrame) -> None:
    """Ingest unprocessed pages and mark them as processed by this run.

    Already processed pages are identified without reading their HTML. There are few, usually none,
    so the anti join removes them without shuffling the incoming pages.
    """
    processed_page_ids = materialize(
        store.read(PROCESSED_PAGES, matching=pages.select("page_id")).select("page_id")
    )
    unprocessed_pages = join_lookup(pages, processed_page_ids, "page_id", "left_anti")
    run_no = F.lit(store.next_batch + 1).alias("run_no")
    store.write(
        PROCESSED_PAGES, unprocessed_pages.select("page_id", "fetched_at", run_no)
    )
    append_pages(store, unprocessed_pages)


def backfill_progress(store: Store) -> DataFrame:
    """Return each processed page with its run number and the count and time range of its stored readings."""
    grouped_readings = store.read(PAGE_READINGS).groupBy("page_id")
    page_stats = grouped_readings.agg(
        F.count("*").alias("n_readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return (
        store.read(PROCESSED_PAGES)
        .drop("fetched_at")
        .join(page_stats, "page_id", "left")
        .fillna(0, "n_readings")
    )


def _keep_latest_fetch(reports: DataFrame) -> DataFrame:
    latest_fetch = F.max_by(
        F.struct("fetched_at", "page_id", "readings"), F.struct("fetched_at", "page_id")
    )
    return (
        reports.groupBy("url")
        .agg(latest_fetch.alias("newest"))
        .select("url", "newest.*")
    )


# A report's readings are stored in one row, no larger than its page, so a newer fetch replaces them all at once.
CURRENT_REPORTS = Table(
    "current_reports",
    f"url string, fetched_at timestamp_ntz, page_id bigint, readings array<struct<{RAW_READINGS}>>",
    "coalesce(regexp_substr(url, '[0-9]{4}-[0-9]{2}'), 'undated')",
    _keep_latest_fetch,
)


def get_latest_usable_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest fetch that has readings for each report URL in ``pages``."""
    fetches = ensure_parallelism(
        pages.select("url", "fetched_at", "page_id", "html"), "page_id"
    )
    return _keep_latest_fetch(readings_by_page(fetches))


def upsert_reports(store: Store, pages: DataFrame) -> None:
    """Upsert each report's latest fetch that has readings. Failed or empty fetches never overwrite stored data."""
    store.write(CURRENT_REPORTS, get_latest_usable_fetches(pages), merged=True)


def read_current_report_readings(store: Store) -> DataFrame:
    return store.read(CURRENT_REPORTS).select("url", "page_id", F.inline("readings"))
