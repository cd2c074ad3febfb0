"""Incremental station map updates from report pages, where newer fetches can add, change or remove readings.

Each report's contribution to a station-hour is stored separately. Replacing a report overwrites its
contributions instead of subtracting them, so the old version leaves no floating-point rounding error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.index import describe_category
from hazeline.functions.text import display_name
from hazeline.models.ensemble import TreeModel
from hazeline.models.scoring import with_prediction
from hazeline.operators.aqi import EXPOSURE_LOOKBACK_HOURS, with_index
from hazeline.operators.features import Scaler, to_features
from hazeline.operators.partitioning import estimate_task_count
from hazeline.operators.spatial import with_coordinates
from hazeline.schemas import schema_fragment
from hazeline.sources.scratch import materialize
from hazeline.sources.store import (
    Store,
    Table,
    month_partition,
    keep_latest_revision,
    totals,
)
from hazeline.standards import CONCENTRATIONS
from hazeline.updates.reports import CURRENT_REPORTS, get_latest_usable_fetches
from hazeline.updates.series import (
    SERIES_KEY,
    STATION_DAY,
    find_neighbouring_days,
    series_table,
)
from hazeline.updates.station_hours import (
    COUNT_COLUMNS,
    SUM_COLUMNS,
    to_partial_aggregates,
    mean_concentration_columns,
)

_HOUR_SCHEMA = "ts timestamp_ntz, station string, day date"
_SUMMARY_SCHEMA = (
    "n_hours bigint, n_aqi bigint, sum_aqi double, "
    f"ts timestamp_ntz, aqi double, {schema_fragment(CONCENTRATIONS, 'double')}, revision bigint"
)


def _keep_latest_contributions(shares: DataFrame) -> DataFrame:
    """Keep the latest revision of each report's contribution to a station-hour.

    Duplicates are rare, so rows are shuffled once without map-side aggregation. The hourly and daily
    aggregations reuse that partitioning.
    """
    return keep_latest_revision("url", *SERIES_KEY)(
        shares.repartition(estimate_task_count(shares, weight=2), *STATION_DAY)
    )


# Deletes are tombstones: zero counts for a contribution, ``present`` false for an hour, and zero hours for a summary.
REPORT_CONTRIBUTIONS = series_table(
    "report_shares",
    f"url string, {_HOUR_SCHEMA}, {schema_fragment(SUM_COLUMNS, 'double')}, {schema_fragment(COUNT_COLUMNS, 'bigint')}, revision bigint",
    _keep_latest_contributions,
)
STATION_HOURS = series_table(
    "station_hours",
    f"{_HOUR_SCHEMA}, present boolean, aqi double, {schema_fragment(CONCENTRATIONS, 'double')}, revision bigint",
    keep_latest_revision(*SERIES_KEY),
)
DAILY_SUMMARIES = Table(
    "station_days",
    f"station string, day date, {_SUMMARY_SCHEMA}",
    month_partition("day"),
    keep_latest_revision(*STATION_DAY),
)
STATION_SUMMARIES = Table(
    "station_summaries",
    f"station string, {_SUMMARY_SCHEMA}",
    merge=keep_latest_revision("station"),
)


def update_map(store: Store, pages: DataFrame) -> None:
    """Upsert the reports in ``pages`` and recompute the affected hourly, daily and per-station aggregates."""
    if not store.write(
        REPORT_CONTRIBUTIONS, _upsert_reports(store, pages), merged=True
    ):
        return
    days_to_read = _days_to_read(
        store, store.just_written(REPORT_CONTRIBUTIONS).select(*STATION_DAY).distinct()
    )
    affected_days = days_to_read.filter("follows").select(*STATION_DAY)
    aqi_df = with_index(_compute_concentrations(store, days_to_read)).join(
        affected_days, STATION_DAY, "left_semi"
    )
    aqi_df = materialize(
        aqi_df.select(*SERIES_KEY, F.lit(True).alias("present"), "aqi", *CONCENTRATIONS)
    )
    store.write(
        STATION_HOURS,
        _diff_hours(
            store, aqi_df, store.look_up(STATION_HOURS, affected_days).filter("present")
        ),
        merged=True,
    )

    partial_aggregates = {
        "n_hours": F.lit(1),
        "n_aqi": F.isnotnull("aqi").cast("int"),
        "sum_aqi": F.col("aqi"),
    }
    hourly_partials = affected_days.join(
        aqi_df.withColumns(partial_aggregates), STATION_DAY, "left"
    )
    store.write(
        DAILY_SUMMARIES, _summarize(store, hourly_partials, *STATION_DAY), merged=True
    )
    daily_summaries = store.read(
        DAILY_SUMMARIES, matching=affected_days.select("station")
    )
    store.write(
        STATION_SUMMARIES, _summarize(store, daily_summaries, "station"), merged=True
    )


def map_records(
    store: Store, stations: DataFrame, scaler: Scaler, model: TreeModel
) -> DataFrame:
    """Return each registered station with its latest hour, that hour's predicted category, and its mean AQI."""
    station_summaries = with_coordinates(
        store.read(STATION_SUMMARIES).filter("n_hours > 0"), stations
    )
    return with_prediction(to_features(station_summaries, scaler), model).select(
        "station",
        display_name(F.col("station")).alias("name"),
        "lat",
        "lon",
        "ts",
        "aqi",
        *describe_category(F.col("prediction")),
        "n_hours",
        F.try_divide("sum_aqi", "n_aqi").alias("mean_aqi"),
    )


def _upsert_reports(store: Store, pages: DataFrame) -> DataFrame:
    """Upsert fetches that are newer than the stored version of their report and return the changed contributions."""
    fetch_version = F.struct("fetched_at", "page_id")
    incoming_reports = materialize(get_latest_usable_fetches(pages))
    stored_reports = materialize(
        store.look_up(CURRENT_REPORTS, incoming_reports.select("url"))
    )
    joined_df = incoming_reports.join(
        stored_reports.select("url", fetch_version.alias("old_fetch")), "url", "left"
    )
    store.write(
        CURRENT_REPORTS,
        joined_df.filter(F.isnull("old_fetch") | (fetch_version > F.col("old_fetch"))),
        merged=True,
    )
    upserted_reports = store.just_written(CURRENT_REPORTS)
    superseded_reports = stored_reports.join(
        upserted_reports.select("url"), "url", "left_semi"
    )

    new_contributions, retractions = (
        to_partial_aggregates(store, df.select("url", F.inline("readings")), "url")
        for df in (upserted_reports, superseded_reports)
    )
    retractions = retractions.withColumns(
        {name: F.lit(0) for name in (*SUM_COLUMNS, *COUNT_COLUMNS)}
    )
    return totals("url", *SERIES_KEY, revision=F.max)(
        new_contributions.unionByName(retractions)
    )


def _compute_concentrations(store: Store, station_days: DataFrame) -> DataFrame:
    contributions = store.look_up(
        REPORT_CONTRIBUTIONS, station_days.select(*STATION_DAY)
    ).filter(F.greatest(*COUNT_COLUMNS) > 0)
    return totals(*SERIES_KEY)(contributions.drop("url", "revision")).select(
        *SERIES_KEY, *mean_concentration_columns()
    )


def _days_to_read(store: Store, changed_days: DataFrame) -> DataFrame:
    """Return the changed days, later days whose exposure windows overlap them, and earlier days needed for lookback."""
    changed_days = materialize(changed_days)
    hour_counts = (
        _compute_concentrations(store, changed_days)
        .groupBy(*STATION_DAY)
        .agg(F.count("*").alias("n_hours"))
    )
    unchanged_days = store.read(
        DAILY_SUMMARIES, matching=changed_days.select("station")
    ).join(changed_days, STATION_DAY, "left_anti")
    calendar_df = changed_days.join(hour_counts, STATION_DAY, "left").withColumn(
        "touched", F.lit(True)
    )
    calendar_df = calendar_df.unionByName(
        unchanged_days.select(*STATION_DAY, "n_hours", F.lit(False).alias("touched"))
    )
    return materialize(
        find_neighbouring_days(
            calendar_df,
            F.col("touched"),
            F.zeroifnull("n_hours"),
            EXPOSURE_LOOKBACK_HOURS,
        )
    )


def _diff_hours(
    store: Store, recomputed_hours: DataFrame, stored_hours: DataFrame
) -> DataFrame:
    """Return inserted and updated station-hours, plus tombstones for deleted ones."""
    payload = F.struct("present", "aqi", *CONCENTRATIONS)
    new_df = recomputed_hours.select(*SERIES_KEY, payload.alias("new"))
    old_df = stored_hours.select(*SERIES_KEY, payload.alias("old"))
    changed_hours = new_df.join(old_df, list(SERIES_KEY), "full").filter(
        ~F.col("new").eqNullSafe(F.col("old"))
    )
    return changed_hours.select(*SERIES_KEY, "new.*", store.revision()).fillna(
        {"present": False}
    )


def _summarize(store: Store, partials_df: DataFrame, *group_keys: str) -> DataFrame:
    sum_exprs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("n_hours", "n_aqi", "sum_aqi")
    )
    latest_exprs = (
        F.max_by(name, "ts").alias(name) for name in ("ts", "aqi", *CONCENTRATIONS)
    )
    return partials_df.groupBy(*group_keys).agg(
        *sum_exprs, *latest_exprs, store.revision()
    )
