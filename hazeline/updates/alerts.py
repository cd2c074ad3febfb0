"""Alerts for stations that enter an unhealthy AQI category or move to a more severe one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions.times import day_of
from hazeline.operators.windows import with_lookback
from hazeline.sources.store import Store, Table, month_partition, keep_latest_revision
from hazeline.standards import HOUR_KEY, UNHEALTHY_CATEGORY
from hazeline.updates.series import SERIES_KEY, series_table, upsert_with_neighbours

HOURLY_AQI = series_table(
    "rated_hours",
    "ts timestamp_ntz, station string, day date, aqi double, category int, revision bigint",
    keep_latest_revision(*SERIES_KEY),
)

# Store every unhealthy hour with the previous row's category, since a late-arriving row can
# trigger or retract its alert.
UNHEALTHY_HOURS = Table(
    "alerts",
    "station string, ts timestamp_ntz, aqi double, category int, previous_category int, "
    "is_alert boolean, revision bigint",
    month_partition("ts"),
    keep_latest_revision(*HOUR_KEY),
)


def update_alerts(store: Store, labelled: DataFrame) -> None:
    """Recompute the alert status of each new row with a non-null AQI and of the row that follows it."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_category": F.lag("category").over(window),
            "follows_change": F.lag("changed").over(window),
        }

    aqi_df = labelled.filter(F.col("aqi").isNotNull())
    aqi_df = aqi_df.select(
        *HOUR_KEY, day_of(F.col("ts")).alias("day"), "aqi", "category", store.revision()
    )
    lagged_df = with_lookback(
        upsert_with_neighbours(store, HOURLY_AQI, aqi_df, 1),
        ["station"],
        1,
        build_lag_columns,
    )
    category = F.col("category")
    affected_hours = lagged_df.filter(
        (category >= UNHEALTHY_CATEGORY) & (F.col("changed") | F.col("follows_change"))
    )
    is_alert = F.coalesce(category > F.col("previous_category"), F.lit(True)).alias(
        "is_alert"
    )
    alert_updates = affected_hours.select(
        *HOUR_KEY, "aqi", category, "previous_category", is_alert, store.revision()
    )
    store.write(UNHEALTHY_HOURS, alert_updates, merged=True)


def read_alerts(store: Store) -> DataFrame:
    return (
        store.read(UNHEALTHY_HOURS)
        .filter("is_alert")
        .select("station", "ts", "aqi", "category", "previous_category")
    )
