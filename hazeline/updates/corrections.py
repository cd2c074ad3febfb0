"""Resolve duplicates, corrections and retractions to one current value per timestamp, station and variable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import finite_or_null
from hazeline.operators.cleaning import has_station_and_time
from hazeline.schemas import TABLES
from hazeline.sources.store import Store, Table, month_partition, totals
from hazeline.standards import HOUR_KEY


def _deduplicate_by_arrival(readings: DataFrame) -> DataFrame:
    """Keep the last received reading per key, even if it retracts the value. Break ties by highest value."""
    return (
        readings.groupBy(*HOUR_KEY, "pollutant")
        .agg(
            F.max(F.struct("received_at", "value")).alias("last"),
            F.min("first_received_at").alias("first_received_at"),
        )
        .select(
            *HOUR_KEY,
            "pollutant",
            "last.value",
            "last.received_at",
            "first_received_at",
        )
    )


CURRENT_READINGS = Table(
    "current_readings",
    f"{TABLES['readings']}, first_received_at timestamp_ntz",
    month_partition("ts"),
    _deduplicate_by_arrival,
    ranges=("ts", "station"),
)

# Duplicates within a batch are stored once with a count, so replaying a batch is idempotent here too.
NULL_KEY_READINGS = Table(
    "keyless_readings",
    f"{TABLES['readings']}, copies bigint",
    merge=totals(*HOUR_KEY, "pollutant", "value", "received_at", copies=F.max),
)


def merge_corrections(store: Store, readings: DataFrame) -> None:
    """Upsert readings of any variable and quarantine those missing a timestamp, station or variable."""
    has_key = has_station_and_time() & F.col("pollutant").isNotNull()
    derived_columns = {
        "value": finite_or_null(F.col("value")),
        "first_received_at": F.col("received_at"),
    }
    store.write(CURRENT_READINGS, readings.filter(has_key).withColumns(derived_columns))
    null_key_readings = (
        readings.filter(~has_key)
        .groupBy(*readings.columns)
        .agg(F.count("*").alias("copies"))
    )
    store.write(NULL_KEY_READINGS, null_key_readings, merged=True)
