"""Pivot readings from long format to wide tables with one column per pollutant.

Readings with the same key and pollutant are averaged, timestamps are never truncated, and all seven columns
are always present. Conditional aggregation does this in one shuffle, whereas ``DataFrame.pivot`` takes two.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hazeline.functions.numbers import finite_or_null, lookup, zero_if_negligible
from hazeline.operators.cleaning import is_pollutant, filter_usable
from hazeline.operators.partitioning import estimate_task_count
from hazeline.standards import HOUR_KEY, POLLUTANT_COLUMNS


def aggregate_per_pollutant(
    agg_func: Callable[[Column], Column], value: Column, alias_template: str = "{}"
) -> list[Column]:
    """Build one aggregate of ``value`` per pollutant, formatting ``alias_template`` with its column name."""
    return [
        agg_func(F.when(F.col("pollutant") == pollutant, value)).alias(
            alias_template.format(column)
        )
        for pollutant, column in POLLUTANT_COLUMNS.items()
    ]


def group_by_station_hour(
    readings: DataFrame, period: Column | None = None
) -> GroupedData:
    """Group usable readings by station and timestamp, with partitions sized by row count.

    Map-side aggregation would hold all station-hours of an input split in memory, many times its size on disk.
    ``period`` is an extra grouping expression derived from ``ts``. Each station and period then stays in one partition.
    """
    if period is None:
        return (
            filter_usable(readings)
            .repartition(estimate_task_count(readings), *HOUR_KEY)
            .groupBy(*HOUR_KEY)
        )
    # Encode the pollutant as an integer for the shuffle: it is smaller than the name and compresses better.
    pollutant_names = F.lit(list(POLLUTANT_COLUMNS))
    pollutant = F.col("pollutant")
    return (
        filter_usable(readings)
        .withColumn(
            "pollutant", F.array_position(pollutant_names, pollutant).cast("int")
        )
        .repartition(estimate_task_count(readings), "station", period)
        .withColumn("pollutant", F.element_at(pollutant_names, pollutant))
        .groupBy(*HOUR_KEY, period)
    )


def pivot_station_hours(readings: DataFrame, period: Column | None = None) -> DataFrame:
    """Pivot usable readings to one row per station and timestamp. Windows by station and ``period`` need no shuffle."""
    return group_by_station_hour(readings, period).agg(
        *aggregate_per_pollutant(F.avg, F.col("value"))
    )


def pivot_network_hours(readings: DataFrame) -> DataFrame:
    """Pivot to one row per timestamp across all stations. Readings are not cleaned, so negative values are included."""
    measurements = readings.filter(
        is_pollutant()
        & F.col("ts").isNotNull()
        & finite_or_null(F.col("value")).isNotNull()
    )
    return measurements.groupBy("ts").agg(
        *aggregate_per_pollutant(
            lambda value: zero_if_negligible(F.avg(value)), F.col("value")
        )
    )


def unpivot(wide_df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Unpivot each row into seven, with a ``pollutant`` column and that pollutant's value in ``value_column``.

    Unlike ``DataFrame.unpivot``, this preserves the partitioning of the wide table.
    """
    values = {
        pollutant: F.col(column) for pollutant, column in POLLUTANT_COLUMNS.items()
    }
    long_df = wide_df.withColumn("pollutant", F.explode(F.lit(list(values))))
    return long_df.select(
        *keys, "pollutant", lookup(F.col("pollutant"), values).alias(value_column)
    )


def latest_non_null(columns: Sequence[str]) -> list[Column]:
    """Build aggregates for each column's latest non-null value. The values may come from different timestamps."""
    return [
        F.max_by(column, F.when(F.col(column).isNotNull(), F.col("ts"))).alias(column)
        for column in columns
    ]
