"""Stored per-station time series whose derived values depend on preceding rows.

A late-arriving row changes the results for the rows after it, regardless of the time gap between them.
To find those rows without scanning the station's full history, each series has a calendar table with
one small row per station and day, which serves as an index of the days to read around a change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.times import hour_bit
from hazeline.sources.scratch import materialize
from hazeline.sources.store import Store, Table, day_partition, month_partition, totals
from hazeline.standards import HOUR_KEY

SERIES_KEY = (*HOUR_KEY, "day")
STATION_DAY = ["station", "day"]


def series_table(
    name: str, schema: str, merge: Callable[[DataFrame], DataFrame]
) -> Table:
    """Define a table keyed by ``SERIES_KEY`` whose ``revision`` column records each row's last change."""
    return Table(name, schema, day_partition("day"), merge, by_station=True)


def calendar_table(series: Table) -> Table:
    merge = totals(*STATION_DAY, hour_bits=F.bit_or, revision=F.max)
    schema = "station string, day date, hour_bits int, revision bigint"
    return Table(
        f"{series.name}_calendar",
        schema,
        month_partition("day"),
        merge,
        by_station=True,
    )


def upsert_with_neighbours(
    store: Store, series: Table, updates_df: DataFrame, n_neighbours: int
) -> DataFrame:
    """Upsert ``updates_df`` and return the merged rows plus at least ``n_neighbours`` stored rows on either side.

    Upserted rows are flagged in the ``changed`` column.
    """
    calendar = calendar_table(series)
    is_first_batch = store.is_empty(series)
    store.write(series, updates_df)
    changes_df = store.just_written(series)
    changed_partitions = store.write(
        calendar,
        changes_df.select(
            *STATION_DAY, hour_bit("ts").alias("hour_bits"), store.revision()
        ),
    )
    in_current_batch = F.col("revision") == store.next_batch
    if is_first_batch or not changed_partitions:
        return changes_df.withColumn("changed", in_current_batch)

    # The number of hours with data is a lower bound on a day's row count, so this never selects too few days.
    def find_days_to_read(partitions: set[str]) -> DataFrame:
        calendar_df = store.read(
            calendar, partitions, store.just_written(calendar).select("station")
        )
        return materialize(
            find_neighbouring_days(
                calendar_df, in_current_batch, F.bit_count("hour_bits"), n_neighbours
            )
        )

    recent_partitions, all_partitions = _calendar_partitions(
        store.partitions(calendar), changed_partitions
    )
    days_to_read = find_days_to_read(recent_partitions)
    if (
        recent_partitions != all_partitions
        and not days_to_read.filter("lacks_history").isEmpty()
    ):
        days_to_read = find_days_to_read(all_partitions)
    return store.look_up(series, days_to_read.select(*STATION_DAY)).withColumn(
        "changed", in_current_batch
    )


def _calendar_partitions(
    stored_partitions: set[str], changed_partitions: list[str]
) -> tuple[set[str], set[str]]:
    """Return the recent partitions and all partitions of the changed buckets, named ``<month>_<bucket>``.

    Recent partitions start at the last stored month before the earliest change, if there is one.
    """
    buckets = {name.partition("_")[2] for name in changed_partitions}
    month_by_partition = {
        name: name.partition("_")[0]
        for name in stored_partitions
        if name.partition("_")[2] in buckets
    }
    first_changed_month = month_by_partition[min(changed_partitions)]
    start_month = max(
        (month for month in month_by_partition.values() if month < first_changed_month),
        default=first_changed_month,
    )
    return {
        name for name, month in month_by_partition.items() if month >= start_month
    }, set(month_by_partition)


def find_neighbouring_days(
    calendar_df: DataFrame, is_changed: Column, size: Column, n_neighbours: int
) -> DataFrame:
    """Return the station-days separated from a changed day by fewer than ``n_neighbours`` rows.

    ``size`` is each day's row count. ``follows`` flags changed days and the days within that range after them.
    ``lacks_history`` flags changed days for which ``calendar_df`` covers fewer than ``n_neighbours`` preceding rows.
    """
    asc_window = Window.partitionBy("station").orderBy("day")
    desc_window = Window.partitionBy("station").orderBy(F.desc("day"))
    start_offset = F.col("start")
    end_offset = F.col("end")
    return (
        calendar_df.withColumn("end", F.sum(size).over(asc_window))
        .withColumn("start", end_offset - size)
        .withColumn(
            "since",
            start_offset - F.max(F.when(is_changed, end_offset)).over(asc_window),
        )
        .withColumn(
            "until",
            F.min(F.when(is_changed, start_offset)).over(desc_window) - end_offset,
        )
        .filter(F.least("since", "until") < n_neighbours)
        .withColumns(
            {
                "follows": F.col("since") < n_neighbours,
                "lacks_history": is_changed & (start_offset < n_neighbours),
            }
        )
        .select(*STATION_DAY, "follows", "lacks_history")
    )
