"""Window operations that scale to time series of any length.

A window partitioned by station sends all rows of a high-volume station to one task. These operators
split each series into time slices, process the slices in parallel, and then correct the few rows
at slice boundaries. Each series is ordered by a ``ts`` column that is unique within the series.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions.times import MICROS_PER_HOUR, epoch_hour, epoch_micros
from hazeline.operators.partitioning import estimate_task_count
from hazeline.sources.scratch import materialize

# At one row per second, a two-week slice has 1.2 million rows. For higher-frequency feeds, use this
# session setting to shorten the slices, down to one hour. It does not affect results.
SLICE_HOURS_SETTING = "spark.hazeline.sliceHours"
DEFAULT_SLICE_HOURS = 14 * 24


def _slice_hours(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SLICE_HOURS_SETTING, str(DEFAULT_SLICE_HOURS)))


def time_slice_id(df: DataFrame) -> Column:
    """Return the ID of the time slice that contains each row."""
    return F.floor(epoch_hour(F.col("ts")) / _slice_hours(df))


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns from ``build_columns`` that depend on at most ``lookback`` preceding rows of a series.

    Only the first rows of a slice depend on earlier slices. They are computed in a second window
    over the whole series, which receives only the first and last rows of each slice.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("ts")
    series_window = Window.partitionBy(*keys).orderBy("ts")
    sliced = df.withColumn("_slice", time_slice_id(df))
    is_head = F.row_number().over(slice_window) <= lookback
    is_tail = F.lead("ts", lookback).over(slice_window).isNull()

    non_head_rows = sliced.withColumns(
        {"_head": is_head, **build_columns(slice_window)}
    ).filter("NOT _head")
    boundary_rows = (
        sliced.withColumns({"_head": is_head, "_tail": is_tail})
        .filter("_head OR _tail")
        .drop("_tail")
    )
    head_rows = boundary_rows.withColumns(build_columns(series_window)).filter("_head")
    return head_rows.unionByName(non_head_rows).drop("_slice", "_head")


def with_rolling_means(
    df: DataFrame, keys: Sequence[str], mean_specs: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add time-based trailing means. ``mean_specs`` maps each output column to (source column, hours).

    The window of a row at ``t`` is ``(t - hours, t]``. Spark recomputes a sliding frame for every
    row, which is quadratic for a dense series. Instead, time is split into blocks as long as the
    window, so that each window is a suffix of one block plus a prefix of the next, both of which
    are running sums. Nothing is subtracted, so a spike causes no floating-point error in later windows.

    Each task holds its rows in three sorts per window length, so the input is materialized and counted to size tasks.
    """
    df = materialize(df)
    window_lengths = sorted({hours for _, hours in mean_specs.values()})
    slice_micros = _slice_hours(df) * MICROS_PER_HOUR
    max_window_micros = max(hours for _, hours in mean_specs.values()) * MICROS_PER_HOUR
    micros = F.col("_micros")
    source_slice = _floor_to(micros, slice_micros)
    target_slices = F.sequence(
        source_slice,
        _floor_to(micros + max_window_micros, slice_micros),
        F.lit(slice_micros),
    )
    sliced = (
        df.withColumn("_micros", epoch_micros(F.col("ts")))
        .withColumn("_slice", F.explode(target_slices))
        .repartition(
            estimate_task_count(df, weight=len(window_lengths)), *keys, "_slice"
        )
    )
    for window_hours in window_lengths:
        source_columns = {
            name: source
            for name, (source, hours) in mean_specs.items()
            if hours == window_hours
        }
        sliced = _with_block_means(
            sliced, [*keys, "_slice"], source_columns, window_hours * MICROS_PER_HOUR
        )
    return sliced.filter(F.col("_slice") == source_slice).drop("_micros", "_slice")


def _floor_to(micros: Column, step: int) -> Column:
    return micros - F.pmod(micros, F.lit(step))


def _with_block_means(
    df: DataFrame,
    keys: Sequence[str],
    source_columns: Mapping[str, str],
    window_micros: int,
) -> DataFrame:
    block_window = Window.partitionBy(*keys, "_block")
    prefix_window = block_window.orderBy("_micros").rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(F.desc("_micros")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    oldest_row_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_micros"))
        .rangeBetween(Window.unboundedPreceding, window_micros - 1)
    )

    def build_running_totals(window: WindowSpec) -> Column:
        return F.struct(
            "_block",
            *(
                F.sum(source).over(window).alias(f"sum_{name}")
                for name, source in source_columns.items()
            ),
            *(
                F.count(source).over(window).alias(f"n_{name}")
                for name, source in source_columns.items()
            ),
        )

    def combine_totals(field: str) -> Column:
        previous_block_total = F.when(
            F.col("_oldest._block") < F.col("_block"), F.col("_oldest")[field]
        )
        return F.zeroifnull(previous_block_total) + F.zeroifnull(F.col("_start")[field])

    return (
        df.withColumn("_block", _floor_to(F.col("_micros"), window_micros))
        .withColumn("_start", build_running_totals(prefix_window))
        .withColumn("_end", build_running_totals(suffix_window))
        .withColumn("_oldest", F.last("_end").over(oldest_row_window))
        .withColumns(
            {
                name: F.try_divide(
                    combine_totals(f"sum_{name}"), combine_totals(f"n_{name}")
                )
                for name in source_columns
            }
        )
        .drop("_block", "_start", "_end", "_oldest")
    )


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    state_column: str,
    keep: Column,
    max_gap: timedelta | None = None,
    aggregations: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Find the maximal runs of consecutive rows with the same non-null ``state_column``, filtered by ``keep``.

    Each run has its ``keys``, state, ``start_ts``, ``end_ts`` and row count ``n``. A gap longer
    than ``max_gap`` ends a run. ``aggregations`` maps additional columns to a sum, min or max
    function. Runs are detected within each slice, then merged across slice boundaries.
    """
    aggregations = {
        "start_ts": F.min,
        "end_ts": F.max,
        "n": F.sum,
        **(aggregations or {}),
    }
    merge_aggregations = {**aggregations, "_opens": F.max, "_closes": F.max}
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("start_ts")

    def merge_segments(
        segments: DataFrame, is_adjacent: Column, should_keep: Column
    ) -> DataFrame:
        continues_run = is_adjacent & (
            F.lag(state_column).over(slice_window) == F.col(state_column)
        )
        if max_gap is not None:
            continues_run &= F.col("start_ts") <= F.lag("end_ts").over(
                slice_window
            ) + F.lit(max_gap)
        run_id = F.sum("_starts").over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        is_single_segment = (F.col("_starts") == 1) & (
            F.lead("_starts", default=1).over(slice_window) == 1
        )
        # A single-segment run already has its aggregate values, so it can be filtered early to shrink the aggregation.
        return (
            segments.withColumn("_starts", F.when(continues_run, 0).otherwise(1))
            .withColumns({"_run": run_id, "_alone": is_single_segment})
            .filter(~F.col("_alone") | should_keep)
            .groupBy(*keys, "_slice", "_run", state_column)
            .agg(
                *(
                    agg_func(column).alias(column)
                    for column, agg_func in merge_aggregations.items()
                )
            )
            .filter(should_keep)
        )

    ts = F.col("ts")
    points = df.withColumns(
        {"_slice": time_slice_id(df), "start_ts": ts, "end_ts": ts, "n": F.lit(1)}
    ).withColumns(
        {
            "_opens": F.lag("start_ts").over(slice_window).isNull(),
            "_closes": F.lead("start_ts").over(slice_window).isNull(),
        }
    )
    is_boundary = F.col("_opens") | F.col("_closes")
    # Only each slice's first and last segments move to a shared window partition; the rest stay in their slice.
    segments = merge_segments(points, F.lit(True), is_boundary | keep).withColumn(
        "_slice", F.when(~is_boundary, F.col("_slice"))
    )
    return merge_segments(segments, F.col("_opens"), keep).select(
        *keys, state_column, *aggregations
    )
