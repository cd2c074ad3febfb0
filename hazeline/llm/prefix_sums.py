"""Global prefix sums using only Spark expressions, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.sources.scratch import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each named amount. ``order_by`` must order the rows uniquely.

    Range partitioning splits the rows evenly, even within a hot key. Each partition is summed
    independently and offset by the totals of the preceding partitions, which take one row per
    partition. The partitioned data is materialized because recomputing it could sample different bounds.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )

    def sum_preceding(amount: Column | str, window: Window) -> Column:
        return F.zeroifnull(
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    totals = partitioned.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = totals.select(
        "_range",
        *(
            sum_preceding(name, Window.orderBy("_range")).alias(name)
            for name in amounts
        ),
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    sums = {
        name: F.col(name) + sum_preceding(amount, partition_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumns(sums)
        .drop("_range")
    )
