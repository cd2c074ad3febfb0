"""Exact quantiles of a few very large groups.

Spark's ``percentile`` collects every distinct value of a group in one task. This module instead builds
a histogram with narrow buckets, then subdivides each bucket containing a target rank until it
holds a single distinct value. Sensor values have limited precision, so one pass is usually enough.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.sources.small import collect_small, create_local_df

# Buckets per factor of e in the first pass, and per unresolved bucket in each later pass.
_RESOLUTION = 32_768


class Quantiles(NamedTuple):
    n: int
    values: tuple[float, ...]


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    weight_column: str | None = None,
) -> dict[tuple, Quantiles]:
    """Compute linearly interpolated quantiles of the finite column ``value``, grouped by non-null ``keys``.

    ``weight_column`` names a column that holds each row's frequency.
    """
    weighted_values = df.select(
        *keys,
        "value",
        (F.col(weight_column) if weight_column else F.lit(1)).alias("weight"),
    )
    value = F.col("value")
    contains_rank = F.col("rank").between(
        F.col("before"), F.col("before") + F.col("size") - 1
    )

    fractional_rank = F.col("probability") * (F.col("n") - 1)
    buckets = (
        _compute_bucket_stats(
            weighted_values, keys, F.signum(value) * F.log1p(F.abs(value))
        )
        .withColumn("n", F.sum("size").over(Window.partitionBy(*keys)))
        .withColumn("probability", F.explode(F.lit(list(map(float, probabilities)))))
        .withColumn(
            "rank",
            F.explode(F.array(F.floor(fractional_rank), F.ceil(fractional_rank))),
        )
    )

    group_sizes, values_by_rank = {}, {}
    while True:
        target_buckets = buckets.filter(contains_rank).select(
            *keys, "n", "rank", F.col("before").alias("below"), "low", "high"
        )
        unresolved = []
        for bucket in set(collect_small(target_buckets, "quantile positions")):
            key = bucket[: len(keys)]
            group_sizes[key], values_by_rank[key, bucket.rank] = bucket.n, bucket.low
            if bucket.low < bucket.high:
                unresolved.append(bucket)
        if not unresolved:
            break
        unresolved_df = F.broadcast(
            create_local_df(df.sparkSession, unresolved, target_buckets.schema)
        )
        candidates = weighted_values.join(unresolved_df, list(keys)).filter(
            value.between(F.col("low"), F.col("high"))
        )
        scaled_value = (value - F.col("low")) / (F.col("high") - F.col("low"))
        buckets = _compute_bucket_stats(
            candidates, [*keys, "n", "rank", "below"], scaled_value
        )
        buckets = buckets.withColumn("before", F.col("before") + F.col("below"))

    def interpolate(key: tuple, rank: float) -> float:
        lower = values_by_rank[key, math.floor(rank)]
        upper = values_by_rank[key, math.ceil(rank)]
        return lower + (upper - lower) * (rank % 1)

    return {
        key: Quantiles(
            n,
            tuple(
                interpolate(key, probability * (n - 1)) for probability in probabilities
            ),
        )
        for key, n in group_sizes.items()
    }


def _compute_bucket_stats(
    df: DataFrame, group_keys: Sequence[str], scaled_value: Column
) -> DataFrame:
    """Compute each bucket's size, min, max and preceding count. ``scaled_value`` must increase with ``value``."""
    bucket_window = Window.partitionBy(*group_keys).orderBy("cell")
    return (
        df.groupBy(*group_keys, F.floor(scaled_value * _RESOLUTION).alias("cell"))
        .agg(
            F.sum("weight").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("before", F.sum("size").over(bucket_window) - F.col("size"))
    )
