"""Sampling, train/test splits and cross-validation folds for station-hours.

All sampling uses a seeded hash of the row key. Results are independent of row order and
partitioning, and a retried task selects the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.numbers import lookup
from hazeline.operators.joins import join_lookup
from hazeline.operators.ordering import number_rows
from hazeline.sources.small import collect_small, create_local_df
from hazeline.standards import HOUR_KEY, SEED

N_FOLDS = 5
TEST_SHARE = Fraction(1, 5)

# This many leading bits of the sampling hash assign a category's rows to evenly filled buckets.
_BUCKET_BITS = 16


def sampling_hash(seed: int = SEED, key: Sequence[str] = HOUR_KEY) -> Column:
    """Return a seeded hash of the row key, uniformly distributed over the 64-bit integers."""
    return F.xxhash64(F.lit(seed), *key)


def count_by_category(rows: DataFrame) -> dict[int, int]:
    """Return the row count of each category present, in ascending category order."""
    return dict(
        sorted(collect_small(rows.groupBy("category").count(), "category sizes"))
    )


def exact_sample(
    rows: DataFrame, size: int, seed: int = SEED, key: Sequence[str] = HOUR_KEY
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    # Only the lowest hashes are selected. Prefiltering to four times the sample size avoids sending every
    # partition's top rows to the final task. The probability of keeping too few rows is below 1e-80.
    prefilter_fraction = (4 * size + 200) / max(rows.count(), 1)
    if prefilter_fraction < 1:
        rows = rows.filter(
            sampling_hash(seed, key) < int(prefilter_fraction * 2**64) - 2**63
        )
    return rows.orderBy(sampling_hash(seed, key), *key).limit(size)


def allocate_test_counts(
    category_sizes: dict[int, int], test_share: Fraction
) -> dict[int, int]:
    """Allocate test rows proportionally across categories using the largest remainder method."""
    total = sum(category_sizes.values())
    n_test = math.ceil(total * test_share)
    test_counts = {
        category: size * n_test // total for category, size in category_sizes.items()
    }
    by_remainder = sorted(
        category_sizes,
        key=lambda category: -(category_sizes[category] * n_test % total),
    )
    for category in by_remainder[: n_test - sum(test_counts.values())]:
        test_counts[category] += 1
    return test_counts


def with_split(
    rows: DataFrame, test_share: Fraction = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``), stratified by category with exact test counts.

    The rows with the lowest hashes in each category form the test set. Two narrow scans locate the cutoff
    row: first its bucket, then its rank within that bucket. The full table is never shuffled.
    """
    test_counts = allocate_test_counts(count_by_category(rows), test_share)
    hashed = rows.select("category", sampling_hash(seed).alias("lot"), *HOUR_KEY)
    hashed = hashed.withColumn("cell", F.shiftright("lot", 64 - _BUCKET_BITS))
    category_window = Window.partitionBy("category")

    preceding_count = F.sum("count").over(category_window.orderBy("cell")) - F.col(
        "count"
    )
    cutoff_buckets = (
        hashed.groupBy("category", "cell")
        .count()
        .withColumn("wanted", lookup(F.col("category"), test_counts) - preceding_count)
        .filter(F.col("wanted").between(1, F.col("count")))
    )
    cutoff_rows = (
        hashed.join(F.broadcast(cutoff_buckets), ["category", "cell"])
        .withColumn(
            "place", F.row_number().over(category_window.orderBy("lot", *HOUR_KEY))
        )
        .filter(F.col("place") == F.col("wanted"))
        .select(
            "category",
            *(F.col(column).alias(f"_last_{column}") for column in ("lot", *HOUR_KEY)),
        )
    )
    cutoffs = create_local_df(
        rows.sparkSession,
        collect_small(cutoff_rows, "split limits"),
        cutoff_rows.schema,
    )
    is_test = F.struct(sampling_hash(seed), *HOUR_KEY) <= F.struct(*cutoffs.columns[1:])
    return rows.join(F.broadcast(cutoffs), "category", "left").select(
        *rows.columns, F.when(is_test, "test").otherwise("train").alias("split")
    )


def with_folds(rows: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add a stratified ``fold`` column by splitting each category, ordered by station and time, into contiguous blocks.

    If the rows do not divide evenly, the first folds each get one extra row.
    """
    numbered = number_rows(rows, ["category", "station", "ts"])
    fold_exprs, offset = {}, 0
    for category, size in count_by_category(numbered).items():
        fold_size, remainder = divmod(size, n_folds)
        boundaries = [
            offset + fold * fold_size + min(fold, remainder)
            for fold in range(1, n_folds)
        ]
        fold_exprs[category] = sum(
            (F.col("position") > boundary).cast("int") for boundary in boundaries
        )
        offset += size
    return numbered.select(
        *rows.columns, lookup(F.col("category"), fold_exprs).cast("int").alias("fold")
    )


def with_station_folds(rows: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add a ``fold`` column by assigning whole stations to folds round-robin, in name order."""
    stations = number_rows(rows.select("station").distinct(), ["station"])
    station_folds = stations.select(
        "station", ((F.col("position") - 1) % n_folds).cast("int").alias("fold")
    )
    return join_lookup(rows, station_folds, "station", spread_by="ts").select(
        *rows.columns, "fold"
    )
