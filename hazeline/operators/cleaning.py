"""Filter readings to the seven pollutants, with valid values that lie within the outlier fences."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import DECIMALS, lookup
from hazeline.operators.quantiles import exact_quantiles
from hazeline.sources.scratch import materialize
from hazeline.sources.small import create_local_df
from hazeline.standards import HOUR_KEY, POLLUTANTS

# Real pollution peaks lie beyond the usual 1.5 interquartile ranges, so the fences are wider.
FENCE_FACTOR = 3.0
QUARTILES = (0.25, 0.75)


class Fence(NamedTuple):
    """The quartiles of a pollutant's ``n`` values and the inclusive bounds for non-outliers."""

    n: int
    q1: float
    q3: float
    lo: float
    hi: float


def is_pollutant(pollutants: Sequence[str] = POLLUTANTS) -> Column:
    """Check for one of the given pollutants. Matching is exact, so ``pm10`` counts as a different variable."""
    return F.col("pollutant").isin(*pollutants)


def is_valid() -> Column:
    """Check that a reading is for a known pollutant and has a finite, non-negative value."""
    return is_pollutant() & (F.col("value") >= 0) & (F.col("value") < math.inf)


def has_station_and_time() -> Column:
    """Check that a reading has a non-null timestamp and station."""
    return F.col("ts").isNotNull() & F.col("station").isNotNull()


def is_within_fences(fences: Mapping[str, Fence]) -> Column:
    """Check that a reading is within its pollutant's fences. The result is null if the pollutant has none."""
    conditions = {
        pollutant: F.col("value").between(fence.lo, fence.hi)
        for pollutant, fence in fences.items()
    }
    return lookup(F.col("pollutant"), conditions).cast("boolean")


def filter_usable(readings: DataFrame) -> DataFrame:
    """Return valid readings that have a timestamp and station. Outliers and duplicates are kept."""
    return readings.filter(is_valid() & has_station_and_time())


def fit_fences(
    readings: DataFrame, factor: float = FENCE_FACTOR, weight: str | None = None
) -> dict[str, Fence]:
    """Compute exact IQR fences per pollutant from valid readings across all stations and times."""
    quartiles = exact_quantiles(
        readings.filter(is_valid()), ["pollutant"], QUARTILES, weight
    )
    fences = {}
    for (pollutant,), (n, (q1, q3)) in sorted(quartiles.items()):
        margin = factor * (q3 - q1)
        fences[pollutant] = Fence(
            n, q1, q3, round(q1 - margin, DECIMALS), round(q3 + margin, DECIMALS)
        )
    return fences


def remove_outliers(
    readings: DataFrame, fences: Mapping[str, Fence] | None = None
) -> DataFrame:
    """Return the valid readings within ``fences``, which are fitted to the input by default."""
    return readings.filter(
        is_valid()
        & is_within_fences(fit_fences(readings) if fences is None else fences)
    )


class OutlierSummary(NamedTuple):
    """Fitted fences and, per pollutant, the counts of valid readings (below, above) them."""

    fences: dict[str, Fence]
    outliers: dict[str, tuple[int, int]]
    before_cleaning: int
    after_cleaning: int


def _value_counts(readings: DataFrame) -> DataFrame:
    """Count readings per pollutant and value. The result is small because sensors have limited precision."""
    return readings.filter(is_pollutant()).groupBy("pollutant", "value").count()


def summarize_outliers(readings: DataFrame) -> OutlierSummary:
    """Fit the fences and count outliers in a single scan of the readings."""

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    counts_df = materialize(_value_counts(readings))
    fences = fit_fences(counts_df, weight="count")
    is_outlier = is_valid() & ~is_within_fences(fences)
    is_below = F.col("value") < lookup(
        F.col("pollutant"), {pollutant: fence.lo for pollutant, fence in fences.items()}
    )
    totals = (
        counts_df.groupBy("pollutant")
        .agg(
            F.sum("count"),
            count_where(is_outlier & is_below),
            count_where(is_outlier & ~is_below),
        )
        .collect()
    )
    outlier_counts = {
        pollutant: (n_below, n_above) for pollutant, _, n_below, n_above in totals
    }
    n_retained = sum(
        fence.n - sum(outlier_counts[pollutant]) for pollutant, fence in fences.items()
    )
    return OutlierSummary(
        fences, outlier_counts, sum(n for _, n, *_ in totals), n_retained
    )


def count_outliers(readings: DataFrame) -> DataFrame:
    """Return each pollutant's quartiles and fences, with counts of valid readings below and above the fences."""
    summary = summarize_outliers(readings)
    return create_local_df(
        readings.sparkSession,
        [
            (pollutant, n, q1, q3, q3 - q1, lo, hi, *summary.outliers[pollutant])
            for pollutant, (n, q1, q3, lo, hi) in summary.fences.items()
        ],
        "pollutant string, n bigint, q1 double, q3 double, iqr double, lo double, hi double, "
        "n_below bigint, n_above bigint",
    )


def estimate_fences(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate fences in a single pass, from quartiles with a relative rank error of at most ``1 / accuracy``."""
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    margin = FENCE_FACTOR * (q3 - q1)
    return (
        readings.filter(is_valid())
        .groupBy("pollutant")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("value", list(QUARTILES), accuracy).alias("quartiles"),
        )
        .withColumns({"q1": q1, "q3": q3, "lo": q1 - margin, "hi": q3 + margin})
        .drop("quartiles")
    )


def trim_until_stable(readings: DataFrame) -> DataFrame:
    """Remove outliers and refit the fences until no outliers remain, then summarize each pollutant.

    The readings are scanned once. Every iteration runs on their materialized value counts.
    """
    counts_df = materialize(_value_counts(readings))
    history = {
        pollutant: [fence]
        for pollutant, fence in fit_fences(counts_df, weight="count").items()
    }

    def intersect_fences(fences: list[Fence]) -> Fence:
        return fences[-1]._replace(
            lo=max(fence.lo for fence in fences), hi=min(fence.hi for fence in fences)
        )

    unconverged = list(history)
    while unconverged:
        trimmed_df = remove_outliers(
            counts_df,
            {
                pollutant: intersect_fences(history[pollutant])
                for pollutant in unconverged
            },
        )
        for pollutant, fence in fit_fences(trimmed_df, weight="count").items():
            history[pollutant].append(fence)
        unconverged = [
            pollutant
            for pollutant in unconverged
            if history[pollutant][-1].n < history[pollutant][-2].n
        ]

    return create_local_df(
        readings.sparkSession,
        [
            (
                pollutant,
                fences[0].n,
                fences[1].n,
                fences[-1].n,
                len(fences) - 2,
                fences[-1].lo,
                fences[-1].hi,
            )
            for pollutant, fences in history.items()
        ],
        "pollutant string, n_start bigint, n_after_first bigint, n_final bigint, passes int, lo double, hi double",
    )


def count_stages(readings: DataFrame) -> DataFrame:
    """Count the rows remaining after each pipeline stage, from raw readings to labelled station-hours."""
    is_retained = is_valid() & is_within_fences(fit_fences(readings))
    hourly_counts_df = readings.groupBy(*HOUR_KEY).agg(
        F.count("*").alias("raw"),
        F.count_if(is_pollutant()).alias("pollutants"),
        F.count_if(is_valid()).alias("valid"),
        F.count_if(is_retained).alias("within_fences"),
    )
    has_features = has_station_and_time() & (F.col("within_fences") > 0)
    has_aqi = has_station_and_time() & (F.col("valid") > 0)
    stage_counts = {
        **{
            stage: F.zeroifnull(F.sum(stage))
            for stage in ("raw", "pollutants", "valid", "within_fences")
        },
        "feature_rows": F.count_if(has_features),
        "aqi_rows": F.count_if(has_aqi),
        "labelled_rows": F.count_if(has_features & has_aqi),
    }
    return (
        hourly_counts_df.agg(F.array(*stage_counts.values()).alias("counts"))
        .select(F.posexplode("counts").alias("index", "n_rows"))
        .select(
            F.lit(list(stage_counts))[F.col("index")].alias("stage"),
            (F.col("index") + 1).alias("position"),
            "n_rows",
        )
    )
