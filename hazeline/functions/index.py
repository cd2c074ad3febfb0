"""Column expressions for pollutant sub-indices, the overall AQI and health categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.standards import (
    CATEGORIES,
    INDEX_CEILING,
    INDEX_BREAKPOINTS,
    WORST_CATEGORY,
    Band,
)


def sub_index(
    exposure_col: str, bands: Sequence[Band], bridge_gaps: bool = False
) -> Column:
    """Linearly interpolate ``exposure_col`` within the first matching band (bounds inclusive).

    Values above all bands return the index ceiling, and nulls propagate. Bands have integer bounds
    while exposures are continuous, so a value can fall between two bands. Such a value scores 0,
    or the lower band's maximum index if ``bridge_gaps`` is set.
    """
    value = f"`{exposure_col}`"
    cases = [
        f"WHEN {value} >= {c_lo}D AND {value} <= {c_hi}D "
        f"THEN {i_lo}D + {i_hi - i_lo}D * ({value} - {c_lo}D) / {c_hi - c_lo}D"
        for c_lo, c_hi, i_lo, i_hi in bands
    ]
    *lower_bands, top_band = sorted(bands, key=lambda band: band.c_hi)
    steps = [(band.c_hi, band.i_hi) for band in lower_bands if bridge_gaps] + [
        (top_band.c_hi, INDEX_CEILING)
    ]
    steps_sql = ", ".join(
        f"struct({threshold}D AS above, {score}D AS score)"
        for threshold, score in steps
    )
    # The lambda also excludes this projection from whole-stage codegen, where six of these
    # expressions would generate a method too large for the JVM to compile.
    fallback_sql = f"aggregate(array({steps_sql}), 0D, (score, step) -> if({value} > step.above, step.score, score))"
    return F.expr(
        f"CASE {' '.join(cases)} WHEN {value} IS NOT NULL THEN {fallback_sql} END"
    )


def overall_aqi(sub_indices: Sequence[Column]) -> Column:
    """Return the maximum non-null sub-index, or null if there is none."""
    null_value = F.lit(None).cast("double")
    return F.greatest(*sub_indices, null_value) if sub_indices else null_value


def aqi_category(aqi: Column, missing: int | None = WORST_CATEGORY) -> Column:
    """Map an AQI to its health category 0-4. Upper bounds are inclusive; null maps to ``missing``."""
    category = F.when(aqi.isNull(), F.lit(missing).cast("int"))
    for code in range(WORST_CATEGORY):
        category = category.when(aqi <= INDEX_BREAKPOINTS[code], code)
    return category.otherwise(WORST_CATEGORY)


def category_name(category: Column, short: bool = False) -> Column:
    return F.get(
        F.lit([entry.short_name if short else entry.name for entry in CATEGORIES]),
        category,
    )


def category_color(category: Column) -> Column:
    return F.get(F.lit([entry.color for entry in CATEGORIES]), category)


def describe_category(category: Column) -> list[Column]:
    """Return the ``category``, ``category_name`` and ``color`` columns of a map record."""
    return [
        category.alias("category"),
        category_name(category).alias("category_name"),
        category_color(category).alias("color"),
    ]
