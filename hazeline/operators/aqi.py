"""Air quality index (AQI): per-pollutant exposures, their sub-indices, and the maximum sub-index."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions.index import aqi_category, overall_aqi, sub_index
from hazeline.functions.numbers import round_off_noise
from hazeline.operators.pivot import pivot_station_hours
from hazeline.operators.windows import with_lookback, with_rolling_means
from hazeline.sources.small import collect_small, create_local_df
from hazeline.standards import (
    DEFAULT_BANDS,
    EXPOSURES,
    HOUR_KEY,
    POLLUTANT_COLUMNS,
    WORST_CATEGORY,
    Band,
)

# Each station-hour contributes to the exposures of this many subsequent rows.
EXPOSURE_LOOKBACK_HOURS = max(exposure.hours for exposure in EXPOSURES) - 1

# Bands are inlined as expressions in the query plan, which works for AQI standards but not for large tables.
MAX_BANDS = 10_000

_AVERAGED_EXPOSURES = [exposure for exposure in EXPOSURES if exposure.hours > 1]


@dataclass(frozen=True)
class IndexRules:
    """Options for computing the AQI. The defaults match those used for the training labels.

    ``clock_windows``: compute a 24-hour exposure over a 24-hour time range instead of the station's last
    24 rows regardless of age. ``bridge_gaps``: give an exposure between two bands the lower band's
    maximum index instead of 0. ``missing_category``: the category assigned to an hour without an AQI.
    """

    clock_windows: bool = False
    bridge_gaps: bool = False
    missing_category: int | None = WORST_CATEGORY


DEFAULT_RULES = IndexRules()
CORRECTED_RULES = IndexRules(
    clock_windows=True, bridge_gaps=True, missing_category=None
)


def rolling_means(series: WindowSpec) -> dict[str, Column]:
    """Return a row-based rolling mean per multi-hour exposure. Nulls count toward the frame but are not averaged."""
    return {
        exposure.column: F.avg(exposure.concentration).over(
            series.rowsBetween(1 - exposure.hours, 0)
        )
        for exposure in _AVERAGED_EXPOSURES
    }


def finalize_exposures(averaged_df: DataFrame) -> DataFrame:
    """Add the one-hour exposures and round all six so floating-point error cannot push a value out of its band."""
    return averaged_df.withColumns(
        {
            exposure.column: round_off_noise(
                F.col(
                    exposure.column
                    if exposure in _AVERAGED_EXPOSURES
                    else exposure.concentration
                )
            )
            for exposure in EXPOSURES
        }
    )


def with_exposures(
    station_hours: DataFrame, rules: IndexRules = DEFAULT_RULES
) -> DataFrame:
    """Add the six exposures to a wide table of concentrations."""
    if rules.clock_windows:
        mean_specs = {
            exposure.column: (exposure.concentration, exposure.hours)
            for exposure in _AVERAGED_EXPOSURES
        }
        return finalize_exposures(
            with_rolling_means(station_hours, ["station"], mean_specs)
        )
    return finalize_exposures(
        with_lookback(
            station_hours, ["station"], EXPOSURE_LOOKBACK_HOURS, rolling_means
        )
    )


def score_exposures(
    exposures: DataFrame, rules: IndexRules = DEFAULT_RULES
) -> DataFrame:
    """Add the six sub-indices, ``aqi`` and ``category``."""
    sub_indices = {
        exposure.sub_index: sub_index(
            exposure.column, DEFAULT_BANDS[exposure.pollutant], rules.bridge_gaps
        )
        for exposure in EXPOSURES
    }
    return (
        exposures.withColumns(sub_indices)
        .withColumn("aqi", overall_aqi([F.col(name) for name in sub_indices]))
        .withColumn("category", aqi_category(F.col("aqi"), rules.missing_category))
    )


def with_index(
    station_hours: DataFrame, rules: IndexRules = DEFAULT_RULES
) -> DataFrame:
    """Add exposures, sub-indices, ``aqi`` and ``category`` to a wide table of concentrations."""
    return score_exposures(with_exposures(station_hours, rules), rules)


def index_readings(readings: DataFrame, rules: IndexRules = DEFAULT_RULES) -> DataFrame:
    """Build the AQI table from raw readings. Outliers are kept because the AQI must capture real peaks."""
    return with_index(pivot_station_hours(readings), rules)


def leading_pollutant() -> Column:
    """Return the pollutant that determines a row's AQI. Ties go to the one listed first in the standard."""
    sub_indices = F.array(
        *(
            round_off_noise(F.col(f"aqi_{POLLUTANT_COLUMNS[pollutant]}"), 6)
            for pollutant in DEFAULT_BANDS
        )
    )
    return F.get(
        F.lit(list(DEFAULT_BANDS)),
        F.array_position(sub_indices, round_off_noise(F.col("aqi"), 6)).cast("int") - 1,
    )


def collect_schemes(index_bands: DataFrame) -> dict[str, dict[str, list[Band]]]:
    """Collect a band table into a scheme -> pollutant -> bands mapping, ordered by ``band_no``."""
    schemes: dict[str, dict[str, list[Band]]] = defaultdict(dict)
    for row in sorted(
        collect_small(index_bands, "index bands", MAX_BANDS),
        key=lambda row: row.band_no,
    ):
        schemes[row.scheme].setdefault(row.pollutant, []).append(
            Band(row.c_lo, row.c_hi, row.i_lo, row.i_hi)
        )
    return dict(schemes)


def index_by_schemes(
    exposures: DataFrame, schemes: Mapping[str, Mapping[str, Sequence[Band]]]
) -> DataFrame:
    """Compute each row's AQI under every scheme, ignoring pollutants that have no bands in that scheme."""
    if not schemes:
        schema = (
            "scheme string, ts timestamp_ntz, station string, aqi double, category int"
        )
        return create_local_df(exposures.sparkSession, [], schema)
    aqi_exprs = {
        f"_scheme_{scheme_no}": overall_aqi(
            [
                sub_index(exposure.column, bands[exposure.pollutant])
                for exposure in EXPOSURES
                if exposure.pollutant in bands
            ]
        )
        for scheme_no, bands in enumerate(schemes.values())
    }
    return (
        exposures.withColumns(aqi_exprs)
        .select(*HOUR_KEY, F.posexplode(F.array(*aqi_exprs)).alias("number", "aqi"))
        .select(
            F.lit(list(schemes))[F.col("number")].alias("scheme"),
            *HOUR_KEY,
            round_off_noise(F.col("aqi")).alias("aqi"),
        )
        .withColumn("category", aqi_category(F.col("aqi")))
    )
