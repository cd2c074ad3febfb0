"""Pollutants, the default air quality index (AQI) standard and health categories."""

from __future__ import annotations

from typing import NamedTuple

SEED = 42

# Key columns of a station-hour. Mobile stations also report between full hours.
HOUR_KEY = ("ts", "station")

# Maps each pollutant name, as reported by the networks, to its column in wide tables.
POLLUTANT_COLUMNS = {
    "PM10": "pm10",
    "PM2.5": "pm25",
    "CO": "co",
    "OZONO": "o3",
    "NO": "no",
    "NO2": "no2",
    "SO2": "so2",
}
POLLUTANTS = tuple(POLLUTANT_COLUMNS)
CONCENTRATIONS = tuple(POLLUTANT_COLUMNS.values())
CYCLIC_FEATURES = ("hour_sin", "hour_cos", "month_sin", "month_cos")

# Model features. The order matches the feature indices in saved trees.
FEATURES = CONCENTRATIONS + CYCLIC_FEATURES

# Default number of quantile bins per feature for tree splits.
N_BINS = 64


class Exposure(NamedTuple):
    """A pollutant's averaging period in the AQI calculation."""

    pollutant: str
    hours: int

    @property
    def concentration(self) -> str:
        return POLLUTANT_COLUMNS[self.pollutant]

    @property
    def column(self) -> str:
        return f"{self.concentration}_{self.hours}h"

    @property
    def sub_index(self) -> str:
        return f"aqi_{self.concentration}"


# NO is a model feature but does not contribute to the AQI.
EXPOSURES = (
    Exposure("PM10", 24),
    Exposure("PM2.5", 24),
    Exposure("CO", 8),
    Exposure("OZONO", 8),
    Exposure("SO2", 1),
    Exposure("NO2", 1),
)


class Band(NamedTuple):
    """Concentrations ``c_lo`` to ``c_hi`` map linearly onto AQI values ``i_lo`` to ``i_hi``."""

    c_lo: float
    c_hi: float
    i_lo: float
    i_hi: float


# Upper bounds of the six AQI bands, and the corresponding concentrations for each pollutant.
INDEX_BREAKPOINTS = (50, 100, 150, 200, 300, 500)
CONCENTRATION_BREAKPOINTS = {
    "PM10": (54, 154, 254, 354, 424, 604),
    "PM2.5": (12, 37, 55, 150, 250, 500),
    "CO": (5094, 10819, 14254, 17688, 34862, 57703),
    "SO2": (93, 197, 486, 797, 1583, 2629),
    "NO2": (100, 189, 677, 1221, 2349, 3853),
    "OZONO": (106, 138, 167, 207, 393, 1185),
}
INDEX_CEILING = INDEX_BREAKPOINTS[-1]


def _breakpoints_to_ranges(upper_bounds: tuple[int, ...]) -> list[tuple[int, int]]:
    """Convert upper bounds to (low, high) ranges. The first starts at 0, the rest at the previous bound plus 1."""
    return list(zip((0, *(bound + 1 for bound in upper_bounds)), upper_bounds))


DEFAULT_BANDS = {
    pollutant: tuple(
        Band(*conc_range, *index_range)
        for conc_range, index_range in zip(
            _breakpoints_to_ranges(bounds), _breakpoints_to_ranges(INDEX_BREAKPOINTS)
        )
    )
    for pollutant, bounds in CONCENTRATION_BREAKPOINTS.items()
}


class Category(NamedTuple):
    name: str
    short_name: str
    color: str


# Display labels and map colors of the health categories, indexed by category code.
CATEGORIES = (
    Category("Buena", "Buena", "#2ecc71"),
    Category("Aceptable", "Aceptable", "#f1c40f"),
    Category("Dañina - Grupos Sensibles", "D. Sensibles", "#e67e22"),
    Category("Dañina", "Dañina", "#e74c3c"),
    Category("Muy dañina", "Muy dañina", "#8e44ad"),
)
N_CLASSES = len(CATEGORIES)
GOOD_CATEGORY = 0
WORST_CATEGORY = N_CLASSES - 1

# Air is unhealthy at or above this category, i.e. when the AQI exceeds this threshold.
UNHEALTHY_CATEGORY = 2
UNHEALTHY_THRESHOLD = INDEX_BREAKPOINTS[UNHEALTHY_CATEGORY - 1]
