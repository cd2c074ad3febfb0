"""SQL equivalents of the AQI jobs."""

from hazeline.plans.common_sql import CATEGORY_DISPLAY_COLUMNS, STATION_HOURS
from hazeline.standards import CONCENTRATION_BREAKPOINTS, EXPOSURES, INDEX_BREAKPOINTS

_CATEGORY = "CASE WHEN aqi <= 50 THEN 0 WHEN aqi <= 100 THEN 1 WHEN aqi <= 150 THEN 2 WHEN aqi <= 200 THEN 3 ELSE 4 END"


def _sub_index_sql(exposure: str, breakpoints: tuple[int, ...], corrected: bool) -> str:
    cases, c_lo, i_lo = [], 0, 0
    for c_hi, i_hi in zip(breakpoints, INDEX_BREAKPOINTS):
        cases.append(f"WHEN {exposure} < {c_lo} THEN {i_lo - 1 if corrected else 0}")
        cases.append(
            f"WHEN {exposure} <= {c_hi} THEN {i_hi - i_lo} / {c_hi - c_lo} * ({exposure} - {c_lo}) + {i_lo}"
        )
        c_lo, i_lo = c_hi + 1, i_hi + 1
    return f"CASE {' '.join(cases)} WHEN {exposure} IS NOT NULL THEN 500 END"


def _index_table_sql(corrected: bool) -> str:
    exposure_exprs, sub_index_exprs = [], []
    for exposure in EXPOSURES:
        use_range_frame = corrected and exposure.hours > 1
        frame = (
            f"RANGE INTERVAL '{exposure.hours} hours -1 microsecond'"
            if use_range_frame
            else f"ROWS {exposure.hours - 1}"
        )
        window = f"PARTITION BY station ORDER BY ts {frame} PRECEDING"
        exposure_exprs.append(
            f"round(avg({exposure.concentration}) OVER ({window}), 9) AS {exposure.column}"
        )
        breakpoints = CONCENTRATION_BREAKPOINTS[exposure.pollutant]
        sub_index_exprs.append(
            f"{_sub_index_sql(exposure.column, breakpoints, corrected)} AS {exposure.sub_index}"
        )
    return f"""
SELECT *, greatest(aqi_pm10, aqi_pm25, aqi_co, aqi_o3, aqi_so2, aqi_no2) AS aqi,
       if(aqi IS NULL AND {corrected}, NULL, {_CATEGORY}) AS category
FROM (SELECT *, {", ".join(sub_index_exprs)} FROM (SELECT *, {", ".join(exposure_exprs)} FROM ({STATION_HOURS})))"""


INDEX_TABLE = _index_table_sql(corrected=False)

CORRECTED_INDEX = f"SELECT ts, station, pm10_24h, pm25_24h, co_8h, o3_8h, aqi, category FROM ({_index_table_sql(True)})"

CATEGORY_COUNTS = f"""
SELECT category, {CATEGORY_DISPLAY_COLUMNS}, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       count(*) - count(aqi) AS n_without_aqi
FROM ({INDEX_TABLE}) GROUP BY category"""

CATEGORY_CHANGES = f"""
SELECT station, usual.category, coalesce(corrected.category, -1) AS corrected_category, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY station) AS share
FROM ({INDEX_TABLE}) usual JOIN ({CORRECTED_INDEX}) corrected USING (ts, station) GROUP BY 1, 2, 3"""

INDEX_BY_SCHEME = f"""
WITH exposures AS (
    SELECT scheme, ts, station, unnest(['PM10', 'PM2.5', 'CO', 'OZONO', 'SO2', 'NO2']) AS pollutant,
           unnest([pm10_24h, pm25_24h, co_8h, o3_8h, so2_1h, no2_1h]) AS c
    FROM ({INDEX_TABLE}), (SELECT DISTINCT scheme FROM index_bands)),
scores AS (
    SELECT scheme, ts, station,
           coalesce(arg_min(round(i_lo + (i_hi - i_lo) * (c - c_lo) / (c_hi - c_lo), 9), band_no)
                        FILTER (c BETWEEN c_lo AND c_hi),
                    500 * (c > max(c_hi))::INT) AS score
    FROM exposures LEFT JOIN index_bands USING (scheme, pollutant) GROUP BY scheme, ts, station, pollutant, c)
SELECT scheme, ts, station, max(score) AS aqi, {_CATEGORY} AS category FROM scores GROUP BY scheme, ts, station"""

DOMINANT_POLLUTANTS = f"""
WITH scored AS (
    SELECT *, list_transform([aqi_pm10, aqi_pm25, aqi_co, aqi_so2, aqi_no2, aqi_o3], lambda s: round(s, 6)) AS scores,
           ['PM10', 'PM2.5', 'CO', 'SO2', 'NO2', 'OZONO'][list_position(scores, list_max(scores))] AS pollutant
    FROM ({INDEX_TABLE}) WHERE aqi IS NOT NULL)
SELECT station, pollutant, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY station) AS share,
       count(*) FILTER (category >= 2) AS n_unhealthy, avg(aqi) AS mean_aqi
FROM scored GROUP BY station, pollutant"""
