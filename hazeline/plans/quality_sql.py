"""SQL equivalents of the cleaning and data quality jobs."""

from hazeline.plans import common_sql
from hazeline.plans.common_sql import (
    CLEAN_STATION_HOURS,
    OUTLIER_BOUNDS,
    POLLUTANT_NAMES,
    STATION_HOURS,
    USABLE_READINGS,
    VALID_READINGS,
)

CLEAN_READINGS = common_sql.CLEAN_READINGS

OUTLIER_COUNTS = f"""
SELECT pollutant, n, q1, q3, iqr, lo, hi,
       count(*) FILTER (value < lo) AS n_below, count(*) FILTER (value > hi) AS n_above
FROM ({VALID_READINGS}) JOIN ({OUTLIER_BOUNDS}) USING (pollutant) GROUP BY ALL"""

ROWS_PER_STAGE = f"""
WITH features AS (SELECT ts, station FROM ({CLEAN_STATION_HOURS})),
     indexed AS (SELECT ts, station FROM ({STATION_HOURS}))
SELECT 'raw' AS stage, 1 AS position, count(*) AS n_rows FROM readings
UNION ALL SELECT 'pollutants', 2, count(*) FROM readings WHERE pollutant IN ({POLLUTANT_NAMES})
UNION ALL SELECT 'valid', 3, count(*) FROM ({VALID_READINGS})
UNION ALL SELECT 'within_fences', 4, count(*) FROM ({CLEAN_READINGS})
UNION ALL SELECT 'feature_rows', 5, count(*) FROM features
UNION ALL SELECT 'aqi_rows', 6, count(*) FROM indexed
UNION ALL SELECT 'labelled_rows', 7, count(*) FROM features JOIN indexed USING (ts, station)"""

DUPLICATE_READINGS = f"""
SELECT ts, station, pollutant, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM ({USABLE_READINGS}) GROUP BY ALL HAVING count(*) > 1"""

MONTHLY_COMPLETENESS = f"""
SELECT station, date_trunc('month', ts)::DATE AS month, wanted AS pollutant,
       count(DISTINCT date_trunc('hour', ts)) AS hours_reported,
       count(DISTINCT date_trunc('hour', ts))
           FILTER (readings.pollutant = wanted AND isfinite(value) AND value >= 0) AS hours_valid,
       100 * (hours_reported - hours_valid) / hours_reported AS pct_missing
FROM readings, (SELECT unnest([{POLLUTANT_NAMES}]) AS wanted)
WHERE ts IS NOT NULL AND station IS NOT NULL GROUP BY 1, 2, 3"""

OUTAGES = f"""
SELECT station, ts AS last_ts, lead(ts) OVER (PARTITION BY station ORDER BY ts) AS next_ts,
       (epoch_us(next_ts) - epoch_us(ts)) / 3600e6 AS gap_hours
FROM ({STATION_HOURS}) QUALIFY gap_hours >= 2"""

STUCK_SENSOR_RUNS = f"""
WITH points AS (SELECT station, pollutant, ts, round(avg(value), 9) AS value FROM ({USABLE_READINGS}) GROUP BY ALL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY station, pollutant ORDER BY ts)
            - row_number() OVER (PARTITION BY station, pollutant, value ORDER BY ts) AS run
    FROM points)
SELECT station, pollutant, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_points, value
FROM runs GROUP BY station, pollutant, value, run HAVING count(*) >= 6"""

# Great-circle (haversine) distance between the rows aliased ``a`` and ``b``.
DISTANCE_KM = """2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))"""

NEIGHBOUR_ESTIMATES = f"""
WITH located AS (SELECT ts, station, pm25, lat, lon FROM ({STATION_HOURS}) JOIN stations USING (station)),
pairs AS (
    SELECT a.ts, a.station, b.pm25, 1 / greatest({DISTANCE_KM}, 0.1) ** 2 AS weight
    FROM located a LEFT JOIN located b ON a.ts = b.ts AND b.pm25 IS NOT NULL AND {DISTANCE_KM} <= 20
    WHERE a.pm25 IS NULL)
SELECT ts, station, count(pm25) AS n_neighbours, sum(weight * pm25) / sum(weight) AS estimate FROM pairs GROUP BY ALL"""
