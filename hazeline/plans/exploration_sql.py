"""Reference SQL queries for the exploration jobs."""

from hazeline.plans import common_sql
from hazeline.plans.common_sql import (
    CLEAN_POINTS,
    MEAN_PER_POLLUTANT,
    POLLUTANT_NAMES,
    for_each_pollutant,
)

STATION_HOURS = common_sql.STATION_HOURS

_FINITE_READINGS = f"SELECT * FROM readings WHERE pollutant IN ({POLLUTANT_NAMES}) AND isfinite(value) AND ts IS NOT NULL"

NETWORK_MEANS = f"SELECT ts, {MEAN_PER_POLLUTANT} FROM ({_FINITE_READINGS}) GROUP BY ts"

LAST_KNOWN_VALUES = f"""
SELECT station, max(ts) AS ts, {for_each_pollutant("arg_max({column}, ts) AS {column}")}
FROM ({STATION_HOURS}) GROUP BY station"""

DAILY_MEANS = f"""
WITH days AS (
    SELECT station, pollutant, ts::DATE AS day, count(*) FILTER (isfinite(value)) AS n,
           avg(value) FILTER (isfinite(value)) AS mean_value
    FROM readings WHERE pollutant IN ({POLLUTANT_NAMES}) AND ts IS NOT NULL AND station IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT station, pollutant, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM days GROUP BY station, pollutant)
SELECT station, pollutant, day, coalesce(n, 0) AS n, mean_value
FROM calendar LEFT JOIN days USING (station, pollutant, day)"""

READINGS_PROFILE = f"""
WITH measured AS ({_FINITE_READINGS}), sections AS (
    SELECT 'station_records' AS section, station AS item, count(*)::DOUBLE AS value
    FROM readings WHERE station IS NOT NULL GROUP BY station
    UNION ALL
    SELECT 'missing_percent', pollutant,
           100 - 100 * count(DISTINCT ts) / nullif((SELECT count(DISTINCT ts) FROM measured), 0)
    FROM (SELECT unnest([{POLLUTANT_NAMES}]) AS pollutant) LEFT JOIN measured USING (pollutant) GROUP BY pollutant
    UNION ALL
    SELECT 'daily_pm25', day::VARCHAR, mean_value
    FROM ({DAILY_MEANS}) WHERE station = 'movil_flota_9na' AND pollutant = 'PM2.5')
SELECT *, row_number() OVER (PARTITION BY section ORDER BY if(section = 'daily_pm25', 0, value), item) AS position
FROM sections"""

CYCLE_PROFILE = f"""
SELECT pollutant, month(ts)::INT AS month, hour(ts)::INT AS hour, count(*) AS n,
       avg(value) AS mean_value, median(value) AS median_value
FROM ({CLEAN_POINTS}) GROUP BY ALL"""

YEAR_OVER_YEAR = f"""
WITH months AS (
    SELECT station, pollutant, date_trunc('month', ts)::DATE AS month, count(*) AS n, avg(value) AS mean_value
    FROM ({CLEAN_POINTS}) GROUP BY ALL)
SELECT now.*, earlier.mean_value AS prior_mean, now.mean_value / nullif(earlier.mean_value, 0) AS ratio
FROM months now LEFT JOIN months earlier
  ON (earlier.station, earlier.pollutant) = (now.station, now.pollutant)
 AND earlier.month = now.month - INTERVAL 12 MONTH"""
