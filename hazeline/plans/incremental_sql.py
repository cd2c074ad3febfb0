"""Reference SQL queries for the final tables of the incremental jobs."""

from hazeline.plans.index_sql import INDEX_TABLE

CURRENT_READINGS = """
SELECT *, min(received_at) OVER (PARTITION BY ts, station, pollutant) AS first_received_at
FROM (SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM readings)
WHERE ts IS NOT NULL AND station IS NOT NULL AND pollutant IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ts, station, pollutant ORDER BY received_at DESC, value DESC NULLS LAST) = 1"""

_PREVIOUS_INDEX = INDEX_TABLE.replace(
    "FROM readings", "FROM (FROM readings WHERE received_at < '2025-03-01')"
)

INDEX_BEFORE_AND_AFTER = f"""
SELECT ts, station, now.aqi, now.category, earlier.aqi AS previous_aqi, earlier.category AS previous_category
FROM ({INDEX_TABLE}) now LEFT JOIN ({_PREVIOUS_INDEX}) earlier USING (ts, station)"""
