"""DuckDB reference queries for the streaming jobs' stored results after all input has been processed."""

from hazeline.plans.common_sql import (
    MEAN_PER_POLLUTANT,
    STATION_HOURS,
    USABLE_READINGS,
    predictions_sql,
    scaled_features_sql,
)
from hazeline.plans.index_sql import INDEX_TABLE

STATION_HOURS_WITH_ARRIVALS = f"""
SELECT ts, station, {MEAN_PER_POLLUTANT}, count(*) AS n_readings, max(received_at) AS last_received_at
FROM ({USABLE_READINGS}) GROUP BY ts, station"""

REVISED_DAILY_MEANS = f"""
SELECT station, pollutant, ts::DATE AS day, count(*) AS n, avg(value) AS mean_value,
       count(*) FILTER (received_at::DATE > ts::DATE) AS n_late,
       avg(value) FILTER (received_at::DATE <= ts::DATE) AS mean_at_midnight
FROM ({USABLE_READINGS}) GROUP BY ALL"""

SLIDING_EXPOSURES = f"""
SELECT station, pollutant, date_trunc('hour', ts) + to_hours(ahead) AS window_end, count(*) AS n, avg(value) AS exposure
FROM ({USABLE_READINGS}), range(1, 25) AS hours(ahead)
WHERE pollutant IN ('PM10', 'PM2.5') OR pollutant IN ('CO', 'OZONO') AND ahead <= 8 GROUP BY ALL"""

CURRENT_INDEX = f"SELECT ts, station, aqi, category FROM ({INDEX_TABLE})"

SENSOR_STATUS = f"""
SELECT station, pollutant, lat, lon, max(ts) AS ts, avg(value) FILTER (is_newest) AS value,
       count(*) AS n, avg(value) AS mean_value
FROM (SELECT *, ts = max(ts) OVER (PARTITION BY station, pollutant) AS is_newest FROM ({USABLE_READINGS}))
JOIN stations USING (station) GROUP BY station, pollutant, lat, lon"""

ALERTS = """
SELECT station, ts, aqi, category, lag(category) OVER (PARTITION BY station ORDER BY ts) AS previous_category
FROM labelled_hours WHERE aqi IS NOT NULL QUALIFY category >= 2 AND category > coalesce(previous_category, -1)"""

LIVE_PREDICTIONS = f"SELECT ts, station, prediction FROM ({predictions_sql(scaled_features_sql(STATION_HOURS))})"

DAILY_MODEL_QUALITY = """
SELECT *, n_correct / n AS accuracy, sum(n_correct) OVER so_far / sum(n) OVER so_far AS running_accuracy
FROM (SELECT model, ts::DATE AS day, count(*) AS n, count(*) FILTER (prediction = label) AS n_correct,
             count(*) FILTER (prediction < label) AS n_under
      FROM prediction_log GROUP BY ALL)
WINDOW so_far AS (PARTITION BY model ORDER BY day)"""
