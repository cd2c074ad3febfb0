"""SQL equivalents of the station jobs."""

from hazeline.plans.common_sql import (
    CATEGORY_DISPLAY_COLUMNS,
    DISPLAY_NAME,
    for_each_pollutant,
    predictions_sql,
)
from hazeline.plans.index_sql import INDEX_TABLE
from hazeline.plans.quality_sql import DISTANCE_KM

_LATEST_ROWS = "FROM labelled_hours QUALIFY ts = max(ts) OVER (PARTITION BY station)"

STATION_SNAPSHOT = f"""
WITH means AS (
    SELECT station, round(avg(aqi), 1) AS mean_aqi, round(avg(pm25), 3) AS pm25, round(avg(pm10), 3) AS pm10,
           round(avg(co), 3) AS co, round(avg(no2), 3) AS no2, round(avg(so2), 3) AS so2, round(avg(o3), 3) AS o3
    FROM labelled_hours GROUP BY station),
latest AS (SELECT station, prediction AS category FROM ({predictions_sql(_LATEST_ROWS)}))
SELECT station, {DISPLAY_NAME} AS name, lat, lon, category, {CATEGORY_DISPLAY_COLUMNS}, means.* EXCLUDE (station)
FROM means JOIN latest USING (station) JOIN stations USING (station)"""

CURRENT_STATUS = f"""
SELECT station, lat, lon, ts, aqi, category, {CATEGORY_DISPLAY_COLUMNS}, mean_aqi
FROM (SELECT station, max(ts) AS ts, arg_max(aqi, ts) AS aqi, arg_max(category, ts) AS category, avg(aqi) AS mean_aqi
      FROM ({INDEX_TABLE}) GROUP BY station)
JOIN stations USING (station)"""

HISTORY_MEANS = f"""
SELECT station, avg(aqi) AS aqi, {for_each_pollutant("avg({column}) AS {column}")} FROM labelled_hours GROUP BY ALL"""

NAME_MATCHES = f"""
SELECT search_text, station, {DISPLAY_NAME} AS name
FROM stations, (SELECT unnest(['MOVIL 5', 'RÍO', 'rio', ' - ', '_', '.', '']) AS search_text)
WHERE contains(lower(name), lower(search_text))"""

DAILY_INDEX = """
SELECT station, ts::DATE AS day, count(*) AS n_rows, count(*) FILTER (aqi > 100) AS n_unhealthy,
       avg(aqi) AS mean_aqi, max(aqi) AS max_aqi,
       first(ts ORDER BY aqi DESC, ts) FILTER (aqi IS NOT NULL) AS peak_ts,
       first(category ORDER BY aqi DESC, ts) FILTER (aqi IS NOT NULL) AS peak_category
FROM labelled_hours GROUP BY ALL"""

EPISODES = """
WITH steps AS (
    SELECT *, coalesce(lag(aqi) OVER series > 100 AND ts <= lag(ts) OVER series + INTERVAL 1 HOUR, false) AS continues
    FROM labelled_hours WINDOW series AS (PARTITION BY station ORDER BY ts)),
numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY station ORDER BY ts) AS episode
    FROM steps WHERE aqi > 100)
SELECT station, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows, max(aqi) AS peak_aqi, avg(aqi) AS mean_aqi
FROM numbered GROUP BY station, episode"""

REGIONAL_EVENTS = f"""
WITH RECURSIVE episodes AS (
    SELECT *, row_number() OVER (ORDER BY start_ts, station) AS id FROM ({EPISODES}) JOIN stations USING (station)),
links AS (
    SELECT a.id, b.id AS other FROM episodes a JOIN episodes b
      ON a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts AND {DISTANCE_KM} <= 20),
reachable(id, other) AS (
    SELECT id, other FROM links
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON reachable.other = links.id)
SELECT arg_min(station, id) AS first_station, min(start_ts) AS start_ts, max(end_ts) AS end_ts,
       count(*) AS n_episodes, count(DISTINCT station) AS n_stations, max(peak_aqi) AS peak_aqi
FROM episodes JOIN (SELECT id, min(other) AS event FROM reachable GROUP BY id) USING (id) GROUP BY event"""

MONTHLY_RANKING = """
SELECT *, rank() OVER (PARTITION BY network, month ORDER BY round(mean_aqi, 6) DESC)::INT AS network_rank
FROM (SELECT network, date_trunc('month', ts)::DATE AS month, station, count(*) AS n, avg(aqi) AS mean_aqi,
             count(*) FILTER (aqi > 100) / count(*) AS unhealthy_share
      FROM labelled_hours JOIN stations USING (station) WHERE aqi IS NOT NULL GROUP BY ALL)"""

CORRELATIONS = """
WITH cells AS (
    SELECT station, ts, unnest(range(8)) AS place, unnest([pm10, pm25, co, o3, "no", no2, so2, aqi]) AS x,
           unnest(['pm10', 'pm25', 'co', 'o3', 'no', 'no2', 'so2', 'aqi']) AS name
    FROM labelled_hours),
pairs AS (
    SELECT station, a.name AS column_a, b.name AS column_b,
           if(b.x IS NULL, NULL, a.x) AS x, if(a.x IS NULL, NULL, b.x) AS y
    FROM cells a JOIN cells b USING (station, ts) WHERE a.place < b.place)
SELECT station, column_a, column_b, count(x) AS n,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM pairs GROUP BY ALL"""
