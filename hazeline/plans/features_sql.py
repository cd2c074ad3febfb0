"""Reference SQL queries for the feature jobs."""

from hazeline.plans.common_sql import (
    CLEAN_STATION_HOURS,
    CYCLIC_COLUMNS,
    FEATURE_LIST,
    POLLUTANT_NAMES,
    for_each_pollutant,
)
from hazeline.plans.index_sql import INDEX_TABLE
from hazeline.standards import FEATURES

_Z_SCORE = """if(min({column}) OVER () = max({column}) OVER (), 0,
    ({column} - avg({column}) OVER ()) / stddev_pop({column}) OVER ()) AS {column}"""

FEATURE_TABLE = f"""
SELECT ts, station, {for_each_pollutant(_Z_SCORE)}, hour(ts)::INT AS hour, month(ts)::INT AS month, {CYCLIC_COLUMNS}
FROM (SELECT ts, station, {for_each_pollutant("coalesce({column}, 0) AS {column}")} FROM ({CLEAN_STATION_HOURS}))"""

LABELLED_TABLE = f"""
SELECT features.*, aqi, category FROM ({FEATURE_TABLE}) features JOIN ({INDEX_TABLE}) USING (ts, station)"""

_UNSCALED = f"""
SELECT ts, unnest([{POLLUTANT_NAMES}]) AS pollutant, unnest([{for_each_pollutant("{column}")}]) AS x
FROM ({CLEAN_STATION_HOURS})"""

SCALER_STATISTICS = f"""
SELECT pollutant, count(ts) AS n, count(ts) - count(x) AS n_filled,
       avg(coalesce(x, 0)) FILTER (ts IS NOT NULL) AS centre,
       stddev_pop(coalesce(x, 0)) FILTER (ts IS NOT NULL) AS spread
FROM (SELECT unnest([{POLLUTANT_NAMES}]) AS pollutant) LEFT JOIN ({_UNSCALED}) USING (pollutant) GROUP BY pollutant"""

FIRST_FEATURE_ROWS = f"""
SELECT row_number() OVER (ORDER BY ts, station)::INT AS position, strftime(ts, '%Y-%m-%d %H:%M') AS ts_text,
       replace(station, '_', ' ') AS station_text, {", ".join(f'round("{name}", 3) AS "{name}"' for name in FEATURES)}
FROM ({FEATURE_TABLE}) QUALIFY position <= 10"""

MONTHLY_DRIFT = f"""
SELECT date_trunc('month', ts)::DATE AS month, pollutant, count(*) AS n, 1 - count(x) / count(*) AS filled_share,
       avg((coalesce(x, 0) - centre) / spread) AS mean_z, stddev_pop((coalesce(x, 0) - centre) / spread) AS sd_z
FROM ({_UNSCALED}) JOIN stored_scaler USING (pollutant) GROUP BY ALL"""

DESIGN_MATRIX = f"""
SELECT ts, station, row_number() OVER (ORDER BY station, ts) AS position, {FEATURE_LIST} AS features, category AS label
FROM labelled_hours"""

STRATIFIED_FOLDS = """
SELECT ts, station, category, (ntile(5) OVER (PARTITION BY category ORDER BY station, ts) - 1)::INT AS fold
FROM labelled_hours"""
