"""Shared SQL fragments for the jobs' reference queries, in the DuckDB dialect.

The queries favor readability over performance and are implemented independently of the Spark code.
"""

from __future__ import annotations

from hazeline.standards import POLLUTANT_COLUMNS


def for_each_pollutant(template: str) -> str:
    """Build a select list by formatting ``template`` with each ``{pollutant}`` name and its quoted ``{column}``."""
    exprs = (
        template.format(pollutant=name, column=f'"{column}"')
        for name, column in POLLUTANT_COLUMNS.items()
    )
    return ", ".join(exprs)


POLLUTANT_NAMES = for_each_pollutant("'{pollutant}'")

VALID_READINGS = f"SELECT * FROM readings WHERE pollutant IN ({POLLUTANT_NAMES}) AND isfinite(value) AND value >= 0"

USABLE_READINGS = f"{VALID_READINGS} AND ts IS NOT NULL AND station IS NOT NULL"

MEAN_PER_POLLUTANT = for_each_pollutant(
    "avg(value) FILTER (pollutant = '{pollutant}') AS {column}"
)

OUTLIER_BOUNDS = f"""
SELECT *, q3 - q1 AS iqr, round(q1 - 3 * (q3 - q1), 9) AS lo, round(q3 + 3 * (q3 - q1), 9) AS hi
FROM (SELECT pollutant, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM ({VALID_READINGS}) GROUP BY pollutant)"""

CLEAN_READINGS = f"""
SELECT ts, station, pollutant, value
FROM ({VALID_READINGS}) JOIN ({OUTLIER_BOUNDS}) USING (pollutant) WHERE value BETWEEN lo AND hi"""

CLEAN_POINTS = f"""
SELECT ts, station, pollutant, avg(value) AS value
FROM ({CLEAN_READINGS}) WHERE ts IS NOT NULL AND station IS NOT NULL GROUP BY ALL"""

CLEAN_STATION_HOURS = f"SELECT ts, station, {MEAN_PER_POLLUTANT} FROM ({CLEAN_POINTS}) GROUP BY ts, station"

STATION_HOURS = f"SELECT ts, station, {MEAN_PER_POLLUTANT} FROM ({USABLE_READINGS}) GROUP BY ts, station"

CYCLIC_COLUMNS = """
sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos"""

FEATURE_LIST = (
    '[pm10, pm25, co, o3, "no", no2, so2, hour_sin, hour_cos, month_sin, month_cos]'
)

CATEGORY_DISPLAY_COLUMNS = """
['Buena', 'Aceptable', 'Dañina - Grupos Sensibles', 'Dañina', 'Muy dañina'][category + 1] AS category_name,
['#2ecc71', '#f1c40f', '#e67e22', '#e74c3c', '#8e44ad'][category + 1] AS color"""

DISPLAY_NAME = r"""
coalesce(array_to_string(list_transform(regexp_extract_all(replace(station, '_', ' '), '\pL+|\PL+'),
                                        lambda word: upper(word[1]) || lower(word[2:])), ''), '')"""


def leaf_scores_sql(features_query: str, nodes_query: str = "FROM tree_nodes") -> str:
    """Build a query for the ``scores`` of the leaf that each feature row reaches in each tree."""
    return f"""
WITH RECURSIVE nodes AS ({nodes_query}), inputs AS MATERIALIZED ({features_query}), walk AS (
    SELECT model, tree_no, ts, station, {FEATURE_LIST} AS x, node_no FROM inputs, nodes WHERE node_no = 0
    UNION ALL
    SELECT model, tree_no, ts, station, x, if(x[feature_no + 1] <= threshold, left_no, right_no)
    FROM walk JOIN nodes USING (model, tree_no, node_no) WHERE feature_no >= 0)
SELECT model, tree_no, ts, station, scores FROM walk JOIN nodes USING (model, tree_no, node_no) WHERE feature_no < 0"""


def predictions_sql(
    features_query: str, nodes_query: str = "FROM tree_nodes WHERE model = 'forest'"
) -> str:
    """Build a query for each model's ``prediction`` and ``score`` on each feature row."""
    score_sums = ", ".join(
        f"sum(scores[{position}] ORDER BY tree_no)" for position in range(1, 6)
    )
    return f"""
SELECT model, ts, station, (list_position(totals, list_max(totals)) - 1)::INT AS prediction, list_max(totals) AS score
FROM (SELECT model, ts, station, [{score_sums}] AS totals FROM ({leaf_scores_sql(features_query, nodes_query)}) GROUP BY ALL)"""


def scaled_features_sql(station_hours_query: str) -> str:
    """Build a query that derives features from a wide concentration table using the stored scaler."""
    z_score = """(coalesce({column}, 0) - (SELECT centre FROM stored_scaler WHERE pollutant = '{pollutant}'))
        / (SELECT spread FROM stored_scaler WHERE pollutant = '{pollutant}') AS {column}"""
    return f"SELECT ts, station, {for_each_pollutant(z_score)}, {CYCLIC_COLUMNS} FROM ({station_hours_query})"
