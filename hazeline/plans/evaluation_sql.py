"""Reference SQL queries for the scoring and evaluation jobs."""

from hazeline.plans.common_sql import (
    CLEAN_STATION_HOURS,
    predictions_sql,
    leaf_scores_sql,
    scaled_features_sql,
)
from hazeline.plans.index_sql import INDEX_TABLE

STORED_MODEL_PREDICTIONS = f"""
SELECT model, ts, station, category AS label, prediction, score
FROM ({predictions_sql("FROM labelled_hours", "FROM tree_nodes")}) JOIN labelled_hours USING (ts, station)"""

PREDICTED_VS_COMPUTED = f"""
SELECT ts, station, prediction, category, prediction = category AS agrees
FROM ({predictions_sql(scaled_features_sql(CLEAN_STATION_HOURS))}) JOIN ({INDEX_TABLE}) USING (ts, station)"""

_BOOSTED_LEAVES = leaf_scores_sql(
    "FROM labelled_hours", "FROM tree_nodes WHERE model = 'boosted'"
)
_CUMULATIVE_MARGINS = ", ".join(
    f"sum(sum(scores[{position}])) OVER so_far" for position in range(1, 6)
)

LOSS_CURVE = f"""
WITH margins AS (
    SELECT ts, station, (tree_no // 5 + 1)::INT AS round_no, [{_CUMULATIVE_MARGINS}] AS totals
    FROM ({_BOOSTED_LEAVES}) GROUP BY 1, 2, 3 WINDOW so_far AS (PARTITION BY ts, station ORDER BY round_no))
SELECT round_no, count(*) AS n,
       avg(ln(list_sum(list_transform(totals, lambda total: exp(total)))) - totals[category + 1]) AS log_loss,
       avg((list_position(totals, list_max(totals)) = category + 1)::INT) AS accuracy
FROM margins JOIN labelled_hours USING (ts, station) GROUP BY round_no"""

CONFUSION_MATRICES = """
SELECT model, label::INT AS label, prediction::INT AS prediction, count(ts) AS n
FROM (FROM (SELECT DISTINCT model FROM prediction_log), range(5) AS labels(label), range(5) AS predictions(prediction))
LEFT JOIN prediction_log USING (model, label, prediction) GROUP BY ALL"""


def _category_metrics_sql(group_keys: str) -> str:
    return f"""
SELECT *, if(claims = 0, 0, hits / claims) AS "precision", if(support = 0, 0, hits / support) AS recall,
       if(hits = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1
FROM (SELECT {group_keys}, category, count(*) FILTER (label = category) AS support,
             count(*) FILTER (prediction = category) AS claims,
             count(*) FILTER (label = category AND prediction = category) AS hits
      FROM prediction_log, range(5) AS categories(category) GROUP BY ALL)"""


CATEGORY_REPORTS = f"""
WITH measures AS ({_category_metrics_sql("model")})
SELECT model, ['Buena', 'Aceptable', 'D. Sensibles', 'Dañina', 'Muy dañina'][category + 1] AS item,
       "precision", recall, f1, support FROM measures
UNION ALL
SELECT model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM measures WHERE support + claims > 0 GROUP BY model
UNION ALL
SELECT model, 'weighted avg', wavg("precision", support), wavg(recall, support), wavg(f1, support), sum(support)::BIGINT
FROM measures GROUP BY model
UNION ALL
SELECT model, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM measures GROUP BY model"""

MODEL_COMPARISON = f"""
SELECT model, sum(support)::BIGINT AS n,
       round(sum(hits) / sum(support), 4) AS accuracy, round(wavg(f1, support), 4) AS f1,
       round(wavg("precision", support), 4) AS "precision", round(wavg(recall, support), 4) AS recall
FROM ({_category_metrics_sql("model")}) GROUP BY model"""

_STATION_MONTH = "model, station, date_trunc('month', ts)::DATE AS month"

STATION_MONTH_METRICS = f"""
SELECT model, station, month, n, accuracy, f1, n_unhealthy, n_missed, n_false_alarms
FROM (SELECT {_STATION_MONTH}, count(*) AS n, avg((label = prediction)::INT) AS accuracy,
             count(*) FILTER (label >= 2) AS n_unhealthy, count(*) FILTER (label >= 2 AND prediction < 2) AS n_missed,
             count(*) FILTER (label < 2 AND prediction >= 2) AS n_false_alarms
      FROM prediction_log GROUP BY ALL)
JOIN (SELECT model, station, month, wavg(f1, support) AS f1 FROM ({_category_metrics_sql(_STATION_MONTH)}) GROUP BY ALL)
USING (model, station, month)"""
