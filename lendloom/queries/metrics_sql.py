"""DuckDB SQL for the external credit score metrics."""

from lendloom.queries.shared_sql import (
    LOG_LOSS,
    present,
    rank_metrics_sql,
    unpivot_columns,
)

PREDICTIONS = f"""(
    SELECT feature AS score_name, target = 1 AS y,
        CASE WHEN score IS NOT NULL THEN least(greatest(1 - score, 0), 1) END AS p
    FROM (
        SELECT target,
            {unpivot_columns(["ext_source_1", "ext_source_2", "ext_source_3"], present, "score")}
        FROM application_train
    )
)"""

LOG_LOSS_SQL = f"""
SELECT score_name, count(p) AS n_rows, {LOG_LOSS} AS log_loss FROM {PREDICTIONS} GROUP BY score_name
"""

ACCURACY_SQL = f"""
SELECT score_name, count(p) AS n_rows, count(*) FILTER ((p > 0.5) = y) AS n_correct,
    n_correct / nullif(n_rows, 0) AS accuracy
FROM {PREDICTIONS} GROUP BY score_name
"""

ROC_CURVE_SQL = f"""
SELECT score_name, threshold_no, threshold,
    count(*) FILTER (p > threshold AND y) AS true_pos,
    count(*) FILTER (p > threshold AND NOT y) AS false_pos,
    count(*) FILTER (p <= threshold AND y) AS false_neg,
    count(*) FILTER (p <= threshold AND NOT y) AS true_neg
FROM (
    SELECT *, CASE threshold_no WHEN 0 THEN -1e-7 WHEN 199 THEN 1 + 1e-7
        ELSE threshold_no / 199 END AS threshold
    FROM (SELECT *, unnest(range(200))::INT AS threshold_no FROM {PREDICTIONS})
) GROUP BY score_name, threshold_no, threshold
"""

BINNED_AUC_SQL = f"""
SELECT score_name, max(true_pos) AS n_pos, max(false_pos) AS n_neg,
    sum(trapezoid) / nullif(n_pos * n_neg, 0) AS auc
FROM (
    SELECT *,
        (lag(false_pos) OVER w - false_pos) * (lag(true_pos) OVER w + true_pos) / 2 AS trapezoid
    FROM ({ROC_CURVE_SQL}) WINDOW w AS (PARTITION BY score_name ORDER BY threshold_no)
) GROUP BY score_name
"""

EXACT_AUC_SQL = f"""
SELECT score_name, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg, auc
FROM (SELECT DISTINCT score_name FROM {PREDICTIONS})
LEFT JOIN {rank_metrics_sql(PREDICTIONS, "score_name", rank_by="p")} USING (score_name)
"""
