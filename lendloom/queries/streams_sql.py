"""DuckDB SQL for the expected output of the streaming jobs after all rows are processed."""

from lendloom.queries.metrics_sql import PREDICTIONS
from lendloom.queries.rollups_sql import PREVIOUS_TOTALS_SQL
from lendloom.queries.scoring_sql import scores
from lendloom.queries.shared_sql import (
    select_list,
    latest,
    mean,
    numbers,
    present,
    rank_metrics_sql,
    ratio,
    recency_mean,
    columns_of_type,
    unpivot_columns,
)

PAYMENT_MEANS_SQL = f"""
SELECT sk_id_curr, count(*) AS n_rows, {select_list(numbers("installments_payments"), mean)}
FROM installments_payments GROUP BY sk_id_curr
"""

CARD_RECENCY_MEANS_SQL = f"""
SELECT sk_id_curr, count(*) AS n_rows, {select_list(columns_of_type("credit_card_balance", "double"), recency_mean)}
FROM credit_card_balance GROUP BY sk_id_curr
"""

LATEST_STATUS_SQL = f"""
SELECT sk_id_bureau, {select_list(["months_balance", "status", "row_ord"], latest)}
FROM bureau_balance GROUP BY sk_id_bureau
"""

ENRICHED_APPLICATIONS_SQL = f"""
SELECT * FROM (
    SELECT sk_id_curr, {ratio("amt_credit", "amt_income_total")} AS loan_income_ratio
    FROM application_new
)
LEFT JOIN ({PREVIOUS_TOTALS_SQL}) USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, count(*) AS bureau_count, {mean("amt_credit_sum")} AS amt_credit_sum
    FROM bureau GROUP BY sk_id_curr
) USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, count(*) AS payment_count, {mean("amt_payment")} AS amt_payment
    FROM installments_payments GROUP BY sk_id_curr
) USING (sk_id_curr)
"""

NEW_SCORES_SQL = f"SELECT * FROM {scores('application_new')}"

SCORE_METRICS_SQL = (
    f"SELECT * EXCLUDE (n_neg) FROM {rank_metrics_sql(PREDICTIONS, 'score_name')}"
)

SCALER_STATISTICS_SQL = f"""
SELECT feature, count(*) AS n_rows, count(*) - count(raw) AS null_count,
    5 * null_count > 4 * n_rows AS is_sparse, avg(x) AS mean_value, stddev_pop(x) AS deviation,
    min(x) AS min_value, max(x) AS max_value
FROM (
    SELECT *, coalesce(raw, 0) AS x FROM (
        SELECT {unpivot_columns(columns_of_type("application_train", "double"), present, "raw")}
        FROM application_train
    )
) GROUP BY feature
"""
