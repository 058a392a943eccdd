"""DuckDB SQL for the aggregations and joins."""

from lendloom.queries.shared_sql import (
    select_list,
    label,
    latest,
    listed,
    mean,
    numbers,
    present,
    ratio,
    recency_mean,
    columns_of_type,
    unpivot_columns,
)

PREVIOUS_STRING_COLUMNS = columns_of_type("previous_application", "string")
_POS_CASH_MEASURES = ["cnt_instalment", "cnt_instalment_future", "sk_dpd", "sk_dpd_def"]

RATIOS = f"""
    {ratio("amt_credit", "amt_income_total")} AS loan_income_ratio,
    {ratio("amt_annuity", "amt_income_total")} AS annuity_income_ratio,
    {ratio("amt_credit", "amt_annuity")} AS annuity_length
"""
RATIOS_SQL = f"SELECT sk_id_curr, {RATIOS} FROM application_train"

PREVIOUS_TOTALS_SQL = f"""
SELECT sk_id_curr, count(*) AS prev_app_count,
    coalesce(sum({present("amt_credit")}), 0) AS total_prev_loan_amt
FROM previous_application GROUP BY sk_id_curr
"""

PAYMENT_MEANS_SQL = f"""
SELECT sk_id_curr, {select_list(numbers("installments_payments"), mean)}
FROM installments_payments GROUP BY sk_id_curr
"""

CATEGORY_MODES_SQL = f"""
WITH cells AS (
    SELECT sk_id_curr, {unpivot_columns(PREVIOUS_STRING_COLUMNS, label, "category")} FROM previous_application
), winners AS (
    SELECT sk_id_curr, feature, category FROM cells GROUP BY sk_id_curr, feature, category
    QUALIFY row_number() OVER (
        PARTITION BY sk_id_curr, feature ORDER BY count(*) DESC, category
    ) = 1
)
SELECT sk_id_curr, {select_list(PREVIOUS_STRING_COLUMNS, "min(category) FILTER (feature = '{}')".format)}
FROM winners GROUP BY sk_id_curr
"""

CARD_RECENCY_MEANS_SQL = f"""
SELECT sk_id_curr, {select_list(numbers("credit_card_balance"), recency_mean)}
FROM credit_card_balance GROUP BY sk_id_curr
"""

HISTORY_COUNTS = """
    (SELECT nullif(count(*), 0) FROM bureau h
        WHERE h.sk_id_curr = a.sk_id_curr) AS sk_id_curr_cnt_bureau,
    (SELECT nullif(count(*), 0) FROM credit_card_balance h
        WHERE h.sk_id_curr = a.sk_id_curr) AS sk_id_curr_cnt_cred_card,
    (SELECT nullif(count(*), 0) FROM pos_cash_balance h
        WHERE h.sk_id_curr = a.sk_id_curr) AS sk_id_curr_cnt_pos_cash,
    (SELECT nullif(count(*), 0) FROM installments_payments h
        WHERE h.sk_id_curr = a.sk_id_curr) AS sk_id_curr_cnt_install
"""
HISTORY_COUNTS_SQL = f"SELECT sk_id_curr, {HISTORY_COUNTS} FROM application_train a"

LATEST_SNAPSHOT_SQL = f"""
SELECT sk_id_curr, row_ord, sk_id_prev, months_balance, {select_list(_POS_CASH_MEASURES, present)},
    name_contract_status
FROM pos_cash_balance
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY months_balance DESC, row_ord) = 1
"""

APPLICANT_REPORTS = f"""(
    SELECT sk_id_curr, {select_list(["sk_id_bureau", "months_balance", "status"], latest)}
    FROM bureau JOIN bureau_balance USING (sk_id_bureau) GROUP BY sk_id_curr
)"""
LATEST_APPLICANT_REPORT_SQL = f"""
SELECT sk_id_curr, sk_id_bureau, months_balance, status
FROM application_train LEFT JOIN {APPLICANT_REPORTS} USING (sk_id_curr)
"""

MEAN_ID_REPORTS = f"""(
    SELECT sk_id_curr, mean_bureau_id, months_balance, status,
        list_contains(credits, sk_id_bureau) AS is_own_credit
    FROM (
        SELECT sk_id_curr, avg(sk_id_bureau) AS mean_bureau_id, list(sk_id_bureau) AS credits
        FROM bureau GROUP BY sk_id_curr
    ) LEFT JOIN (
        SELECT sk_id_bureau, {select_list(["months_balance", "status"], latest)}
        FROM bureau_balance GROUP BY sk_id_bureau
    ) ON sk_id_bureau = mean_bureau_id
)"""
REPORT_BY_MEAN_ID_SQL = f"""
SELECT sk_id_curr, mean_bureau_id, months_balance, status, is_own_credit
FROM application_train LEFT JOIN {MEAN_ID_REPORTS} USING (sk_id_curr)
"""

SUFFIXED_MEANS_SQL = f"""
SELECT sk_id_curr, target, application_numbers, application_texts,
    p.* EXCLUDE (sk_id_curr) RENAME (
        amt_annuity AS amt_annuity_pavg, amt_credit AS amt_credit_pavg,
        amt_goods_price AS amt_goods_price_pavg,
        hour_appr_process_start AS hour_appr_process_start_pavg
    ),
    b.* EXCLUDE (sk_id_curr) RENAME (amt_annuity AS amt_annuity_bavg)
FROM (
    SELECT sk_id_curr, target,
        {listed(map(present, numbers("application_train")))} AS application_numbers,
        {listed(columns_of_type("application_train", "string"))} AS application_texts
    FROM application_train
)
LEFT JOIN (
    SELECT sk_id_curr, {select_list(numbers("previous_application"), mean)}
    FROM previous_application GROUP BY sk_id_curr
) p USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, {select_list(numbers("bureau"), mean)} FROM bureau GROUP BY sk_id_curr
) b USING (sk_id_curr)
"""

APPLICANT_SUMMARY_SQL = f"""
SELECT sk_id_curr, loan_income_ratio, prev_app_count, total_prev_loan_amt, amt_balance
FROM ({RATIOS_SQL})
LEFT JOIN ({PREVIOUS_TOTALS_SQL}) USING (sk_id_curr)
LEFT JOIN ({CARD_RECENCY_MEANS_SQL}) USING (sk_id_curr)
"""

POS_CASH_FEATURES_SQL = f"""
SELECT * FROM (SELECT sk_id_curr FROM application_train) LEFT JOIN (
    SELECT sk_id_curr, {select_list(_POS_CASH_MEASURES, recency_mean)},
        {latest("name_contract_status")} AS name_contract_status, count(*) AS n_rows
    FROM pos_cash_balance GROUP BY sk_id_curr
) USING (sk_id_curr)
"""

LOAN_FEATURES_SQL = f"""
SELECT * FROM (SELECT DISTINCT sk_id_prev, sk_id_curr FROM previous_application)
LEFT JOIN (
    SELECT sk_id_prev, count(*) AS n_payments, {select_list(["amt_instalment", "amt_payment"], mean)}
    FROM installments_payments GROUP BY sk_id_prev
) USING (sk_id_prev)
LEFT JOIN (
    SELECT sk_id_prev, {recency_mean("sk_dpd")} AS pos_dpd,
        {latest("name_contract_status")} AS pos_status
    FROM pos_cash_balance GROUP BY sk_id_prev
) USING (sk_id_prev)
LEFT JOIN (
    SELECT sk_id_prev, {recency_mean("amt_balance")} AS card_balance,
        {latest("name_contract_status")} AS card_status
    FROM credit_card_balance GROUP BY sk_id_prev
) USING (sk_id_prev)
"""

CUSTOMER_FEATURES_SQL = f"""
SELECT c_custkey, order_count, total_price, mean_price, usual_priority, latest_status, line_count,
    mean_quantity
FROM customer
LEFT JOIN (
    SELECT o_custkey AS c_custkey, count(*) AS order_count,
        coalesce(sum({present("o_totalprice")}), 0) AS total_price,
        {mean("o_totalprice")} AS mean_price,
        first(o_orderstatus ORDER BY o_orderdate DESC, o_orderkey)
            FILTER (o_orderdate IS NOT NULL) AS latest_status
    FROM orders GROUP BY o_custkey
) USING (c_custkey)
LEFT JOIN (
    SELECT o_custkey AS c_custkey, {label("o_orderpriority")} AS usual_priority
    FROM orders GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY o_custkey ORDER BY count(*) DESC, usual_priority) = 1
) USING (c_custkey)
LEFT JOIN (
    SELECT o_custkey AS c_custkey, count(*) AS line_count, {mean("l_quantity")} AS mean_quantity
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey GROUP BY o_custkey
) USING (c_custkey)
"""
