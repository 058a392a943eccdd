"""DuckDB SQL for the exact data quality reports."""

from __future__ import annotations

from collections.abc import Iterable

from lendloom.plans.schemas import SOURCE_TABLES, table_schema
from lendloom.queries.shared_sql import present, columns_of_type, unpivot_columns


def null_counts_sql(tables: Iterable[str]) -> str:
    """Build SQL that returns ``position``, ``n_rows`` and ``null_count`` per table and column."""

    def build_table_query(table: str) -> str:
        def is_missing(column: str) -> str:
            return f"{present(column) if column in double_columns else column} IS NULL"

        double_columns = columns_of_type(table, "double")
        return f"""
        SELECT '{table}' AS table_name, feature AS column_name, position, count(*) AS n_rows,
            count(*) FILTER (is_missing) AS null_count
        FROM (SELECT {unpivot_columns(table_schema(table).names, is_missing, "is_missing")} FROM {table})
        GROUP BY feature, position"""

    return f"({' UNION ALL '.join(map(build_table_query, tables))})"


NULL_PROFILE_SQL = f"""
SELECT table_name, column_name, null_count, null_count / n_rows AS null_ratio
FROM {null_counts_sql(SOURCE_TABLES)} WHERE null_count > 0
"""

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS n_distinct
    FROM (SELECT DISTINCT {field.name} FROM {table})"""
    for table in SOURCE_TABLES
    for field in table_schema(table)
    if field.dataType.simpleString() == "string"
    or field.name in ("hour_appr_process_start", "target")
)

_MISSING_APPLICANT_COUNT = """count(*) FILTER (sk_id_curr NOT IN (
    SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_new
))"""
_MISSING_CREDIT_COUNT = (
    "count(*) FILTER (sk_id_bureau NOT IN (SELECT sk_id_bureau FROM bureau))"
)
_DUPLICATE_COUNT = "count(*) - count(DISTINCT ({}))".format
_CHECKS = [
    ("previous_application", "repeated_key", _DUPLICATE_COUNT("sk_id_prev")),
    ("bureau", "repeated_key", _DUPLICATE_COUNT("sk_id_bureau")),
    (
        "bureau_balance",
        "repeated_key",
        _DUPLICATE_COUNT("sk_id_bureau, months_balance"),
    ),
    (
        "credit_card_balance",
        "repeated_key",
        _DUPLICATE_COUNT("sk_id_prev, months_balance"),
    ),
    (
        "pos_cash_balance",
        "repeated_key",
        _DUPLICATE_COUNT("sk_id_prev, months_balance"),
    ),
    ("bureau_balance", "orphan", _MISSING_CREDIT_COUNT),
    ("bureau", "orphan", _MISSING_APPLICANT_COUNT),
    ("credit_card_balance", "orphan", _MISSING_APPLICANT_COUNT),
    ("pos_cash_balance", "orphan", _MISSING_APPLICANT_COUNT),
    ("previous_application", "orphan", _MISSING_APPLICANT_COUNT),
    ("installments_payments", "orphan", _MISSING_APPLICANT_COUNT),
    (
        "credit_card_balance",
        "month_not_negative",
        "count(*) FILTER (months_balance >= 0)",
    ),
    ("pos_cash_balance", "month_not_negative", "count(*) FILTER (months_balance >= 0)"),
    (
        "application_train",
        "zero_divisor",
        "count(*) FILTER (0 IN (amt_income_total, amt_annuity))",
    ),
    ("application_train", "bad_label", "count(*) FILTER (target NOT IN (0, 1))"),
]
FAILED_CHECKS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS n_rows,
        {failure_count_expr} AS n_failed FROM {table}"""
    for table, check, failure_count_expr in _CHECKS
)
