"""DuckDB SQL for the individual preprocessing steps."""

from __future__ import annotations

from lendloom.queries.profiling_sql import null_counts_sql
from lendloom.queries.shared_sql import (
    COHORTS,
    select_list,
    label,
    names,
    numbers,
    present,
    columns_of_type,
    unpivot_columns,
    zero_filled,
)

_STRING_COLUMNS = columns_of_type("application_train", "string")
_CATEGORICAL_COLUMNS = columns_of_type("application_train", "string", "int")
_UNPIVOTED_CONTINUOUS = unpivot_columns(
    columns_of_type("application_train", "double"), zero_filled, "x"
)
_MINMAX_COLUMNS = """
    name_type_suite name_income_type name_education_type name_family_status name_housing_type
    occupation_type weekday_appr_process_start hour_appr_process_start organization_type
    fondkapremont_mode housetype_mode wallsmaterial_mode
""".split()


def _label_code_sql(column: str) -> str:
    labels = (
        f"(SELECT list_sort(list(DISTINCT {label(column)})) FROM application_train)"
    )
    return (
        f"coalesce(list_position({labels}, {label(column)}) - 1, len({labels}))::BIGINT"
    )


def _minmax_sql(column: str) -> str:
    train_min, train_max = (
        f"{agg}({column}) FILTER (cohort = 'train') OVER ()" for agg in ("min", "max")
    )
    return f"({column} - {train_min}) / greatest({train_max} - {train_min}, 1)"


LABEL_CODES_SQL = f"SELECT cohort, sk_id_curr, {select_list(_STRING_COLUMNS, _label_code_sql)} FROM {COHORTS}"

MINMAX_SCALED_SQL = f"""
SELECT cohort, sk_id_curr, {select_list(_MINMAX_COLUMNS, _minmax_sql)}
FROM (SELECT cohort, sk_id_curr, hour_appr_process_start, {select_list(_STRING_COLUMNS, _label_code_sql)} FROM {COHORTS})
"""

STANDARDIZED_SQL = f"""
WITH cells AS (SELECT cohort, sk_id_curr, {_UNPIVOTED_CONTINUOUS} FROM {COHORTS})
SELECT cohort, sk_id_curr, list((x - shift) / divisor ORDER BY position) AS scaled_values
FROM cells JOIN (
    SELECT position, avg(x) AS shift, IF(min(x) = max(x), 1, stddev_pop(x)) AS divisor
    FROM cells WHERE cohort = 'train' GROUP BY position
) USING (position)
GROUP BY cohort, sk_id_curr
"""

VOCABULARY_INDEXES_SQL = f"""
WITH vocabulary AS (
    SELECT feature, category, row_number() OVER (
        PARTITION BY feature
        ORDER BY IF(feature = 'hour_appr_process_start', try_cast(category AS INT), 0), category
    ) - 1 AS code
    FROM (SELECT DISTINCT {unpivot_columns(_CATEGORICAL_COLUMNS, label, "category")} FROM application_train)
)
SELECT sk_id_curr, feature, category, coalesce(code, -1) AS vocabulary_index, vocabulary_size
FROM (SELECT sk_id_curr, {unpivot_columns(_CATEGORICAL_COLUMNS, label, "category")} FROM application_new)
LEFT JOIN vocabulary USING (feature, category)
JOIN (SELECT feature, count(*) AS vocabulary_size FROM vocabulary GROUP BY feature) USING (feature)
"""

_SPARSE_CHECK_TABLES = ["application_train", "previous_application", "bureau"]
_NEVER_DROPPED = names(
    column
    for table in _SPARSE_CHECK_TABLES
    for column in columns_of_type(table, "string")
)
SPARSE_COLUMNS_SQL = f"""
SELECT table_name, column_name, null_count / n_rows AS null_ratio, is_dropped,
    IF(is_dropped, NULL, count(*) FILTER (NOT is_dropped)
        OVER (PARTITION BY table_name ORDER BY position) - 1)::INT AS new_index
FROM (
    SELECT *, 5 * null_count > 4 * n_rows
        AND NOT list_contains({_NEVER_DROPPED}, column_name) AS is_dropped
    FROM {null_counts_sql(_SPARSE_CHECK_TABLES)}
)
"""

ONE_HOT_LABELS_SQL = """
SELECT sk_id_curr, (target = 0)::DOUBLE AS label_0, (target = 1)::DOUBLE AS label_1
FROM application_train
"""

LABELS_SQL = "SELECT sk_id_curr, target FROM application_train"

CARDS_WITHOUT_IDS_SQL = f"""
SELECT row_ord, months_balance, {select_list(columns_of_type("credit_card_balance", "double"), present)},
    name_contract_status
FROM credit_card_balance
"""

PREVIOUS_CATEGORIES_SQL = f"""
SELECT sk_id_prev, sk_id_curr, {", ".join(columns_of_type("previous_application", "string"))}
FROM previous_application
"""

FILLED_BUREAU_SQL = f"""
SELECT sk_id_bureau, sk_id_curr, {select_list(numbers("bureau"), zero_filled)},
    {select_list(columns_of_type("bureau", "string"), label)}
FROM bureau
"""
