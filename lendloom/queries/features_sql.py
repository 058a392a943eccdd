"""DuckDB SQL for the wide applicant table and the feature matrix."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from lendloom.plans.schemas import SOURCE_TABLES, table_schema
from lendloom.queries import rollups_sql
from lendloom.queries.rollups_sql import PREVIOUS_STRING_COLUMNS
from lendloom.queries.shared_sql import (
    select_list,
    label,
    latest,
    listed,
    mean,
    names,
    numbers,
    present,
    recency_mean,
    columns_of_type,
    unpivot_columns,
)


def _suffix_conflicting_columns(
    columns: Sequence[str], suffix: str, existing: Collection[str]
) -> dict[str, str]:
    return {
        column + suffix if column in existing else column: column for column in columns
    }


_APPLICATION_COLUMNS = table_schema("application_new").names[1:]
_APPLICATION_STRING_COLUMNS = columns_of_type("application_train", "string")
_PREVIOUS_MEANS = _suffix_conflicting_columns(
    numbers("previous_application"), "_pavg", _APPLICATION_COLUMNS
)
_PREVIOUS_MODES = _suffix_conflicting_columns(
    PREVIOUS_STRING_COLUMNS, "_bavg", _APPLICATION_COLUMNS
)
_CARD_MEANS = numbers("credit_card_balance")
_BUREAU_MEANS = _suffix_conflicting_columns(
    numbers("bureau"), "_bavg", _APPLICATION_COLUMNS
)
_STRING_COLUMNS = [
    *_APPLICATION_STRING_COLUMNS,
    *_PREVIOUS_MODES,
    "name_contract_status_ccavg",
    "status",
    "name_contract_status_cavg",
]
_ARRAY_COLUMNS = {
    "application_numbers": numbers("application_train"),
    "application_texts": _APPLICATION_STRING_COLUMNS,
    "previous_means": _PREVIOUS_MEANS,
    "previous_texts": _PREVIOUS_MODES,
    "card_means": _CARD_MEANS,
    "bureau_means": _BUREAU_MEANS,
}
_AVERAGED_IDS = ("sk_id_prev", "sk_id_prev_ccavg", "sk_id_bureau", "sk_id_prev_iavg")
_JOINED_COLUMNS = """
    loan_income_ratio annuity_income_ratio annuity_length prev_app_count total_prev_loan_amt
    sk_id_prev previous_means previous_texts sk_id_prev_ccavg card_means name_contract_status_ccavg
    sk_id_bureau bureau_means months_balance_b_b status cnt_instalment cnt_instalment_future
    sk_dpd_cavg sk_dpd_def_cavg name_contract_status_cavg sk_id_prev_iavg num_instalment_version
    num_instalment_number days_instalment days_entry_payment amt_instalment amt_payment
    sk_id_curr_cnt_bureau sk_id_curr_cnt_cred_card sk_id_curr_cnt_pos_cash sk_id_curr_cnt_install
""".split()
_NEW_APPLICATIONS = "(SELECT NULL::INT AS target, * FROM application_new)"


def _joined_columns(literal: bool) -> list[str]:
    return [name for name in _JOINED_COLUMNS if literal or name not in _AVERAGED_IDS]


def _feature_columns(literal: bool) -> list[str]:
    unpacked = (
        column
        for name in _joined_columns(literal)
        for column in _ARRAY_COLUMNS.get(name, [name])
    )
    return _APPLICATION_COLUMNS + [
        column for column in unpacked if column not in ("sk_id_prev", "sk_id_bureau")
    ]


def _wide_table_sql(literal: bool, applications: str = "application_train") -> str:
    def mode_expr(column: str) -> str:
        labels = f"(SELECT list_sort(list(DISTINCT {label(column)})) FROM previous_application)"
        return (
            f"(list_position({labels}, m.{column}) - 1)::VARCHAR" if literal else column
        )

    return f"""(
    SELECT *, {rollups_sql.HISTORY_COUNTS}
    FROM (
        SELECT sk_id_curr, target, {select_list(numbers("application_train"), present)},
            {", ".join(_APPLICATION_STRING_COLUMNS)}, {rollups_sql.RATIOS}
        FROM {applications}
    ) a
    LEFT JOIN ({rollups_sql.PREVIOUS_TOTALS_SQL}) USING (sk_id_curr)
    LEFT JOIN (
        SELECT sk_id_curr, avg(sk_id_prev) AS sk_id_prev,
            {select_list(_PREVIOUS_MEANS, lambda name: mean(_PREVIOUS_MEANS[name]))}
        FROM previous_application GROUP BY sk_id_curr
    ) USING (sk_id_curr)
    LEFT JOIN (
        SELECT sk_id_curr, {select_list(_PREVIOUS_MODES, lambda name: mode_expr(_PREVIOUS_MODES[name]))}
        FROM ({rollups_sql.CATEGORY_MODES_SQL}) m
    ) USING (sk_id_curr)
    LEFT JOIN (
        SELECT sk_id_curr, {recency_mean("sk_id_prev")} AS sk_id_prev_ccavg,
            {select_list(_CARD_MEANS, recency_mean)},
            {latest("name_contract_status")} AS name_contract_status_ccavg
        FROM credit_card_balance GROUP BY sk_id_curr
    ) USING (sk_id_curr)
    LEFT JOIN (
        SELECT sk_id_curr, avg(sk_id_bureau) AS sk_id_bureau,
            {select_list(_BUREAU_MEANS, lambda name: mean(_BUREAU_MEANS[name]))}
        FROM bureau GROUP BY sk_id_curr
    ) USING (sk_id_curr)
    LEFT JOIN (
        SELECT sk_id_curr, months_balance::DOUBLE AS months_balance_b_b, status
        FROM {rollups_sql.MEAN_ID_REPORTS if literal else rollups_sql.APPLICANT_REPORTS}
    ) USING (sk_id_curr)
    LEFT JOIN (
        SELECT sk_id_curr, {select_list(["cnt_instalment", "cnt_instalment_future"], recency_mean)},
            {recency_mean("sk_dpd")} AS sk_dpd_cavg,
            {recency_mean("sk_dpd_def")} AS sk_dpd_def_cavg,
            {latest("name_contract_status")} AS name_contract_status_cavg
        FROM pos_cash_balance GROUP BY sk_id_curr
    ) USING (sk_id_curr)
    LEFT JOIN (
        SELECT sk_id_curr, avg(sk_id_prev) AS sk_id_prev_iavg,
            {select_list(numbers("installments_payments"), mean)}
        FROM installments_payments GROUP BY sk_id_curr
    ) USING (sk_id_curr)
)"""


def _packed_columns_sql(literal: bool) -> str:
    output_columns = [
        "application_numbers",
        "application_texts",
        *_joined_columns(literal),
    ]
    return select_list(
        output_columns,
        lambda name: listed(_ARRAY_COLUMNS[name]) if name in _ARRAY_COLUMNS else name,
    )


def _unpivot_features_sql(
    literal: bool, applications: str = "application_train"
) -> str:
    """Build SQL that unpivots to one row per applicant and feature, with a ``number`` or ``category``."""

    def numeric_expr(column: str) -> str:
        return "NULL" if column in _STRING_COLUMNS else f"{column}::DOUBLE"

    def category_expr(column: str) -> str:
        if column in _PREVIOUS_MODES and not literal:
            return f"coalesce({column}, 'NO_HISTORY')"
        return label(column) if column in _STRING_COLUMNS else "NULL"

    features = _feature_columns(literal)
    return f"""(
    SELECT sk_id_curr, target, {unpivot_columns(features, numeric_expr, "number")},
        unnest({listed(map(category_expr, features))}) AS category,
        unnest({listed(f"{column} IS NULL" for column in features)}) AS is_missing
    FROM {_wide_table_sql(literal, applications)}
)"""


def _preprocessing_ctes(literal: bool) -> str:
    """Build CTEs for unpivoted training data (``cells``), category ``codes`` and preprocessing ``rules``."""
    return f"""
WITH cells AS MATERIALIZED {_unpivot_features_sql(literal)},
codes AS (
    SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS code
    FROM cells WHERE category IS NOT NULL GROUP BY feature, category
), figures AS (
    SELECT feature, position, avg(is_missing::INT) AS null_ratio, max(code) + 1 AS n_labels,
        CASE WHEN n_labels IS NULL AND 5 * count(*) FILTER (is_missing) > 4 * count(*)
                THEN 'dropped'
            WHEN feature IN ('name_contract_type', 'code_gender', 'flag_own_car', 'flag_own_realty',
                'emergencystate_mode', 'flag_last_appl_per_contract') THEN 'code'
            WHEN n_labels IS NOT NULL OR feature = 'hour_appr_process_start' THEN 'minmax'
            ELSE 'standard' END AS treatment,
        avg(x) AS mean_x, stddev_pop(x) AS deviation, min(x) AS min_x, max(x) AS max_x
    FROM (
        SELECT *, coalesce(code, number, 0) AS x
        FROM cells LEFT JOIN codes USING (feature, category)
    ) GROUP BY feature, position
), rules AS (
    SELECT *,
        CASE treatment WHEN 'code' THEN 0 WHEN 'minmax' THEN min_x
            WHEN 'standard' THEN mean_x END AS shift,
        CASE WHEN treatment = 'dropped' THEN NULL WHEN treatment = 'code' OR min_x = max_x THEN 1
            WHEN treatment = 'minmax' THEN max_x - min_x ELSE deviation END AS divisor
    FROM figures
)"""


def _matrix_sql(literal: bool, unpivoted: str = "cells") -> str:
    return f"""{_preprocessing_ctes(literal)}
SELECT sk_id_curr, (target = 0)::DOUBLE AS label_0, (target = 1)::DOUBLE AS label_1,
    list((coalesce(code, n_labels, number, 0) - shift) / divisor ORDER BY position) AS features
FROM {unpivoted} JOIN rules USING (feature, position) LEFT JOIN codes USING (feature, category)
GROUP BY sk_id_curr, target
"""


def _catalog_sql(layout: str) -> str:
    return f"""({_preprocessing_ctes(layout == "literal")}
SELECT '{layout}' AS layout, feature,
    (row_number() OVER (ORDER BY position) - 1)::INT AS column_index,
    IF(treatment = 'standard', 'continuous', 'categorical') AS kind
FROM rules WHERE treatment <> 'dropped')
"""


WIDE_TABLE_SQL = f"SELECT sk_id_curr, target, {_packed_columns_sql(False)} FROM {_wide_table_sql(False)}"
LITERAL_WIDE_TABLE_SQL = f"SELECT sk_id_curr, target, {_packed_columns_sql(True)} FROM {_wide_table_sql(True)}"

MATRIX_SQL = _matrix_sql(literal=False)
LITERAL_MATRIX_SQL = _matrix_sql(literal=True)
NEW_MATRIX_SQL = f"SELECT sk_id_curr, features FROM ({_matrix_sql(False, _unpivot_features_sql(False, _NEW_APPLICATIONS))})"

CATALOGS_SQL = f"{_catalog_sql('corrected')} UNION ALL {_catalog_sql('literal')}"

PREPROCESSING_RULES_SQL = f"""{_preprocessing_ctes(literal=False)}
SELECT feature, treatment, null_ratio, categories, shift, divisor
FROM rules LEFT JOIN (
    SELECT feature, list(category ORDER BY code) AS categories FROM codes GROUP BY feature
) USING (feature)
"""

_MERGED_APPLICATIONS = """(
    SELECT n.*, t.target FROM application_new n LEFT JOIN application_train t USING (sk_id_curr)
    UNION ALL BY NAME SELECT * FROM application_train ANTI JOIN application_new USING (sk_id_curr)
)"""
MERGED_WIDE_TABLE_SQL = f"""
SELECT sk_id_curr, target, {_packed_columns_sql(False)},
    CASE WHEN sk_id_curr NOT IN (SELECT sk_id_curr FROM application_new) THEN 'unchanged'
        WHEN target IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind
FROM {_wide_table_sql(False, _MERGED_APPLICATIONS)}
"""

# The last column that each stage adds.
_LAST_COLUMN_BY_STAGE = {
    "ratios": "annuity_length",
    "previous_numeric": "nflag_insured_on_approval",
    "previous_text": "product_combination",
    "cards": "name_contract_status_ccavg",
    "bureau_means": "amt_annuity_bavg",
    "bureau_status": "status",
    "pos_cash": "name_contract_status_cavg",
    "installments": "amt_payment",
    "counts": "sk_id_curr_cnt_install",
}
TABLE_SHAPES_SQL = f"""
SELECT unnest({names(_LAST_COLUMN_BY_STAGE)}) AS stage_name, n_rows,
    list_position({names(_feature_columns(False))}, unnest({names(_LAST_COLUMN_BY_STAGE.values())})) + 2 AS n_cols
FROM (SELECT count(*) AS n_rows FROM {_wide_table_sql(False)})
""" + "".join(
    f" UNION ALL SELECT '{table}', count(*), (SELECT count(*)::INT FROM (DESCRIBE {table})) FROM {table}"
    for table in SOURCE_TABLES
)
