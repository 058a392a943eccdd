"""Names, keys and declared file and stream schemas for the seven loan tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

APPLICANT, LOAN, CREDIT = IDS = ("sk_id_curr", "sk_id_prev", "sk_id_bureau")
ROW_ORD = "row_ord"
MONTHS = "months_balance"
TARGET = "target"
HOUR = "hour_appr_process_start"

APPLICATIONS = "application_train"
NEW_APPLICATIONS = "application_new"
PREVIOUS = "previous_application"
CARDS = "credit_card_balance"
BUREAU = "bureau"
BUREAU_BALANCE = "bureau_balance"
POS_CASH = "pos_cash_balance"
INSTALLMENTS = "installments_payments"

HISTORY_TABLES = (BUREAU, BUREAU_BALANCE, CARDS, POS_CASH, PREVIOUS, INSTALLMENTS)
SOURCE_TABLES = (APPLICATIONS, *HISTORY_TABLES)

_TYPES = {
    "": DoubleType(),
    "id": LongType(),
    "int": IntegerType(),
    "text": StringType(),
}


class FileNames(NamedTuple):
    """Names of the four files that preprocessing writes and training reads."""

    features: str
    labels: str
    continuous: str
    categorical: str


def _parse_schema(schema_spec: str) -> StructType:
    """Parse columns specified as ``name`` (double), ``name:id``, ``name:int`` or ``name:text``."""
    parts = (column.partition(":") for column in schema_spec.split())
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, _, type_name in parts]
    )


# Attributes of the applicant's building, each provided as an average, a mode and a median.
_BUILDING_ATTRIBUTES = """
    apartments basementarea years_beginexpluatation years_build commonarea elevators entrances
    floorsmax floorsmin landarea livingapartments livingarea nonlivingapartments nonlivingarea
""".split()
_BUILDING_COLUMNS = " ".join(
    f"{x}_{stat}" for stat in ("avg", "mode", "medi") for x in _BUILDING_ATTRIBUTES
)
_DOCUMENT_FLAGS = " ".join(f"flag_document_{number}" for number in range(2, 22))

# Schema of each CSV file in a delivery archive, with columns in file order.
MEMBER_SCHEMAS = {
    "application_train.csv": _parse_schema(f"""
        sk_id_curr:id target:int name_contract_type:text code_gender:text flag_own_car:text
        flag_own_realty:text cnt_children amt_income_total amt_credit amt_annuity amt_goods_price
        name_type_suite:text name_income_type:text name_education_type:text name_family_status:text
        name_housing_type:text region_population_relative days_birth days_employed
        days_registration days_id_publish own_car_age flag_mobil flag_emp_phone flag_work_phone
        flag_cont_mobile flag_phone flag_email occupation_type:text cnt_fam_members
        region_rating_client region_rating_client_w_city weekday_appr_process_start:text
        hour_appr_process_start:int reg_region_not_live_region reg_region_not_work_region
        live_region_not_work_region reg_city_not_live_city reg_city_not_work_city
        live_city_not_work_city organization_type:text ext_source_1 ext_source_2 ext_source_3
        {_BUILDING_COLUMNS} fondkapremont_mode:text housetype_mode:text totalarea_mode
        wallsmaterial_mode:text emergencystate_mode:text obs_30_cnt_social_circle
        def_30_cnt_social_circle obs_60_cnt_social_circle def_60_cnt_social_circle
        days_last_phone_change {_DOCUMENT_FLAGS} amt_req_credit_bureau_hour
        amt_req_credit_bureau_day amt_req_credit_bureau_week amt_req_credit_bureau_mon
        amt_req_credit_bureau_qrt amt_req_credit_bureau_year
    """),
    "bureau.csv": _parse_schema("""
        sk_id_bureau:id sk_id_curr:id days_credit credit_day_overdue days_credit_enddate
        days_enddate_fact amt_credit_max_overdue cnt_credit_prolong amt_credit_sum
        amt_credit_sum_debt amt_credit_sum_limit amt_credit_sum_overdue days_credit_update
        amt_annuity credit_active:text credit_type:text
    """),
    "bureau_balance.csv": _parse_schema(
        "sk_id_bureau:id months_balance:int status:text"
    ),
    "credit_card_balance.csv": _parse_schema("""
        sk_id_curr:id sk_id_prev:id months_balance:int amt_balance amt_credit_limit_actual
        amt_drawings_atm_current amt_drawings_current amt_payment_total_current
        amt_receivable_principal amt_recivable amt_total_receivable cnt_drawings_current sk_dpd
        sk_dpd_def name_contract_status:text
    """),
    "POS_CASH_balance.csv": _parse_schema("""
        sk_id_curr:id sk_id_prev:id months_balance:int cnt_instalment cnt_instalment_future sk_dpd
        sk_dpd_def name_contract_status:text
    """),
    "previous_application.csv": _parse_schema("""
        sk_id_prev:id sk_id_curr:id amt_annuity amt_application amt_credit amt_down_payment
        amt_goods_price hour_appr_process_start:int nflag_last_appl_in_day rate_down_payment
        rate_interest_primary rate_interest_privileged days_decision sellerplace_area cnt_payment
        days_first_drawing days_first_due days_last_due_1st_version days_last_due days_termination
        nflag_insured_on_approval name_contract_type:text weekday_appr_process_start:text
        flag_last_appl_per_contract:text name_cash_loan_purpose:text name_contract_status:text
        name_payment_type:text code_reject_reason:text name_type_suite:text name_client_type:text
        name_goods_category:text name_portfolio:text name_product_type:text channel_type:text
        name_seller_industry:text name_yield_group:text product_combination:text
    """),
    "installments_payments.csv": _parse_schema("""
        sk_id_curr:id sk_id_prev:id num_instalment_version num_instalment_number days_instalment
        days_entry_payment amt_instalment amt_payment
    """),
}


def table_schema(table_name: str) -> StructType:
    """Return a stored table's schema. Monthly histories add ``row_ord``; new applications omit the label."""
    if table_name == NEW_APPLICATIONS:
        return StructType(
            [field for field in table_schema(APPLICATIONS) if field.name != TARGET]
        )
    fields = {member.lower(): s.fields for member, s in MEMBER_SCHEMAS.items()}[
        f"{table_name}.csv"
    ]
    is_monthly = any(field.name == MONTHS for field in fields)
    return StructType(
        [StructField(ROW_ORD, LongType()), *fields] if is_monthly else list(fields)
    )
