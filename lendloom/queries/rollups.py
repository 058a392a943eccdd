"""Individual aggregations and joins over the credit history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.functions.aggregates import (
    ROW_COUNT,
    latest_values,
    mean,
    recency_mean,
    total,
)
from lendloom.functions.scalars import present
from lendloom.operators import joins, projections, rollups
from lendloom.plans.applicants import (
    COUNT_COLUMNS,
    POS_CASH_MEASURES,
    RATIOS,
    get_application_array_groups,
    get_measure_columns,
)
from lendloom.plans.schemas import (
    APPLICANT,
    APPLICATIONS,
    BUREAU,
    BUREAU_BALANCE,
    CARDS,
    CREDIT,
    INSTALLMENTS,
    LOAN,
    MONTHS,
    POS_CASH,
    PREVIOUS,
    ROW_ORD,
)
from lendloom.sources.tables import read_table, read_tables

_STATUS = "name_contract_status"
_LATEST_STATUS = latest_values([_STATUS], MONTHS, [ROW_ORD])[_STATUS]


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's loan-to-income ratio, annuity-to-income ratio and loan term."""
    applications = read_table(spark, data_dir, APPLICATIONS)
    return projections.ratio_features(applications, RATIOS).select(APPLICANT, *RATIOS)


def group_count_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each applicant's previous applications and sum their credit amounts."""
    previous = read_table(spark, data_dir, PREVIOUS)
    return rollups.group_count_sum(
        previous, APPLICANT, "amt_credit", "prev_app_count", "total_prev_loan_amt"
    )


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each installment payment measure per applicant."""
    payments = read_table(spark, data_dir, INSTALLMENTS)
    return rollups.group_mean(payments, APPLICANT, get_measure_columns(payments))


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode of each categorical column over each applicant's previous applications."""
    return rollups.group_mode(read_table(spark, data_dir, PREVIOUS), APPLICANT)


def recency_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recency-weighted mean of each credit card measure per applicant."""
    cards = read_table(spark, data_dir, CARDS)
    return rollups.recency_weighted_mean(
        cards, APPLICANT, MONTHS, get_measure_columns(cards)
    )


def key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each applicant's rows in four history tables, returning null where there are none."""
    tables = read_tables(spark, data_dir, [APPLICATIONS, *COUNT_COLUMNS])
    counts = (
        rollups.count_by_key(tables[t], APPLICANT, name)
        for t, name in COUNT_COLUMNS.items()
    )
    return joins.join_rollups(tables[APPLICATIONS].select(APPLICANT), APPLICANT, counts)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's latest POS or cash loan snapshot."""
    snapshots = read_table(spark, data_dir, POS_CASH)
    return rollups.latest_per_key(snapshots, APPLICANT, MONTHS, [ROW_ORD])


def two_hop_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's latest monthly report across their own bureau credits."""
    tables = read_tables(spark, data_dir, [APPLICATIONS, BUREAU, BUREAU_BALANCE])
    applications, bureau, reports = tables.values()
    return joins.join_latest_via_bridge(
        applications.select(APPLICANT),
        bureau,
        reports,
        APPLICANT,
        CREDIT,
        MONTHS,
        [ROW_ORD],
    ).drop(ROW_ORD)


def two_hop_latest_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest report on each applicant's mean credit ID and flag if they own that credit."""
    tables = read_tables(spark, data_dir, [APPLICATIONS, BUREAU, BUREAU_BALANCE])
    applications, bureau, reports = tables.values()
    mean_ids = rollups.roll_up(bureau, APPLICANT, {"mean_bureau_id": mean(CREDIT)})
    latest_reports = joins.get_latest_via_bridge(
        bureau, reports, APPLICANT, CREDIT, MONTHS, [ROW_ORD], literal=True
    )
    applicant_credits = bureau.select(
        APPLICANT, CREDIT, F.lit(True).alias("is_listed")
    ).distinct()
    flagged_reports = latest_reports.join(
        applicant_credits, [APPLICANT, CREDIT], "left"
    ).selectExpr(APPLICANT, MONTHS, "status", "is_listed IS NOT NULL AS is_own_credit")
    return joins.join_rollups(
        applications.select(APPLICANT), APPLICANT, [mean_ids, flagged_reports]
    )


def left_join_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join applicants to previous application and bureau means, suffixing conflicting columns."""
    tables = read_tables(spark, data_dir, [APPLICATIONS, PREVIOUS, BUREAU])
    df = projections.nan_to_null(tables[APPLICATIONS])
    for table, suffix in ((PREVIOUS, "_pavg"), (BUREAU, "_bavg")):
        means = rollups.group_mean(
            tables[table], APPLICANT, get_measure_columns(tables[table])
        )
        df = joins.left_join_suffix(df, means, APPLICANT, suffix)
    return projections.pack_columns(
        df, get_application_array_groups(tables[APPLICATIONS])
    )


def applicant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's loan-to-income ratio, previous application totals and recency-weighted card balance."""
    ratios = ratio_features(spark, data_dir).select(APPLICANT, "loan_income_ratio")
    cards = read_table(spark, data_dir, CARDS)
    balances = rollups.recency_weighted_mean(cards, APPLICANT, MONTHS, ["amt_balance"])
    return joins.join_rollups(
        ratios, APPLICANT, [group_count_sum(spark, data_dir), balances]
    )


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate POS and cash loan snapshots per applicant.

    Includes recency-weighted installment counts and days past due, the latest status
    and the row count.
    """
    applications, snapshots = read_tables(
        spark, data_dir, [APPLICATIONS, POS_CASH]
    ).values()
    weighted_means = {
        column: recency_mean(column, MONTHS) for column in POS_CASH_MEASURES
    }
    aggregates = weighted_means | {_STATUS: _LATEST_STATUS, "n_rows": ROW_COUNT}
    features = rollups.roll_up(snapshots, APPLICANT, aggregates)
    return joins.join_rollups(applications.select(APPLICANT), APPLICANT, [features])


def loan_level_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments and monthly snapshots per previous loan instead of per applicant."""
    aggregates = {
        INSTALLMENTS: {
            "n_payments": ROW_COUNT,
            "amt_instalment": mean("amt_instalment"),
            "amt_payment": mean("amt_payment"),
        },
        POS_CASH: {
            "pos_dpd": recency_mean("sk_dpd", MONTHS),
            "pos_status": _LATEST_STATUS,
        },
        CARDS: {
            "card_balance": recency_mean("amt_balance", MONTHS),
            "card_status": _LATEST_STATUS,
        },
    }
    tables = read_tables(spark, data_dir, [PREVIOUS, *aggregates])
    loans = rollups.roll_up(tables[PREVIOUS], LOAN, {APPLICANT: f"min({APPLICANT})"})
    history_rollups = (
        rollups.roll_up(tables[t], LOAN, exprs) for t, exprs in aggregates.items()
    )
    return joins.join_rollups(loans, LOAN, history_rollups)


def customer_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and line items per customer, reusing the roll-up operators on another schema."""
    tables = read_tables(spark, data_dir, ["customer", "orders", "lineitem"])
    key, quantity = "c_custkey", present("l_quantity")
    orders = tables["orders"].withColumnRenamed("o_custkey", key)
    # Pre-aggregate sums and counts: averaging per-order means would weight all orders equally.
    per_order = rollups.roll_up(
        tables["lineitem"].withColumnRenamed("l_orderkey", "o_orderkey"),
        "o_orderkey",
        {
            "n_lines": ROW_COUNT,
            "n_known": f"count({quantity})",
            "quantity": f"sum({quantity})",
        },
    )
    per_customer = rollups.roll_up(
        orders.join(per_order, "o_orderkey", "left"),
        key,
        {
            "order_count": ROW_COUNT,
            "total_price": total("o_totalprice"),
            "mean_price": mean("o_totalprice"),
            **latest_values(["o_orderstatus"], "o_orderdate", ["o_orderkey"]),
            "line_count": "sum(n_lines)",
            "mean_quantity": "try_divide(sum(quantity), sum(n_known))",
        },
    )
    priority_modes = rollups.group_mode(orders, key, ["o_orderpriority"])
    return joins.join_rollups(
        tables["customer"].select(key), key, [per_customer, priority_modes]
    ).selectExpr(
        key,
        "order_count",
        "total_price",
        "mean_price",
        "o_orderpriority AS usual_priority",
        "o_orderstatus AS latest_status",
        "line_count",
        "mean_quantity",
    )
