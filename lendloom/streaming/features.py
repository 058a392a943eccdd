"""Incrementally update applicant features as history records and applications arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from lendloom.functions.aggregates import ROW_COUNT, mean, recency_mean
from lendloom.operators.projections import ratio_features
from lendloom.operators.rollups import latest_per_key, roll_up
from lendloom.plans.applicants import (
    PREVIOUS_TOTALS,
    RATIOS,
    Tables,
    get_measure_columns,
)
from lendloom.plans.schemas import (
    APPLICANT,
    BUREAU,
    CREDIT,
    INSTALLMENTS,
    MONTHS,
    PREVIOUS,
    ROW_ORD,
)
from lendloom.sources.ranged_table import RangePartitionedTable
from lendloom.streaming.sinks import StreamJob, append_batches, upsert_into

HISTORY_AGGREGATIONS = {
    PREVIOUS: PREVIOUS_TOTALS,
    BUREAU: {"bureau_count": ROW_COUNT, "amt_credit_sum": mean("amt_credit_sum")},
    INSTALLMENTS: {"payment_count": ROW_COUNT, "amt_payment": mean("amt_payment")},
}


def installment_means(payments: DataFrame, folder: str) -> StreamJob:
    """Upsert each applicant's running payment count and unweighted means."""
    means = {column: mean(column) for column in get_measure_columns(payments)}
    aggregated_df = roll_up(payments, APPLICANT, {"n_rows": ROW_COUNT} | means)
    return upsert_into(aggregated_df, [APPLICANT], folder)


def card_recency_means(snapshots: DataFrame, folder: str) -> StreamJob:
    """Upsert each applicant's running card snapshot count and recency-weighted means."""
    means = {
        c: recency_mean(c, MONTHS)
        for c in get_measure_columns(snapshots)
        if c != MONTHS
    }
    aggregated_df = roll_up(snapshots, APPLICANT, {"n_rows": ROW_COUNT} | means)
    return upsert_into(aggregated_df, [APPLICANT], folder)


def latest_credit_status(reports: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest monthly report for each bureau credit, regardless of arrival order."""
    latest_df = latest_per_key(
        reports, CREDIT, MONTHS, [ROW_ORD], [MONTHS, "status", ROW_ORD]
    )
    return upsert_into(latest_df, [CREDIT], folder)


def enrich_applications(
    applications: DataFrame, histories: Tables, folder: str
) -> StreamJob:
    """Append each application with its loan-to-income ratio and history aggregates.

    The history tables are aggregated and range-partitioned by applicant when the job is set up.
    Each micro-batch reads only the partitions that cover its applicants.
    """
    rollups = (
        roll_up(histories[t], APPLICANT, aggs)
        for t, aggs in HISTORY_AGGREGATIONS.items()
    )
    history_df = reduce(
        lambda left, right: left.join(right, APPLICANT, "full"), rollups
    )
    lookup_table = RangePartitionedTable.write(
        history_df, APPLICANT, f"{folder}/history_digest"
    )
    ratios_df = ratio_features(applications, RATIOS).select(
        APPLICANT, "loan_income_ratio"
    )
    return append_batches(ratios_df, lookup_table.attach_to, folder)
