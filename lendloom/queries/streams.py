"""Queries that run a streaming job over all of a table's files and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendloom.model.network import NetworkModel
from lendloom.operators.projections import get_columns_by_type
from lendloom.plans.schemas import (
    APPLICANT,
    APPLICATIONS,
    BUREAU_BALANCE,
    CARDS,
    INSTALLMENTS,
    NEW_APPLICATIONS,
    table_schema,
)
from lendloom.queries.inputs import ARCHIVES, external_score_predictions
from lendloom.sources.archives import ARCHIVE_SCHEMA
from lendloom.sources.files import unique_folder_path
from lendloom.sources.tables import read_tables, stream_table
from lendloom.streaming import archives, features, monitoring

# Split a large backlog into micro-batches so an interruption loses only the batch in progress.
_TRIGGER_OPTIONS = {"maxBytesPerTrigger": str(1 << 40)}


def _read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_table(spark, data_dir, table, table_schema(table), **_TRIGGER_OPTIONS)


def stream_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest records from incoming archives and return the counts per archive and member."""
    archive_stream = stream_table(
        spark, data_dir, ARCHIVES, ARCHIVE_SCHEMA, **_TRIGGER_OPTIONS
    )
    landing = archives.land_archives(
        archive_stream, unique_folder_path(spark, "landing")
    ).catch_up()
    return archives.landing_summary(landing)


def stream_installment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each applicant's payment count and means as payments arrive."""
    payments = _read_stream(spark, data_dir, INSTALLMENTS)
    return features.installment_means(
        payments, unique_folder_path(spark, "payment-means")
    ).catch_up()


def stream_card_recency_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each applicant's recency-weighted means as card snapshots arrive."""
    snapshots = _read_stream(spark, data_dir, CARDS)
    return features.card_recency_means(
        snapshots, unique_folder_path(spark, "card-means")
    ).catch_up()


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest status of each bureau credit, handling late and duplicate reports."""
    reports = _read_stream(spark, data_dir, BUREAU_BALANCE)
    return features.latest_credit_status(
        reports, unique_folder_path(spark, "credit-status")
    ).catch_up()


def stream_enrich_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming applications with the loan-to-income ratio and stored history features."""
    history_tables = read_tables(spark, data_dir, list(features.HISTORY_AGGREGATIONS))
    applications = _read_stream(spark, data_dir, NEW_APPLICATIONS)
    folder = unique_folder_path(spark, "enriched-applications")
    return features.enrich_applications(applications, history_tables, folder).catch_up()


def stream_score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming applications with the saved network."""
    model = NetworkModel.from_folder(spark, data_dir)
    applications = _read_stream(spark, data_dir, NEW_APPLICATIONS)
    folder = unique_folder_path(spark, "arrival-scores")
    return monitoring.score_stream(applications, model, [APPLICANT], folder).catch_up()


def stream_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running loss, accuracy and AUC for the external scores as labels arrive."""
    predictions = external_score_predictions(
        _read_stream(spark, data_dir, APPLICATIONS)
    )
    folder = unique_folder_path(spark, "running-metrics")
    return monitoring.running_metrics(predictions, ["score_name"], folder).catch_up()


def stream_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update missing-value counts and scaler statistics for continuous columns as applications arrive."""
    applications = _read_stream(spark, data_dir, APPLICATIONS)
    columns = get_columns_by_type(applications, "floating")
    folder = unique_folder_path(spark, "running-statistics")
    return monitoring.running_statistics(applications, columns, folder).catch_up()
