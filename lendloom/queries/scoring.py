"""Scoring and evaluation queries for the network saved in the model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendloom.model import embeddings
from lendloom.model.network import NetworkModel
from lendloom.model.tables import INPUTS
from lendloom.operators import metrics
from lendloom.operators.projections import get_columns_by_type
from lendloom.plans.schemas import APPLICANT, APPLICATIONS, NEW_APPLICATIONS
from lendloom.queries.inputs import read_cohorts
from lendloom.sources.files import unique_folder_path
from lendloom.sources.tables import read_table, read_tables, write_table


def embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each new applicant's saved embeddings, using zeros for unknown categories."""
    new_applications, model_inputs = read_tables(
        spark, data_dir, [NEW_APPLICATIONS, INPUTS]
    ).values()
    return embeddings.embedding_lookup(new_applications, [APPLICANT], model_inputs)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the dense input vector for each labelled applicant."""
    applications, model_inputs = read_tables(
        spark, data_dir, [APPLICATIONS, INPUTS]
    ).values()
    return embeddings.assemble_features(applications, [APPLICANT], model_inputs)


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the probability of default for all training and new applicants."""
    _, all_applications = read_cohorts(spark, data_dir)
    scored = NetworkModel.from_folder(spark, data_dir).transform(all_applications)
    scores = scored.select("cohort", APPLICANT, metrics.SCORE, "prediction")
    return write_table(scores, unique_folder_path(spark, "scores"))


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss, accuracy and AUC on all labelled applicants, as defined during training."""
    model = NetworkModel.from_folder(spark, data_dir)
    evaluation = model.evaluate(read_table(spark, data_dir, APPLICATIONS))
    return evaluation.select("n_rows", "log_loss", "penalty", "loss", "accuracy", "auc")


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss, accuracy and AUC for each category of each string column."""
    applications = read_table(spark, data_dir, APPLICATIONS)
    scored = NetworkModel.from_folder(spark, data_dir).transform(applications)
    return metrics.segment_metrics(scored, get_columns_by_type(applications, "text"))
