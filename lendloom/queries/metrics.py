"""Evaluation metrics for the three external credit scores as predictors of default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendloom.functions.scalars import string_array
from lendloom.operators import metrics
from lendloom.plans.schemas import APPLICATIONS
from lendloom.queries.inputs import EXTERNAL_SCORES, external_score_predictions
from lendloom.sources.tables import read_table

_GROUP_KEYS = ["score_name"]


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    # Add a null row per score so it is reported even for empty input. Metrics ignore these rows.
    placeholders = spark.sql(
        f"SELECT explode({string_array(EXTERNAL_SCORES)}) AS score_name"
    )
    predictions = external_score_predictions(read_table(spark, data_dir, APPLICATIONS))
    return predictions.unionByName(placeholders, allowMissingColumns=True)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's cross-entropy against the observed defaults."""
    return metrics.log_loss(_load_predictions(spark, data_dir), _GROUP_KEYS)


def binary_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's accuracy at a threshold of 0.5."""
    return metrics.binary_accuracy(_load_predictions(spark, data_dir), _GROUP_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's confusion matrix at 200 thresholds, for choosing a cut-off."""
    return metrics.roc_curve(_load_predictions(spark, data_dir), _GROUP_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each score's ROC AUC using 200 thresholds."""
    return metrics.roc_auc(_load_predictions(spark, data_dir), _GROUP_KEYS)


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's exact ROC AUC, using every distinct value as a threshold."""
    return metrics.roc_auc_exact(_load_predictions(spark, data_dir), _GROUP_KEYS)
