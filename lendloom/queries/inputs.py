"""Shared query inputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendloom.functions.scalars import present, string_array
from lendloom.operators.metrics import SCORE
from lendloom.operators.projections import melt, stack
from lendloom.plans.applicants import Tables
from lendloom.plans.schemas import APPLICATIONS, NEW_APPLICATIONS, TARGET
from lendloom.sources.tables import read_tables

ARCHIVES = "source_archives"
EXPORTS = "export_files"

# Third-party credit scores from 0 to 1; higher means lower risk.
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")


def read_cohorts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the training applicants, and all applicants tagged by ``cohort`` ('train' or 'new')."""
    train_df, new_df = read_tables(
        spark, data_dir, [APPLICATIONS, NEW_APPLICATIONS]
    ).values()
    return train_df, stack({"train": train_df, "new": new_df}, "cohort")


def union_table_reports(
    tables: Tables, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results with a ``table_name`` column."""
    return stack({name: report_fn(df) for name, df in tables.items()}, "table_name")


def external_score_predictions(applications: DataFrame) -> DataFrame:
    """Convert each external score to a ``probability`` of default, or null if it is missing."""
    return melt(
        applications, [TARGET], map(present, EXTERNAL_SCORES), "DOUBLE"
    ).selectExpr(
        f"{string_array(EXTERNAL_SCORES)}[position] AS score_name",
        TARGET,
        f"CASE WHEN value > 1 THEN 0D WHEN value < 0 THEN 1D ELSE 1 - value END AS {SCORE}",
    )
