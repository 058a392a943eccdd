"""Data quality and size reports on the source tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendloom.operators import profiling
from lendloom.operators.projections import get_columns_by_type
from lendloom.plans import validation
from lendloom.plans.schemas import (
    APPLICANT,
    BUREAU_BALANCE,
    HISTORY_TABLES,
    HOUR,
    INSTALLMENTS,
    NEW_APPLICATIONS,
    SOURCE_TABLES,
    TARGET,
)
from lendloom.queries.inputs import union_table_reports
from lendloom.sources.files import unique_folder_path
from lendloom.sources.tables import read_tables


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count and ratio for each column with missing values."""
    return union_table_reports(
        read_tables(spark, data_dir, SOURCE_TABLES), profiling.null_profile
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts for the categorical columns and the label."""

    def count_distinct_values(df: DataFrame) -> DataFrame:
        encoded_columns = [column for column in (HOUR, TARGET) if column in df.columns]
        return profiling.distinct_counts(
            df, get_columns_by_type(df, "text") + encoded_columns
        )

    table_names = [name for name in SOURCE_TABLES if name != INSTALLMENTS]
    return union_table_reports(
        read_tables(spark, data_dir, table_names), count_distinct_values
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish categorical columns from measures."""
    return union_table_reports(
        read_tables(spark, data_dir, SOURCE_TABLES), profiling.approx_distinct_counts
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed applicant keys (e.g. dealer accounts) with at least 0.1% of a history table's rows."""
    tables = read_tables(
        spark, data_dir, [name for name in HISTORY_TABLES if name != BUREAU_BALANCE]
    )
    return union_table_reports(
        tables, partial(profiling.approx_heavy_keys, key=APPLICANT)
    )


def validate_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feature job's inputs, write failing rows and return failure counts per check."""
    tables = read_tables(spark, data_dir, [*SOURCE_TABLES, NEW_APPLICATIONS])
    return validation.validate_source_tables(
        tables, unique_folder_path(spark, "failing-rows")
    )
