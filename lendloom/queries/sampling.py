"""Queries that split, shuffle and subset the applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.operators import ordering, sampling
from lendloom.operators.sampling import SPLIT
from lendloom.plans.schemas import APPLICANT, APPLICATIONS, TARGET
from lendloom.plans.training import export_test_split
from lendloom.queries.inputs import read_cohorts
from lendloom.sources.files import unique_folder_path
from lendloom.sources.tables import read_table


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the training applicants by row number from the union of both cohorts."""
    train_df, combined_df = read_cohorts(spark, data_dir)
    columns = ["cohort", APPLICANT, TARGET]
    sort_keys = [F.col("cohort") != "train", APPLICANT]
    head_df = ordering.head_rows(
        combined_df.select(columns), train_df.count(), sort_keys
    )
    return head_df.select("row_no", *columns)


def train_val_test_split(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Randomly split applicants 64/16/20 with exact sizes and write the full test rows as CSV."""
    applications = read_table(spark, data_dir, APPLICATIONS)
    split_df = sampling.train_val_test_split(applications, [APPLICANT], seed=seed)
    export_test_split(split_df, unique_folder_path(spark, "split"))
    return split_df.select(APPLICANT, TARGET, SPLIT)


def approx_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Split applicants roughly 64/16/20, keeping assignments stable as applicants are added."""
    labels = read_table(spark, data_dir, APPLICATIONS).select(APPLICANT, TARGET)
    return sampling.stable_split(labels, [APPLICANT], seed=seed)


def shuffle_batches(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Assign the training applicants to batches of 250, reshuffling for each of three epochs."""
    keys = read_table(spark, data_dir, APPLICATIONS).select(APPLICANT)
    batches = sampling.shuffle_batches(keys, [APPLICANT], epochs=(1, 2, 3), seed=seed)
    return batches.select("epoch", APPLICANT, "row_no", "batch_id")
