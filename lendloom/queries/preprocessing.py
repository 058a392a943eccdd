"""Individual preprocessing steps, fitted on the training applicants."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendloom.functions.scalars import MISSING_LABEL
from lendloom.operators import projections
from lendloom.operators.projections import get_columns_by_type, pack_columns, stack
from lendloom.plans.schemas import (
    APPLICANT,
    APPLICATIONS,
    BUREAU,
    CARDS,
    LOAN,
    NEW_APPLICATIONS,
    PREVIOUS,
    ROW_ORD,
    TARGET,
)
from lendloom.plans.training import infer_applicant_roles
from lendloom.plans.training_table import SCALED_CODES
from lendloom.queries.inputs import read_cohorts
from lendloom.session import run_concurrently
from lendloom.sources.files import unique_folder_path
from lendloom.sources.tables import read_table, read_tables, write_table
from lendloom.stages import vocabulary
from lendloom.stages.encoding import LabelEncoder, LabelEncoderModel
from lendloom.stages.scaling import MinMaxScaler, StandardScaler
from lendloom.stages.sparse import SparseColumnDropper


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the string columns of both cohorts using a saved and reloaded encoder."""
    train_df, combined_df = read_cohorts(spark, data_dir)
    path = unique_folder_path(spark, "labels")
    LabelEncoder().fit(train_df).save(path)
    string_df = projections.select_by_type(
        combined_df, "text", keep=["cohort", APPLICANT]
    )
    return LabelEncoderModel.load(path).transform(string_df)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the continuous application columns of both cohorts."""
    train_df, combined_df = read_cohorts(spark, data_dir)
    columns = get_columns_by_type(train_df, "floating")
    scaler = StandardScaler(columns).fit(train_df)
    scaler.save(unique_folder_path(spark, "standard-scaler"))
    scaled_df = scaler.transform(combined_df.selectExpr("cohort", APPLICANT, *columns))
    return pack_columns(scaled_df, {"scaled_values": columns})


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the category codes of both cohorts, mapping the training range to [0, 1]."""
    train_df, combined_df = read_cohorts(spark, data_dir)
    columns = [
        c for c in infer_applicant_roles(train_df).categorical if c in SCALED_CODES
    ]
    encoder = LabelEncoder().fit(train_df.select(columns))
    scaler = MinMaxScaler(columns).fit(encoder.transform(train_df.select(columns)))
    output_dir = unique_folder_path(spark, "minmax-scaler")
    encoder.save(f"{output_dir}/labels")
    scaler.save(f"{output_dir}/ranges")
    return scaler.transform(
        encoder.transform(combined_df.select("cohort", APPLICANT, *columns))
    )


def vocabulary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the new applicants' categorical values to their training vocabulary indexes."""
    train_df, new_df = read_tables(
        spark, data_dir, [APPLICATIONS, NEW_APPLICATIONS]
    ).values()
    encoder = LabelEncoder(infer_applicant_roles(train_df).categorical).fit(train_df)
    encoder.save(unique_folder_path(spark, "vocabularies"))
    return vocabulary.vocabulary_lookup(new_df, [APPLICANT], encoder.vocabulary)


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three tables without their mostly null columns and return a per-column report."""
    tables = read_tables(spark, data_dir, [APPLICATIONS, PREVIOUS, BUREAU])
    output_dir = unique_folder_path(spark, "dense-tables")

    def prune_and_write(name: str) -> DataFrame:
        model = SparseColumnDropper().fit(tables[name])
        model.save(f"{output_dir}/kept_columns/{name}")
        write_table(model.transform(tables[name]), f"{output_dir}/{name}.parquet")
        return model.report(spark)

    reports = run_concurrently(
        spark, (partial(prune_and_write, name) for name in tables)
    )
    return stack(dict(zip(tables, reports)), "table_name")


def one_hot_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write features and one-hot labels as two keyed tables, and return the labels."""
    applications = read_table(spark, data_dir, APPLICATIONS)
    features, labels = projections.split_label(applications, TARGET, [APPLICANT])
    output_dir = unique_folder_path(spark, "one-hot")
    encoded_labels, _ = run_concurrently(
        spark,
        [
            partial(
                write_table,
                projections.one_hot_label(labels, TARGET),
                f"{output_dir}/labels",
            ),
            partial(write_table, features, f"{output_dir}/features"),
        ],
    )
    return encoded_labels


def split_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's label without the feature columns."""
    applications = read_table(spark, data_dir, APPLICATIONS)
    _, labels = projections.split_label(applications, TARGET, [APPLICANT])
    return labels


def split_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the card snapshot IDs and return the remaining columns, both keyed by ``row_ord``."""
    cards = projections.nan_to_null(read_table(spark, data_dir, CARDS))
    metadata, features = projections.split_metadata(
        cards, [APPLICANT, LOAN], keys=[ROW_ORD]
    )
    write_table(metadata, unique_folder_path(spark, "card-ids"))
    return features


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ID and string columns of all previous applications."""
    previous = read_table(spark, data_dir, PREVIOUS)
    return projections.select_by_type(previous, "text", keep=[LOAN, APPLICANT])


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the bureau table with 'NULL' for strings and 0 for numbers."""
    bureau = read_table(spark, data_dir, BUREAU)
    return projections.fill_nulls(projections.fill_nulls(bureau, MISSING_LABEL), 0)
