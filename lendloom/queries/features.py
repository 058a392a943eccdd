"""Queries for the wide applicant table and the feature matrix derived from it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendloom.operators import profiling
from lendloom.operators.projections import pack_columns, stack
from lendloom.plans import applicants
from lendloom.plans import training_table as matrix
from lendloom.plans.feature_stores import ApplicantStore
from lendloom.plans.schemas import (
    APPLICANT,
    HOUR,
    IDS,
    NEW_APPLICATIONS,
    SOURCE_TABLES,
    TARGET,
)
from lendloom.session import run_concurrently
from lendloom.sources.files import unique_folder_path, scratch_folder
from lendloom.sources.tables import read_tables
from lendloom.stages import catalog
from lendloom.stages.preprocessor import PreprocessorModel


def applicant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the six credit history tables into one wide row per applicant."""
    wide_table = applicants.applicant_features(
        read_tables(spark, data_dir, SOURCE_TABLES)
    )
    return wide_table.write(unique_folder_path(spark, "applicant-features")).packed()


def applicant_features_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table in the literal layout: averaged IDs, encoded modes, status by mean credit ID."""
    wide_table = applicants.applicant_features(
        read_tables(spark, data_dir, SOURCE_TABLES), literal=True
    )
    return wide_table.write(
        unique_folder_path(spark, "applicant-features-literal")
    ).packed()


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for every input table and for the wide table after each stage."""
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    stage_shapes = applicants.applicant_features(tables, traced=True).stage_shapes()
    return profiling.table_shapes(tables, "stage_name").unionByName(stage_shapes)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encoded, imputed and scaled feature matrix with one-hot labels."""
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    return matrix.build_training_table(
        tables, unique_folder_path(spark, "training-table")
    ).packed()


def training_table_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix and labels in the literal layout."""
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    folder = unique_folder_path(spark, "training-table-literal")
    return matrix.build_training_table(tables, folder, literal=True).packed()


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and kind of every retained feature in the corrected and literal layouts."""
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    folder = unique_folder_path(spark, "feature-catalog")

    def build_catalog(layout: str) -> DataFrame:
        wide_table = applicants.applicant_features(tables, literal=layout == "literal")
        catalog_df = catalog.infer_feature_catalog(
            wide_table.frame.drop(TARGET, *IDS), declared=[HOUR]
        )
        catalog.export_catalogs(
            catalog_df, *(f"{folder}/{layout}/{kind}" for kind in catalog.KINDS)
        )
        return catalog_df

    layouts = ("corrected", "literal")
    catalogs = run_concurrently(
        spark, (partial(build_catalog, layout) for layout in layouts)
    )
    return stack(dict(zip(layouts, catalogs)), "layout")


def fit_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the preprocessor, then describe how it transforms each feature."""
    wide_table = applicants.applicant_features(
        read_tables(spark, data_dir, SOURCE_TABLES)
    )
    path = unique_folder_path(spark, "preprocessing")
    matrix.fit_preprocessing(wide_table, path)
    return PreprocessorModel.load(path).describe(spark)


def transform_new_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform unlabelled applicants with the saved preprocessor fitted on labelled applicants."""
    tables = read_tables(spark, data_dir, [*SOURCE_TABLES, NEW_APPLICATIONS])
    folder = unique_folder_path(spark, "new-applicants")
    with scratch_folder(spark, "histories") as temp_dir:
        labelled_features, new_features = applicants.build_labelled_and_new_features(
            tables, f"{temp_dir}/histories"
        )
        matrix.fit_preprocessing(labelled_features, f"{folder}/preprocessing")
        preprocessor = PreprocessorModel.load(f"{folder}/preprocessing")
        transformed_df = matrix.prepare_applicants(
            new_features, preprocessor, f"{folder}/features"
        )
    return matrix.pack_features(transformed_df, [APPLICANT], preprocessor)


def upsert_new_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new applicants into the stored wide table and return the result."""
    tables = read_tables(spark, data_dir, [*SOURCE_TABLES, NEW_APPLICATIONS])
    store = ApplicantStore(spark, unique_folder_path(spark, "applicant-store"))
    with scratch_folder(spark, "histories") as temp_dir:
        labelled_features, new_features = applicants.build_labelled_and_new_features(
            tables, f"{temp_dir}/histories"
        )
        store.load(labelled_features.frame, "labelled")
        store.merge(new_features.frame, "new")
    return pack_columns(store.read(), labelled_features.packs)
