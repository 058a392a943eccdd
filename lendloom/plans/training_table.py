"""Preprocess the wide applicant table into a feature matrix and labels."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendloom.functions.scalars import array, quote, string_array
from lendloom.operators.projections import (
    get_columns_by_type,
    melt,
    one_hot_label,
    split_label,
    split_metadata,
)
from lendloom.plans.applicants import ApplicantFeatures, Tables, applicant_features
from lendloom.plans.schemas import APPLICANT, CREDIT, IDS, LOAN, TARGET, FileNames
from lendloom.session import run_concurrently
from lendloom.sources import files
from lendloom.sources.tables import write_table
from lendloom.stages.catalog import CATEGORICAL, CONTINUOUS, export_catalogs
from lendloom.stages.preprocessor import (
    DROPPED,
    STANDARD,
    Preprocessor,
    PreprocessorModel,
)

log = logging.getLogger(__name__)

PREPARED_FILE_NAMES = FileNames(
    "features", "labels", "catalog/continuous", "catalog/categorical"
)

# Categorical features whose codes are scaled to [0, 1], in matrix column order. All other text
# features are encoded without scaling.
SCALED_CODES = """
    name_type_suite name_income_type name_education_type name_family_status name_housing_type
    occupation_type weekday_appr_process_start hour_appr_process_start organization_type
    fondkapremont_mode housetype_mode wallsmaterial_mode name_contract_type_bavg
    weekday_appr_process_start_bavg name_cash_loan_purpose name_contract_status name_payment_type
    code_reject_reason name_type_suite_bavg name_client_type name_goods_category name_portfolio
    name_product_type channel_type name_seller_industry name_yield_group product_combination
    name_contract_status_ccavg status name_contract_status_cavg
""".split()

# Sentinel that distinguishes applicants with no previous applications from those whose mode is null.
NO_HISTORY = "NO_HISTORY"


@dataclass(frozen=True)
class TrainingTable:
    """The stored ``matrix`` of keys, label and features, and the fitted preprocessor that produced it."""

    matrix: DataFrame
    keys: Sequence[str]
    preprocessing: PreprocessorModel

    def packed(self) -> DataFrame:
        """Return the keys, one-hot labels and ``features`` array."""
        packed_df = pack_features(self.matrix, [*self.keys, TARGET], self.preprocessing)
        labelled_df = one_hot_label(packed_df, TARGET)
        return labelled_df.select(*labelled_df.drop("features").columns, "features")

    def cells(self) -> DataFrame:
        """Unpivot the matrix to one row per record and retained ``feature``, with ``kind`` and ``value``."""
        features = self.preprocessing.features()
        continuous = self.preprocessing.features(STANDARD)
        feature_kinds = (
            CONTINUOUS if feature in continuous else CATEGORICAL for feature in features
        )
        return melt(self.matrix, self.keys, map(quote, features), "DOUBLE").selectExpr(
            *self.keys,
            f"{string_array(features)}[position] AS feature",
            f"{string_array(feature_kinds)}[position] AS kind",
            "value",
        )


def pack_features(
    matrix: DataFrame, keys: Sequence[str], preprocessor: PreprocessorModel
) -> DataFrame:
    """Assemble all features into one array, with nulls at the positions of dropped features."""
    value_exprs = (
        "NULL" if rule.treatment == DROPPED else quote(rule.feature)
        for rule in preprocessor.rules
    )
    return matrix.selectExpr(*keys, f"{array(value_exprs, 'DOUBLE')} AS features")


def build_loan_preprocessor(
    wide_table: ApplicantFeatures,
    keys: Sequence[str] = (APPLICANT,),
    literal: bool = False,
) -> Preprocessor:
    """Build the preprocessor for either wide table layout; IDs and the label are passed through."""
    return Preprocessor(
        passthrough=(*keys, *IDS, TARGET),
        categorical=SCALED_CODES,
        keep_codes=get_columns_by_type(wide_table.frame, "text", SCALED_CODES),
        missing_labels=(
            {}
            if literal
            else dict.fromkeys(wide_table.packs["previous_texts"], NO_HISTORY)
        ),
    )


def fit_preprocessing(
    wide_table: ApplicantFeatures, path: str, literal: bool = False
) -> PreprocessorModel:
    """Fit the preprocessor on all labelled applicants and save it, overwriting any existing one."""
    with files.scratch_folder(wide_table.frame.sparkSession, "applicants") as temp_dir:
        model = build_loan_preprocessor(wide_table, literal=literal).fit(
            wide_table.write(f"{temp_dir}/wide").frame
        )
    model.save(path)
    return model


def prepare_applicants(
    wide_table: ApplicantFeatures, preprocessor: PreprocessorModel, path: str
) -> DataFrame:
    """Write the feature matrix for new applicants in the training layout, without refitting."""
    return write_table(
        preprocessor.transform(wide_table.frame.drop(TARGET, LOAN, CREDIT)), path
    )


def build_training_table(
    tables: Tables, folder: str, literal: bool = False
) -> TrainingTable:
    """Write the keyed matrix and labels as Parquet, with catalogs, reports and the fitted preprocessor."""
    wide_table = applicant_features(tables, literal, traced=True)
    return write_training_table(wide_table, (APPLICANT,), literal, folder, write_table)


def write_training_table(
    wide_table: ApplicantFeatures,
    keys: Sequence[str],
    literal: bool,
    folder: str,
    sink: Callable[[DataFrame, str], DataFrame],
    names: FileNames = PREPARED_FILE_NAMES,
) -> TrainingTable:
    """Preprocess a wide table built with ``traced=True`` and write it to ``<folder>/matrix``.

    The matrix is computed once and includes the label. The features and labels that ``sink`` writes
    are projections of it, so no further join is needed.
    """
    spark = wide_table.frame.sparkSession
    paths = FileNames(*(f"{folder}/{name}" for name in names))
    with files.scratch_folder(spark, "applicants") as temp_dir:
        wide_table = wide_table.write(f"{temp_dir}/wide")
        id_columns = [column for column in IDS if column in wide_table.frame.columns]
        metadata_df, raw_df = split_metadata(wide_table.frame, id_columns, keys)
        preprocessor = build_loan_preprocessor(wide_table, keys, literal).fit(raw_df)
        log.info(
            "dropped as sparse: %s",
            ", ".join(preprocessor.features(DROPPED)) or "nothing",
        )
        matrix, *_ = run_concurrently(
            spark,
            [
                lambda: write_table(preprocessor.transform(raw_df), f"{folder}/matrix"),
                lambda: write_table(metadata_df, f"{folder}/metadata"),
                lambda: export_catalogs(
                    preprocessor.catalog(spark), paths.continuous, paths.categorical
                ),
                lambda: write_table(
                    preprocessor.dropped(spark), f"{folder}/reports/dropped_columns"
                ),
                lambda: write_table(
                    wide_table.stage_shapes(), f"{folder}/reports/stage_shapes"
                ),
                lambda: preprocessor.save(f"{folder}/preprocessing"),
            ],
        )
    features, targets = split_label(matrix, TARGET, keys)
    labels = one_hot_label(targets, TARGET)
    write_tasks = [
        lambda: sink(features, paths.features),
        lambda: sink(labels, paths.labels),
    ]
    run_concurrently(spark, write_tasks)
    return TrainingTable(matrix, keys, preprocessor)
