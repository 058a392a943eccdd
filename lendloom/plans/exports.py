"""Read and validate training exports, given as rows of ``export_id``, ``file_name`` and ``file_text``.

An export contains a feature file, a label file aligned with it by row position (there is no join key),
and two catalogs that list the continuous and categorical features with their column positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.functions import csv_syntax as csv
from lendloom.functions.scalars import alias_expressions, text
from lendloom.operators.joins import join_labels
from lendloom.operators.projections import cast_int
from lendloom.operators.sampling import SPLIT
from lendloom.plans.schemas import ROW_ORD, TARGET, FileNames
from lendloom.sources.csv_text import extract_named_fields, read_text_blocks
from lendloom.sources.tables import MAX_COLUMNS, collect_bounded

EXPORT_ID = "export_id"
FILE_KEYS = (EXPORT_ID, "file_name")
RECORD_KEYS = (EXPORT_ID, ROW_ORD)

EXPORT_FILE_NAMES = FileNames(
    "features.csv", "labels.csv", "continuous.csv", "categorical.csv"
)

# Headers of the positive class (loan default) in the label file and of an accidentally exported row index.
POSITIVE_COLUMN = "1"
INDEX_COLUMN = "Unnamed: 0"

# Features included in the standard export.
CATEGORICAL_FEATURES = (
    "name_contract_type",
    "flag_own_car",
    "emergencystate_mode",
    "name_education_type",
    "occupation_type",
)
CONTINUOUS_FEATURES = (
    "amt_income_total",
    "amt_credit",
    "days_birth",
    "ext_source_2",
    "ext_source_3",
    "annuity_length",
    "prev_app_count",
    "total_prev_loan_amt",
)


def read_file_blocks(
    files: DataFrame, *names: str, name_blanks: bool = False
) -> DataFrame:
    """Read the record blocks of all files that match one of the given names."""
    return read_text_blocks(
        files.filter(F.col("file_name").isin(*names)), FILE_KEYS, name_blanks
    )


def _exclude_index_columns(header_expr: str) -> str:
    return f"filter({header_expr}, h -> h NOT IN ('', '{INDEX_COLUMN}'))"


def read_numeric_columns(
    files: DataFrame, file_name: str, columns: Sequence[str]
) -> DataFrame:
    """Read columns from the matching files by normalized header; non-numeric values become null."""
    normalized = f"transform({_exclude_index_columns('header')}, h -> {csv.normalize_column_name('h')})"
    error_message = f"concat('cleaned column names collide in ', file_name, ' of export ', {EXPORT_ID})"
    # Apply the assertion as a filter so it runs on every file's first block regardless of column pruning.
    assert_unique = f"assert_true(size(array_distinct({normalized})) = size({normalized}), {error_message})"
    blocks = (
        read_file_blocks(files, file_name)
        .filter(f"first_row > 0 OR {assert_unique} IS NULL")
        .withColumn(
            "header",
            F.expr(f"transform(header, h -> {csv.normalize_column_name('h')})"),
        )
    )
    value_exprs = {
        column: csv.to_number(f"values[{i}]") for i, column in enumerate(columns)
    }
    return extract_named_fields(blocks, columns).selectExpr(
        *RECORD_KEYS, *alias_expressions(value_exprs)
    )


def read_labels(files: DataFrame, names: FileNames = EXPORT_FILE_NAMES) -> DataFrame:
    """Read the ``target`` for each row position of every label file."""
    labels = read_numeric_columns(files, names.labels, [POSITIVE_COLUMN])
    # Hint a sort-merge join, or Spark would estimate size from the compressed files and broadcast the labels.
    return cast_int(labels.withColumnRenamed(POSITIVE_COLUMN, TARGET), [TARGET]).hint(
        "merge"
    )


def load_training_files(
    files: DataFrame,
    continuous: Sequence[str] = CONTINUOUS_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    names: FileNames = EXPORT_FILE_NAMES,
) -> DataFrame:
    """Load feature records, truncate categoricals to integers and join ``target`` by row position.

    The job fails if two columns of a file have the same name after normalization.
    """
    features = read_numeric_columns(
        files, names.features, list(dict.fromkeys([*categorical, *continuous]))
    )
    return join_labels(
        cast_int(features, categorical), read_labels(files, names), RECORD_KEYS
    )


def _read_catalog_entries(files: DataFrame, names: FileNames) -> DataFrame:
    blocks = read_file_blocks(files, names.continuous, names.categorical)
    entries = extract_named_fields(blocks, ["feature", "column_index"])
    return entries.selectExpr(
        *FILE_KEYS, "values[0] AS feature", "values[1] AS column_index"
    )


def get_catalog_features(
    files: DataFrame, names: FileNames = EXPORT_FILE_NAMES
) -> tuple[list[str], list[str]]:
    """Return the continuous and categorical features across all catalogs. A feature may be both."""
    feature_expr = f"{csv.normalize_column_name('feature')} AS feature"
    entries = (
        _read_catalog_entries(files, names)
        .selectExpr("file_name", feature_expr)
        .distinct()
    )
    features_by_file = {names.continuous: [], names.categorical: []}
    for file_name, feature in collect_bounded(entries, MAX_COLUMNS, "listed features"):
        if feature not in (None, TARGET, SPLIT, *RECORD_KEYS):
            features_by_file[file_name].append(feature)
    return sorted(features_by_file[names.continuous]), sorted(
        features_by_file[names.categorical]
    )


def _get_counts_and_layouts(files: DataFrame, names: FileNames) -> DataFrame:
    """Return each export's row counts (``n_features``, ``n_labels``) and feature columns (``layout``)."""
    is_feature_file, is_label_file = (
        f"file_name = {text(n)}" for n in (names.features, names.labels)
    )
    layout_expr = (
        f"transform({_exclude_index_columns('header')}, h -> replace(h, ' ', '_'))"
    )
    return (
        read_text_blocks(files, FILE_KEYS, name_blanks=False)
        .groupBy(EXPORT_ID)
        .agg(
            F.expr(f"sum(IF({is_feature_file}, size(records), 0)) AS n_features"),
            F.expr(f"sum(IF({is_label_file}, size(records), 0)) AS n_labels"),
            F.expr(f"max(IF({is_feature_file}, {layout_expr}, array())) AS layout"),
        )
    )


def validate_training_files(
    files: DataFrame, names: FileNames = EXPORT_FILE_NAMES
) -> DataFrame:
    """Check per export that label and feature row counts match and the catalogs match the columns.

    Columns are matched to catalog entries by grouping, first on name and position, then on name alone.
    """
    columns_df = (
        _get_counts_and_layouts(files, names)
        .selectExpr(
            EXPORT_ID,
            "n_features",
            "n_labels",
            "posexplode_outer(layout) AS (at, feature)",
        )
        .selectExpr("* EXCEPT (at)", "string(at) AS position", "at >= 0 AS is_column")
    )
    # Normalize positions so '5' and '+5' match; non-integer values are left unchanged.
    position_expr = (
        f"coalesce(string({csv.to_integer('column_index')}), column_index) AS position"
    )
    entries = _read_catalog_entries(files, names)
    entries = entries.selectExpr(
        EXPORT_ID, "feature", position_expr, "true AS is_entry"
    )
    count_aggs = [F.max(column).alias(column) for column in ("n_features", "n_labels")]
    is_valid = (
        "n_features > 0 AND n_features = n_labels AND n_misplaced + n_unlisted = 0"
    )
    return (
        columns_df.unionByName(entries, allowMissingColumns=True)
        .groupBy(EXPORT_ID, "feature", "position")
        .agg(
            *count_aggs,
            F.max("is_column").alias("is_column"),
            F.max("is_entry").alias("is_entry"),
        )
        .groupBy(EXPORT_ID, "feature")
        .agg(
            *count_aggs,
            F.expr("count_if(is_entry AND is_column IS NULL) AS n_misplaced"),
            F.expr("IF(count(is_entry) = 0, count(is_column), 0) AS n_unlisted"),
        )
        .groupBy(EXPORT_ID)
        .agg(
            *count_aggs,
            *(F.sum(column).alias(column) for column in ("n_misplaced", "n_unlisted")),
        )
        .withColumn("is_valid", F.expr(is_valid))
    )
