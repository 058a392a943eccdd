"""Training jobs. Each writes ``checkpoints``, ``history`` and ``model`` to its output folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.functions.scalars import array, quote
from lendloom.model.inputs import ColumnRoles
from lendloom.model.network import NetworkModel
from lendloom.model.recipe import TrainingConfig
from lendloom.model.training import NetworkClassifier
from lendloom.operators.joins import join_labels
from lendloom.operators.metrics import SCORE
from lendloom.operators.projections import cast_int, get_columns_by_type
from lendloom.operators.sampling import SPLIT, TEST, TRAIN, VAL, train_val_test_split
from lendloom.plans import exports
from lendloom.plans.prepared_files import prepare_training_files
from lendloom.plans.schemas import APPLICANT, HOUR, TARGET, FileNames
from lendloom.plans.training_table import PREPARED_FILE_NAMES
from lendloom.session import run_concurrently
from lendloom.sources.csv_files import read_csv_export, sink_csv
from lendloom.sources.delivery_store import POSITION_COLUMNS
from lendloom.sources.tables import create_small_dataframe, write_table
from lendloom.stages.catalog import KINDS, read_catalogs

# Maximum absolute score difference allowed between a reloaded model and the in-memory model.
RELOAD_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TrainingResult:
    """A trained network and its input dataset, including the ``split`` column."""

    model: NetworkModel
    rows: DataFrame
    keys: Sequence[str]

    def scores(self) -> DataFrame:
        return self.model.transform(self.rows).select(*self.keys, SPLIT, TARGET, SCORE)

    def scores_with_features(self) -> DataFrame:
        """Return ``scores`` with the remaining columns, which must be numeric, in a ``features`` array."""
        non_feature_columns = [*self.keys, SPLIT, TARGET]
        features_expr = array(
            map(quote, self.rows.drop(*non_feature_columns).columns), "DOUBLE"
        )
        scored_df = self.model.transform(
            self.rows.withColumn("_features", F.expr(features_expr))
        )
        return scored_df.selectExpr(
            *non_feature_columns, "_features AS features", SCORE
        )


def infer_applicant_roles(df: DataFrame) -> ColumnRoles:
    """Treat text and hour columns as categorical and other numerics, except key and label, as continuous."""
    text_columns = get_columns_by_type(df, "text", [SPLIT])
    categorical = [
        column for column in df.columns if column in text_columns or column == HOUR
    ]
    continuous = get_columns_by_type(df, "numeric", [APPLICANT, TARGET, HOUR])
    return ColumnRoles([APPLICANT], TARGET, continuous, categorical)


def save_run(spark: SparkSession, model: NetworkModel, folder: str) -> None:
    """Write ``model`` and ``history`` into the folder."""
    run_concurrently(
        spark,
        [
            lambda: model.save(f"{folder}/model"),
            lambda: write_table(model.training_history(spark), f"{folder}/history"),
        ],
    )


def export_test_split(df: DataFrame, folder: str) -> None:
    """Overwrite ``<folder>/test`` with the full rows of the test split as CSV."""
    sink_csv(df.filter(F.col(SPLIT) == TEST).drop(SPLIT), f"{folder}/test")


def train_on_applications(
    applications: DataFrame,
    folder: str,
    config: TrainingConfig = TrainingConfig(),
    resume: bool = False,
    pause_after: int | None = None,
) -> TrainingResult:
    """Train on the application columns only. A paused run writes only its checkpoint."""
    split_df = train_val_test_split(applications, [APPLICANT], seed=config.seed)
    roles = infer_applicant_roles(split_df)
    classifier = NetworkClassifier(
        roles, f"{folder}/checkpoints", config, resume=resume, pause_after=pause_after
    )
    model = classifier.fit(split_df)
    if pause_after is None:
        save_run(split_df.sparkSession, model, folder)
    return TrainingResult(model, split_df, roles.keys)


def compare_hyperparameters(
    applications: DataFrame, folder: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Grid search activations and regularizers, and save the model with the lowest validation log loss."""
    spark = applications.sparkSession
    split_df = train_val_test_split(applications, [APPLICANT], seed=config.seed)
    penalties = {"l2": config.l2, "none": 0.0}
    param_grid = list(product(("relu", "sigmoid"), penalties))
    configs = {
        f"{a}-{r}": replace(config, activation=a, l2=penalties[r])
        for a, r in param_grid
    }
    classifier = NetworkClassifier(
        infer_applicant_roles(split_df), f"{folder}/checkpoints", config
    )
    models = dict(zip(param_grid, classifier.fit_variants(split_df, configs).values()))

    val_metrics = {
        params: model.last_measurement(VAL) for params, model in models.items()
    }
    best_params = min(
        param_grid, key=lambda params: (val_metrics[params].log_loss, params)
    )
    save_run(spark, models[best_params], folder)
    n_train = models[best_params].last_measurement(TRAIN).n_rows
    report_rows = [
        (
            *params,
            n_train,
            metrics.n_rows,
            metrics.epoch,
            metrics.log_loss,
            metrics.auc,
            params == best_params,
        )
        for params, metrics in val_metrics.items()
    ]
    return create_small_dataframe(
        spark,
        report_rows,
        "activation string, regularizer string, n_train bigint, n_val bigint, epochs_run int, "
        "val_log_loss double, val_auc double, is_best boolean",
    )


def continue_training(
    base_model: NetworkModel,
    applications: DataFrame,
    folder: str,
    epochs: int = 5,
    resume: bool = False,
) -> NetworkModel:
    """Continue training a saved network on all rows, save it and verify that reloaded scores match."""
    spark = applications.sparkSession
    features = list(base_model.inputs.scalings), list(
        base_model.inputs.vocabulary.sizes
    )
    classifier = NetworkClassifier(
        ColumnRoles([APPLICANT], TARGET, *features),
        f"{folder}/checkpoints",
        replace(base_model.recipe, max_epochs=epochs),
        resume=resume,
        start_from=base_model,
    )
    model = classifier.fit(applications.withColumn(SPLIT, F.lit(TRAIN)))
    save_run(spark, model, folder)
    scored_df = model.transform(applications).withColumnRenamed(SCORE, "before")
    rescored_df = NetworkModel.load(f"{folder}/model").transform(scored_df)
    (max_score_diff,) = rescored_df.selectExpr(f"max(abs({SCORE} - before))").first()
    if not max_score_diff <= RELOAD_TOLERANCE:
        raise RuntimeError(
            f"the reloaded model's scores differ by up to {max_score_diff}"
        )
    return model


def train_from_exports(
    files: DataFrame,
    folder: str,
    config: TrainingConfig = TrainingConfig(),
    resume: bool = False,
    names: FileNames = exports.EXPORT_FILE_NAMES,
) -> TrainingResult:
    """Train on CSV exports that have no join key, using the features listed in their catalogs.

    A feature in both catalogs is truncated to an integer and used as both continuous and categorical.
    Unlabelled records are excluded and listed in ``<folder>/unlabelled``.
    """
    continuous, categorical = exports.get_catalog_features(files, names)
    loaded_df = exports.load_training_files(files, continuous, categorical, names)
    records = write_table(loaded_df, f"{folder}/records")
    unlabelled_df = records.filter(F.col(TARGET).isNull()).select(*exports.RECORD_KEYS)
    write_table(unlabelled_df, f"{folder}/unlabelled")
    roles = ColumnRoles(
        exports.RECORD_KEYS, TARGET, continuous, categorical, standardize=False
    )
    return _train_on_matrix(
        records.filter(F.col(TARGET).isNotNull()), roles, folder, config, resume
    )


def train_from_prepared(
    spark: SparkSession,
    prepared_dir: str,
    folder: str,
    config: TrainingConfig = TrainingConfig(),
    resume: bool = False,
    names: FileNames = PREPARED_FILE_NAMES,
    truncate_codes: bool = False,
) -> TrainingResult:
    """Train on the four CSV files that ``prepare_training_files`` wrote to ``prepared_dir``.

    Each distinct scaled code is a category. ``truncate_codes`` truncates the codes to integers as in
    ``train_from_exports``, which collapses all but the last category of a scaled column into one.
    """
    keys = [*POSITION_COLUMNS, APPLICANT]
    paths = FileNames(*(f"{prepared_dir}/{name}" for name in names))

    def read_prepared_csv(path: str, columns: Sequence[str]) -> DataFrame:
        fields = [
            *(f"{key} bigint" for key in keys),
            *(f"{quote(c)} double" for c in columns),
        ]
        return read_csv_export(spark, path, ", ".join(fields))

    feature_kinds = read_catalogs(spark, paths.continuous, paths.categorical)
    continuous, categorical = (
        [f for f in feature_kinds if feature_kinds[f] == kind] for kind in KINDS
    )
    features = cast_int(
        read_prepared_csv(paths.features, list(feature_kinds)),
        categorical if truncate_codes else [],
    )
    labels = read_prepared_csv(paths.labels, ["label_0", "label_1"])
    targets = labels.selectExpr(*keys, f"bigint(label_1) AS {TARGET}")
    records = write_table(join_labels(features, targets, keys), f"{folder}/records")
    roles = ColumnRoles(keys, TARGET, continuous, categorical, standardize=False)
    return _train_on_matrix(records, roles, folder, config, resume)


def train_from_archives(
    archives: DataFrame,
    folder: str,
    config: TrainingConfig = TrainingConfig(),
    names: FileNames = PREPARED_FILE_NAMES,
) -> TrainingResult:
    """Run the original workflow end to end: write training files in the literal layout to
    ``<folder>/prepared``, then train on those files only, with truncated category codes.
    """
    spark = archives.sparkSession
    prepared_dir = f"{folder}/prepared"
    prepare_training_files(archives, prepared_dir, names=names)
    return train_from_prepared(
        spark, prepared_dir, folder, config, names=names, truncate_codes=True
    )


def _train_on_matrix(
    matrix: DataFrame,
    roles: ColumnRoles,
    folder: str,
    config: TrainingConfig,
    resume: bool,
) -> TrainingResult:
    split_df = train_val_test_split(matrix, roles.keys, seed=config.seed)
    export_test_split(split_df, folder)
    model = NetworkClassifier(
        roles, f"{folder}/checkpoints", config, resume=resume
    ).fit(split_df)
    save_run(split_df.sparkSession, model, folder)
    return TrainingResult(model, split_df, roles.keys)
