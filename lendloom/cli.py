"""CLI entry point: ``python -m lendloom <job> ...``, or the same arguments to ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lendloom.model.recipe import TrainingConfig
from lendloom.plans import (
    default_risk,
    exports,
    prepared_files,
    training,
    training_table,
    validation,
)
from lendloom.plans.schemas import (
    HISTORY_TABLES,
    NEW_APPLICATIONS,
    SOURCE_TABLES,
    FileNames,
)
from lendloom.session import get_spark_session
from lendloom.sources.deliveries import BUNDLE_NAME
from lendloom.sources.folders import read_archive_folder, read_export_folder
from lendloom.sources.tables import read_tables, write_table

REPORT_ROWS = 100

_TABLES_HELP = "folder with the loan tables as <name>.parquet"
_FILES_HELP = "folder of {} files, or a table of them whose path ends in .parquet"
_RECIPE_OPTIONS = {
    "activation": str,
    "l2": float,
    "learning_rate": float,
    "batch_size": int,
    "max_epochs": int,
    "max_embedding_width": int,
    "shards": int,
    "max_values": int,
    "seed": int,
}


def _run_prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn zipped CSV deliveries into feature, label and catalog files."""
    prepare_declared = prepared_files.prepare_training_files
    prepare = (
        prepared_files.prepare_from_inferred_columns
        if args.infer_columns
        else prepare_declared
    )
    result = prepare(
        _load_files(spark, args.source, read_archive_folder),
        args.output,
        literal=args.layout == "literal",
        bundle_name=args.bundle_name,
        names=_file_names_from_options(args),
    )
    return result.preprocessing.dropped(spark)


def _run_train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the classifier on the files that 'prepare' wrote."""
    settings = (
        _recipe_from_options(args),
        args.resume,
        _file_names_from_options(args),
        args.truncate_codes,
    )
    result = training.train_from_prepared(spark, args.source, args.output, *settings)
    return result.model.training_history(spark)


def _run_train_exports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the classifier on keyless feature, label and catalog files."""
    files_df = _load_files(spark, args.source, read_export_folder)
    settings = _recipe_from_options(args), args.resume, _file_names_from_options(args)
    result = training.train_from_exports(files_df, args.output, *settings)
    return result.model.training_history(spark)


def _run_check_exports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the keyless exports whose labels or catalogs do not fit their features."""
    files_df = _load_files(spark, args.source, read_export_folder)
    report_df = exports.validate_training_files(
        files_df, _file_names_from_options(args)
    )
    return write_table(report_df, f"{args.output}/export_report").filter("NOT is_valid")


def _run_check_tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write and count the rows of the loan tables that break the feature job's assumptions."""
    tables = read_tables(spark, args.source, [*SOURCE_TABLES, NEW_APPLICATIONS])
    return validation.validate_source_tables(tables, f"{args.output}/failing_rows")


def _run_matrix(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn the loan tables into a scaled feature matrix with labels."""
    tables = read_tables(spark, args.source, SOURCE_TABLES)
    result = training_table.build_training_table(
        tables, args.output, args.layout == "literal"
    )
    return result.preprocessing.dropped(spark)


def _run_fit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, evaluate and save the default model straight from the loan tables."""
    tables = read_tables(spark, args.source, SOURCE_TABLES)
    default_risk.train_default_risk(
        tables, args.output, _recipe_from_options(args), args.resume
    )
    return spark.read.parquet(f"{args.output}/test_metrics")


def _run_score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score new applicants with the model that 'fit' saved."""
    tables = read_tables(spark, args.source, [NEW_APPLICATIONS, *HISTORY_TABLES])
    scores_df = default_risk.score_applicants(
        tables, args.model, f"{args.output}/new_scores"
    )
    return scores_df.groupBy("prediction").count()


def _load_files(
    spark: SparkSession,
    source: str,
    read_folder: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    return (
        spark.read.parquet(source)
        if source.endswith(".parquet")
        else read_folder(spark, source)
    )


def _recipe_from_options(args: argparse.Namespace) -> TrainingConfig:
    return TrainingConfig(**{name: getattr(args, name) for name in _RECIPE_OPTIONS})


def _file_names_from_options(args: argparse.Namespace) -> FileNames:
    return FileNames(*(getattr(args, f"{role}_file") for role in FileNames._fields))


def _add_file_name_arguments(
    defaults: FileNames, *job_parsers: argparse.ArgumentParser
) -> None:
    for job_parser in job_parsers:
        for role, name in defaults._asdict().items():
            job_parser.add_argument(
                f"--{role}-file", default=name, help=f"default: {name}"
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lendloom", description="Loan default jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler: Callable, source_help: str
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.add_argument("source", help=source_help)
        job_parser.add_argument(
            "output", help="folder to write to; earlier results in it are replaced"
        )
        job_parser.set_defaults(run=handler)
        return job_parser

    prepare = add_job("prepare", _run_prepare, _FILES_HELP.format("ZIP"))
    prepare.add_argument(
        "--bundle-name", default=BUNDLE_NAME, help="the all-in-one archive's name"
    )
    prepare.add_argument(
        "--infer-columns",
        action="store_true",
        help="also use columns that are not declared",
    )
    matrix = add_job("matrix", _run_matrix, _TABLES_HELP)
    for job_parser, layout in ((prepare, "literal"), (matrix, "corrected")):
        job_parser.add_argument(
            "--layout", choices=("literal", "corrected"), default=layout
        )
    train = add_job("train", _run_train, "the output folder of 'prepare'")
    train.add_argument(
        "--truncate-codes", action="store_true", help="cut scaled codes to 0 or 1"
    )
    train_exports = add_job(
        "train-exports", _run_train_exports, _FILES_HELP.format("CSV")
    )
    for job_parser in (train, train_exports, add_job("fit", _run_fit, _TABLES_HELP)):
        job_parser.add_argument(
            "--resume", action="store_true", help="continue from the last checkpoint"
        )
        for name, arg_type in _RECIPE_OPTIONS.items():
            flag = f"--{name.replace('_', '-')}"
            default = getattr(TrainingConfig, name)
            job_parser.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default}"
            )
    score = add_job("score", _run_score, _TABLES_HELP)
    score.add_argument(
        "--model", required=True, help="the 'model' folder in the output of 'fit'"
    )
    add_job("check-tables", _run_check_tables, _TABLES_HELP)
    check_exports = add_job(
        "check-exports", _run_check_exports, _FILES_HELP.format("CSV")
    )
    _add_file_name_arguments(training_table.PREPARED_FILE_NAMES, prepare, train)
    _add_file_name_arguments(exports.EXPORT_FILE_NAMES, train_exports, check_exports)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show its report."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lendloom").setLevel(logging.INFO)
    args.run(get_spark_session(), args).show(REPORT_ROWS, truncate=False)
