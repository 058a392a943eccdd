"""Convert zipped deliveries into feature, label and catalog CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from lendloom.operators.profiling import table_shapes
from lendloom.operators.projections import get_columns_by_type
from lendloom.plans.applicants import (
    POS_CASH_MEASURES,
    RATIOS,
    Tables,
    build_history_features,
)
from lendloom.plans.schemas import (
    APPLICANT,
    APPLICATIONS,
    BUREAU,
    BUREAU_BALANCE,
    CARDS,
    CREDIT,
    HOUR,
    IDS,
    INSTALLMENTS,
    LOAN,
    MEMBER_SCHEMAS,
    MONTHS,
    POS_CASH,
    PREVIOUS,
    TARGET,
    FileNames,
)
from lendloom.plans.training_table import (
    PREPARED_FILE_NAMES,
    TrainingTable,
    write_training_table,
)
from lendloom.session import run_concurrently
from lendloom.sources.csv_files import sink_csv
from lendloom.sources.deliveries import BUNDLE_NAME, REJECTED
from lendloom.sources.delivery_store import POSITION_COLUMNS, DeliveryStore
from lendloom.sources.inferred_tables import load_inferred_tables
from lendloom.sources.tables import create_small_dataframe, write_table

log = logging.getLogger(__name__)

# Key, label, month and operand columns referenced by the aggregations; they must exist and be numeric.
REQUIRED_NUMERIC_COLUMNS = {
    APPLICATIONS: {APPLICANT, TARGET}.union(*RATIOS.values()),
    PREVIOUS: {APPLICANT, LOAN, "amt_credit"},
    CARDS: {APPLICANT, MONTHS},
    BUREAU: {APPLICANT, CREDIT},
    BUREAU_BALANCE: {CREDIT, MONTHS},
    POS_CASH: {APPLICANT, MONTHS, *POS_CASH_MEASURES},
    INSTALLMENTS: {APPLICANT},
}

# The column type that each table's aggregations ignore, apart from its required columns.
_UNUSED_COLUMN_TYPES = {BUREAU: "text", INSTALLMENTS: "text", POS_CASH: "numeric"}


def prepare_training_files(
    archives: DataFrame,
    folder: str,
    literal: bool = True,
    bundle_name: str = BUNDLE_NAME,
    names: FileNames = PREPARED_FILE_NAMES,
) -> TrainingTable:
    """Ingest deliveries and write the training files using each archive member's declared schema.

    Typed tables, bad records and rejected deliveries are stored in ``<folder>/tables``, and
    dropped undeclared columns are listed in ``<folder>/reports``. A rerun ingests only new
    deliveries and overwrites all other outputs.
    """
    store = DeliveryStore(
        archives.sparkSession, f"{folder}/tables", MEMBER_SCHEMAS, bundle_name
    )
    store.ingest(archives)
    report_path = f"{folder}/reports/undeclared_columns"
    n_rejected, n_undeclared = run_concurrently(
        store.spark,
        [
            store.deliveries().filter(f"origin = '{REJECTED}'").count,
            lambda: write_table(store.undeclared_columns(), report_path).count(),
        ],
    )
    if n_rejected:
        log.warning(
            "%d deliveries were rejected; see %s/deliveries", n_rejected, store.path
        )
    if n_undeclared:
        log.warning(
            "%d undeclared columns were left out; see %s", n_undeclared, report_path
        )
    tables = {name: store.table(name).drop("origin") for name in store.members}
    return _write_files(tables, folder, literal, names)


def prepare_from_inferred_columns(
    archives: DataFrame,
    folder: str,
    literal: bool = True,
    bundle_name: str = BUNDLE_NAME,
    names: FileNames = PREPARED_FILE_NAMES,
) -> TrainingTable:
    """Write the training files using inferred schemas, so new source columns become features.

    Tables and quarantined data go to ``<folder>/inferred_tables``. ``<folder>/reports/columns`` lists
    every column with its inferred type and whether an aggregation uses it. The job fails if any of
    ``REQUIRED_NUMERIC_COLUMNS`` is missing or non-numeric, or if two feature names collide.
    """
    members = list(MEMBER_SCHEMAS)
    integer_columns = (*IDS, TARGET, HOUR, MONTHS)
    tables_path = f"{folder}/inferred_tables"
    tables = load_inferred_tables(
        archives, members, integer_columns, tables_path, bundle_name
    )
    write_table(_build_column_report(tables), f"{folder}/reports/columns")
    for name, required in REQUIRED_NUMERIC_COLUMNS.items():
        if invalid_columns := sorted(
            required.difference(get_columns_by_type(tables[name], "numeric"))
        ):
            raise ValueError(
                f"absent or not numeric in {name}: {', '.join(invalid_columns)}"
            )
    return _write_files(tables, folder, literal, names)


def _build_column_report(tables: Tables) -> DataFrame:
    rows = [
        (
            name,
            column,
            dtype,
            column in REQUIRED_NUMERIC_COLUMNS[name]
            or dtype != _UNUSED_COLUMN_TYPES.get(name),
        )
        for name, df in tables.items()
        for dtype in ("numeric", "text")
        for column in get_columns_by_type(df, dtype, POSITION_COLUMNS)
    ]
    ddl = "table_name string, column_name string, data_type string, is_used boolean"
    return create_small_dataframe(tables[APPLICATIONS].sparkSession, rows, ddl)


def _write_files(
    tables: Tables, folder: str, literal: bool, names: FileNames
) -> TrainingTable:
    def write_training_data() -> TrainingTable:
        history_features = build_history_features(
            tables, literal, POSITION_COLUMNS, traced=True
        )
        wide_table = history_features.attach_to(tables[APPLICATIONS], unique=False)
        return write_training_table(
            wide_table, (*POSITION_COLUMNS, APPLICANT), literal, folder, sink_csv, names
        )

    shapes_df = table_shapes(
        {name: df.drop(*POSITION_COLUMNS) for name, df in tables.items()}
    )
    write_tasks = [
        write_training_data,
        lambda: write_table(shapes_df, f"{folder}/reports/table_shapes"),
    ]
    return run_concurrently(shapes_df.sparkSession, write_tasks)[0]
