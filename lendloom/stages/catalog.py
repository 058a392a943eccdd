"""Feature catalogs, which record the column index and kind of each feature in a matrix."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.operators.profiling import SPARSE_THRESHOLD
from lendloom.operators.projections import get_columns_by_type, select_by_type, stack
from lendloom.sources.csv_files import read_csv_export, sink_csv
from lendloom.sources.tables import MAX_COLUMNS, collect_bounded, create_small_dataframe
from lendloom.stages.sparse import SparseColumnDropper

CONTINUOUS, CATEGORICAL = KINDS = ("continuous", "categorical")


def build_catalog(
    spark: SparkSession, features: Sequence[str], categorical: Collection[str]
) -> DataFrame:
    """Return one row per ``feature``, with its ``column_index`` and ``kind``."""
    rows = (
        (feature, index, CATEGORICAL if feature in categorical else CONTINUOUS)
        for index, feature in enumerate(features)
    )
    return create_small_dataframe(
        spark, rows, "feature string, column_index int, kind string"
    )


def infer_feature_catalog(
    df: DataFrame, declared: Collection[str] = (), threshold: float = SPARSE_THRESHOLD
) -> DataFrame:
    """Infer the catalog that preprocessing would produce, without fitting the preprocessor.

    Text columns and the ``declared`` columns are categorical. Only numeric columns are evaluated,
    since only they can be dropped as sparse.
    """
    text_columns = get_columns_by_type(df, "text")
    dense_columns = (
        SparseColumnDropper(threshold).fit(select_by_type(df, "numeric")).kept
    )
    features = [c for c in df.columns if c in text_columns or c in dense_columns]
    return build_catalog(df.sparkSession, features, {*text_columns, *declared})


def export_catalogs(
    catalog: DataFrame, continuous_path: str, categorical_path: str
) -> None:
    """Write each kind of feature to its own CSV with a header, overwriting existing output."""
    for kind, path in zip(KINDS, (continuous_path, categorical_path)):
        sink_csv(
            catalog.filter(F.col("kind") == kind).select("feature", "column_index"),
            path,
        )


def read_catalogs(
    spark: SparkSession, continuous_path: str, categorical_path: str
) -> dict[str, str]:
    """Read the output of ``export_catalogs`` as a feature-to-kind mapping, in column order."""
    ddl = "feature string, column_index int"
    paths = zip(KINDS, (continuous_path, categorical_path))
    catalogs = {kind: read_csv_export(spark, path, ddl) for kind, path in paths}
    entries = collect_bounded(stack(catalogs, "kind"), MAX_COLUMNS, "listed features")
    return {
        e.feature: e.kind for e in sorted(entries, key=lambda entry: entry.column_index)
    }
