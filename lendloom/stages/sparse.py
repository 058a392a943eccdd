"""Drop numeric columns with a high proportion of missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from lendloom.functions.scalars import quote
from lendloom.operators.profiling import SPARSE_THRESHOLD, is_sparse, null_counts
from lendloom.operators.projections import get_columns_by_type, require_columns
from lendloom.sources.tables import create_small_dataframe
from lendloom.stages.base import FittedStage


class SparseColumnDropper(Estimator):
    """Finds numeric columns whose null ratio is strictly greater than ``threshold``.

    Text columns are never dropped, because null is treated as a category of its own.
    """

    def __init__(self, threshold: float = SPARSE_THRESHOLD):
        super().__init__()
        self.threshold = threshold

    def _fit(self, dataset: DataFrame) -> KeptColumnsModel:
        profile = null_counts(dataset).collect()
        numeric_columns = get_columns_by_type(dataset, "numeric")
        sparse_columns = {
            name
            for name, n_rows, null_count, _ in profile
            if name in numeric_columns and is_sparse(null_count, n_rows, self.threshold)
        }
        kept_columns = [
            column for column in dataset.columns if column not in sparse_columns
        ]
        return KeptColumnsModel(
            kept_columns, {row.column_name: row.null_ratio for row in profile}
        )


class KeptColumnsModel(FittedStage):
    """Selects the columns retained during fitting, regardless of their null ratio in new data."""

    def __init__(self, kept: Sequence[str], null_ratios: Mapping[str, float]):
        super().__init__()
        self.kept = list(kept)
        self.null_ratios = dict(null_ratios)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return each fitted column's null ratio, whether it is dropped, and its output index."""
        positions = {column: index for index, column in enumerate(self.kept)}
        rows = (
            (column, null_ratio, column not in positions, positions.get(column))
            for column, null_ratio in self.null_ratios.items()
        )
        ddl = "column_name string, null_ratio double, is_dropped boolean, new_index int"
        return create_small_dataframe(spark, rows, ddl)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.kept)
        return dataset.selectExpr(*map(quote, self.kept))

    def _save_state(self, spark: SparkSession, path: str) -> dict:
        return {"kept": self.kept, "null_ratios": self.null_ratios}

    @classmethod
    def _load_state(
        cls, spark: SparkSession, path: str, state: dict
    ) -> KeptColumnsModel:
        return cls(**state)
