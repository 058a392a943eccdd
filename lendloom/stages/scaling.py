"""Scalers that operate on named columns and treat missing values as 0.

Results differ from MLlib, whose ``StandardScaler`` divides by the sample standard deviation and
whose ``MinMaxScaler`` maps a constant column to 0.5.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from lendloom.functions.scalars import scale_column
from lendloom.operators.profiling import column_statistics
from lendloom.operators.projections import require_columns, with_expressions
from lendloom.stages.base import FittedStage


class ScalingParams(NamedTuple):
    """Parameters of the transformation ``(x - shift) / divisor``."""

    shift: float = 0.0
    divisor: float = 1.0


class ColumnStatistics(NamedTuple):
    """One row of ``column_statistics``; the defaults describe an empty table."""

    n_rows: int = 0
    null_count: int = 0
    mean_value: float = 0.0
    deviation: float = 0.0
    min_value: float = 0.0
    max_value: float = 0.0

    def standard(self) -> ScalingParams:
        return ScalingParams(self.mean_value, self.deviation or 1.0)

    def minmax(self, low: float = 0.0, high: float = 1.0) -> ScalingParams:
        divisor = (self.max_value - self.min_value or 1.0) / (high - low)
        return ScalingParams(self.min_value - low * divisor, divisor)


def collect_statistics(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStatistics]:
    """Collect summary statistics to the driver, one small record per column."""
    stats = {
        feature: values for feature, *values in column_statistics(df, columns).collect()
    }
    return {column: ColumnStatistics(*stats.get(column, ())) for column in columns}


class StandardScaler(Estimator):
    """Standardizes columns to mean 0 and population variance 1; a constant column becomes 0."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = columns

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        return ScalerModel(
            {
                c: s.standard()
                for c, s in collect_statistics(dataset, self.columns).items()
            }
        )


class MinMaxScaler(Estimator):
    """Rescales columns to the range ``[low, high]``; a constant column becomes ``low``."""

    def __init__(self, columns: Sequence[str], low: float = 0.0, high: float = 1.0):
        super().__init__()
        if not low < high:
            raise ValueError("low must be below high")
        self.columns = columns
        self.low = low
        self.high = high

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        stats = collect_statistics(dataset, self.columns)
        return ScalerModel({c: s.minmax(self.low, self.high) for c, s in stats.items()})


class ScalerModel(FittedStage):
    """Scales columns in place. New values are not clipped to the range seen during fitting."""

    def __init__(self, scalings: Mapping[str, ScalingParams]):
        super().__init__()
        self.scalings = dict(scalings)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.scalings, "numeric")
        return with_expressions(
            dataset, {c: scale_column(c, *s) for c, s in self.scalings.items()}
        )

    def _save_state(self, spark: SparkSession, path: str) -> dict:
        return {column: params._asdict() for column, params in self.scalings.items()}

    @classmethod
    def _load_state(cls, spark: SparkSession, path: str, state: dict) -> ScalerModel:
        return cls(
            {column: ScalingParams(**params) for column, params in state.items()}
        )
