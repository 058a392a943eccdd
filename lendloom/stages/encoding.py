"""Encode category labels as integer codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from lendloom.functions.scalars import alias_expressions, quote
from lendloom.operators.projections import get_columns_by_type, require_columns
from lendloom.stages.base import FittedStage
from lendloom.stages.vocabulary import Vocabulary


class LabelEncoder(Estimator):
    """Assigns codes 0 to k-1 to the labels of each given column (default: all text columns)."""

    def __init__(self, columns: Sequence[str] | None = None):
        super().__init__()
        self.columns = columns

    def _fit(self, dataset: DataFrame) -> LabelEncoderModel:
        columns = (
            get_columns_by_type(dataset, "text")
            if self.columns is None
            else self.columns
        )
        return LabelEncoderModel(Vocabulary.fit(dataset, columns))


class LabelEncoderModel(FittedStage):
    """Encodes columns in place. Labels not seen during fitting get the code k."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.vocabulary.sizes)
        df, code_exprs = self.vocabulary.codes(dataset)
        return df.selectExpr(
            *alias_expressions(
                {c: code_exprs.get(c, quote(c)) for c in dataset.columns}
            )
        )

    def _save_state(self, spark: SparkSession, path: str) -> dict:
        self.vocabulary.save(spark, f"{path}/vocabulary")
        return {"columns": list(self.vocabulary.sizes)}

    @classmethod
    def _load_state(
        cls, spark: SparkSession, path: str, state: dict
    ) -> LabelEncoderModel:
        return cls(Vocabulary.load(spark, f"{path}/vocabulary", state["columns"]))
