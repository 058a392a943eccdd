"""A trained network that scores batch or streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.functions.scores import is_predicted_positive
from lendloom.model import tables
from lendloom.model.arithmetic import (
    NetworkShape,
    as_matrix,
    predict,
    sum_squared_weights,
)
from lendloom.model.inputs import CODES, NUMBERS, InputLayer
from lendloom.model.recipe import TrainingConfig, early_stopping
from lendloom.operators.metrics import LABEL, SCORE, classification_metrics
from lendloom.operators.sampling import VAL
from lendloom.session import run_concurrently
from lendloom.sources.tables import create_small_dataframe
from lendloom.stages.base import FittedStage
from lendloom.stages.catalog import CATEGORICAL


class EpochMetrics(NamedTuple):
    """Metrics for one split using end-of-epoch weights. ``loss`` includes the L2 penalty."""

    epoch: int
    attempt: int
    split: str
    n_rows: int
    loss: float
    log_loss: float
    penalty: float
    accuracy: float
    auc: float | None


def val_losses(history: Sequence[EpochMetrics]) -> list[float]:
    """Return the validation loss for each epoch, starting at epoch 1."""
    return [entry.loss for entry in history if entry.split == VAL and entry.epoch > 0]


class NetworkModel(FittedStage):
    """Appends ``probability`` and ``prediction`` columns. Each row is scored independently."""

    def __init__(
        self,
        inputs: InputLayer,
        shape: NetworkShape,
        values: np.ndarray,
        recipe: TrainingConfig,
        history: Sequence[EpochMetrics] = (),
    ):
        super().__init__()
        self.inputs = inputs
        self.shape = shape
        self.values = values.astype(np.float64)
        self.recipe = recipe
        self.history = list(history)

    @classmethod
    def from_tables(
        cls,
        inputs_df: DataFrame,
        units_df: DataFrame,
        recipe: TrainingConfig = TrainingConfig(),
    ) -> NetworkModel:
        """Load a model from its two tables. ``recipe`` supplies the activation and L2 strength."""
        input_layer, shape, values = tables.from_tables(inputs_df, units_df, recipe)
        hidden = shape.units[:-1]
        dropout = (*recipe.dropout, *[0.0] * len(hidden))[: len(hidden)]
        return cls(
            input_layer, shape, values, replace(recipe, hidden=hidden, dropout=dropout)
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, recipe: TrainingConfig = TrainingConfig()
    ) -> NetworkModel:
        """Load a model from a folder containing its two Parquet tables."""
        return cls.from_tables(
            spark.read.schema(tables.INPUTS_SCHEMA).parquet(
                f"{folder}/{tables.INPUTS}.parquet"
            ),
            spark.read.schema(tables.UNITS_SCHEMA).parquet(
                f"{folder}/{tables.UNITS}.parquet"
            ),
            recipe,
        )

    @property
    def penalty(self) -> float:
        return self.recipe.l2 * sum_squared_weights(self.shape.unpack(self.values))

    def last_measurement(self, split: str) -> EpochMetrics:
        return [entry for entry in self.history if entry.split == split][-1]

    def to_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {
            tables.INPUTS: tables.build_inputs_table(
                spark, self.inputs, self.shape, self.values
            ),
            tables.UNITS: tables.build_units_table(spark, self.shape, self.values),
        }

    def embeddings(self, spark: SparkSession) -> DataFrame:
        """Return the learned embedding for each ``feature`` and ``category``."""
        inputs_df = tables.build_inputs_table(
            spark, self.inputs, self.shape, self.values
        )
        return inputs_df.filter(F.col("kind") == CATEGORICAL).select(
            "feature", "category", "embedding"
        )

    def training_history(self, spark: SparkSession) -> DataFrame:
        """Return one row per epoch and split, with the fields of ``EpochMetrics``."""
        schema = (
            "epoch int, attempt int, split string, n_rows bigint, loss double, log_loss double, "
            "penalty double, accuracy double, auc double"
        )
        return create_small_dataframe(spark, self.history, schema)

    def stopping_decisions(self, spark: SparkSession) -> DataFrame:
        """Return one row per epoch, with the fields of ``recipe.EarlyStoppingDecision``."""
        schema = (
            "epoch int, val_loss double, improved boolean, best_loss double, epochs_waited int, "
            "is_last boolean"
        )
        return create_small_dataframe(
            spark, early_stopping(val_losses(self.history), self.recipe), schema
        )

    def evaluate(
        self, df: DataFrame, group_cols: Sequence[str] = (), label_col: str = LABEL
    ) -> DataFrame:
        """Compute ``classification_metrics`` on labelled rows, plus ``penalty`` and total ``loss``."""
        metrics_df = classification_metrics(
            self.transform(df), group_cols, SCORE, label_col
        )
        penalty = F.lit(self.penalty)
        return metrics_df.withColumns(
            {"penalty": penalty, "loss": F.col("log_loss") + penalty}
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        broadcast_weights = dataset.sparkSession.sparkContext.broadcast(self.values)
        shape = self.shape
        activation = self.recipe.activation

        @F.arrow_udf("double")
        def forward(numeric: pa.Array, codes: pa.Array) -> pa.Array:
            weights = shape.unpack(broadcast_weights.value)
            return pa.array(
                predict(weights, activation, as_matrix(numeric), as_matrix(codes))
            )

        scored_df = self.inputs.encode(dataset).withColumn(
            SCORE, forward(NUMBERS, CODES)
        )
        prediction = F.expr(f"int({is_predicted_positive(SCORE)})")
        return scored_df.drop(NUMBERS, CODES).withColumn("prediction", prediction)

    def _save_state(self, spark: SparkSession, path: str) -> dict:
        write_tasks = (
            partial(table.write.parquet, f"{path}/{name}.parquet", mode="overwrite")
            for name, table in self.to_tables(spark).items()
        )
        run_concurrently(spark, write_tasks)
        return {"recipe": asdict(self.recipe), "history": self.history}

    @classmethod
    def _load_state(cls, spark: SparkSession, path: str, state: dict) -> NetworkModel:
        model = cls.from_folder(spark, path, TrainingConfig(**state["recipe"]))
        model.history = [EpochMetrics(*entry) for entry in state["history"]]
        return model
