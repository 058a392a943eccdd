"""Define the network's input columns and encode them as scaled values and category codes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendloom.functions.scalars import array, quote, scale_column
from lendloom.model.arithmetic import NetworkShape
from lendloom.model.recipe import TrainingConfig
from lendloom.operators.profiling import is_sparse
from lendloom.operators.projections import require_columns
from lendloom.session import run_concurrently
from lendloom.stages.scaling import ScalingParams, collect_statistics
from lendloom.stages.vocabulary import Vocabulary

NUMBERS, CODES = "_numbers", "_codes"


@dataclass(frozen=True)
class ColumnRoles:
    """Key, label and feature columns. ``keys`` identify a row; ``label`` 1 is the positive class.

    Continuous columns pass through unscaled unless ``standardize`` is set, which also drops those
    that are missing in more than ``sparse_threshold`` of the training rows.
    """

    keys: Sequence[str]
    label: str
    continuous: Sequence[str]
    categorical: Sequence[str]
    standardize: bool = True
    sparse_threshold: float = 1.0


@dataclass(frozen=True)
class InputLayer:
    """Scaling parameters for continuous features and the vocabulary for categorical features."""

    scalings: dict[str, ScalingParams]
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, train_df: DataFrame, roles: ColumnRoles) -> InputLayer:
        def fit_scalings() -> dict[str, ScalingParams]:
            if not roles.standardize:
                return dict.fromkeys(roles.continuous, ScalingParams())
            return {
                feature: stats.standard()
                for feature, stats in collect_statistics(
                    train_df, roles.continuous
                ).items()
                if not is_sparse(stats.null_count, stats.n_rows, roles.sparse_threshold)
            }

        def fit_vocabulary() -> Vocabulary:
            return Vocabulary.fit(train_df, roles.categorical)

        return cls(
            *run_concurrently(train_df.sparkSession, [fit_scalings, fit_vocabulary])
        )

    @classmethod
    def from_json(cls, state: dict) -> InputLayer:
        scalings = {
            feature: ScalingParams(*params)
            for feature, params in state["scalings"].items()
        }
        return cls(scalings, Vocabulary.of(state["labels"]))

    def to_json(self) -> dict:
        return {"scalings": self.scalings, "labels": self.vocabulary.listed}

    def shape(self, recipe: TrainingConfig) -> NetworkShape:
        """Return the network shape for these inputs and the given training config."""
        max_width = recipe.max_embedding_width
        sizes = self.vocabulary.sizes.values()
        embeddings = tuple((size, min(size, max_width or size)) for size in sizes)
        return NetworkShape(len(self.scalings), embeddings, (*recipe.hidden, 1)).within(
            recipe
        )

    def in_memory(self) -> InputLayer:
        """Return a copy with the vocabulary collected. Call ``shape`` first to check its size."""
        vocabulary = self.vocabulary.in_memory(sum(self.vocabulary.sizes.values()))
        return InputLayer(self.scalings, vocabulary)

    def encode(self, df: DataFrame) -> DataFrame:
        """Append array columns of scaled numeric features and category codes (-1 if unknown)."""
        require_columns(df, self.scalings, "numeric")
        require_columns(df, self.vocabulary.sizes)
        encoded_df, code_exprs = self.vocabulary.codes(df, unseen=-1)
        scaled_exprs = (
            scale_column(feature, *scaling)
            for feature, scaling in self.scalings.items()
        )
        return encoded_df.selectExpr(
            *map(quote, df.columns),
            f"{array(scaled_exprs, 'DOUBLE')} AS {NUMBERS}",
            f"{array(code_exprs.values(), 'INT')} AS {CODES}",
        )
