"""Train and save a default risk classifier from the seven loan tables, and score applicants."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.model.network import NetworkModel
from lendloom.model.recipe import TrainingConfig
from lendloom.model.training import NetworkClassifier
from lendloom.operators.metrics import SCORE, classification_metrics
from lendloom.operators.profiling import SPARSE_THRESHOLD
from lendloom.operators.projections import fill_nulls, require_columns
from lendloom.operators.sampling import SPLIT, TEST, train_val_test_split
from lendloom.plans.applicants import (
    ApplicantFeatures,
    Tables,
    applicant_features,
    build_new_applicant_features,
)
from lendloom.plans.schemas import APPLICANT, TARGET
from lendloom.plans.training import infer_applicant_roles
from lendloom.plans.training_table import NO_HISTORY
from lendloom.session import run_concurrently
from lendloom.sources import files
from lendloom.sources.tables import write_table
from lendloom.stages.base import FittedStage


class DefaultRiskModel(FittedStage):
    """Scores wide applicant rows. The network stores selected features, vocabularies and scaling.

    A null in a ``history_texts`` column means that the applicant has no previous applications.
    """

    def __init__(self, history_texts: Sequence[str], network: NetworkModel):
        super().__init__()
        self.history_texts = list(history_texts)
        self.network = network

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = self.network.inputs
        require_columns(dataset, [*inputs.scalings, *inputs.vocabulary.sizes])
        return self.network.transform(
            fill_nulls(dataset, NO_HISTORY, self.history_texts)
        )

    def _save_state(self, spark: SparkSession, path: str) -> dict:
        self.network.save(f"{path}/network")
        return {"history_texts": self.history_texts}

    @classmethod
    def _load_state(
        cls, spark: SparkSession, path: str, state: dict
    ) -> DefaultRiskModel:
        return cls(**state, network=NetworkModel.load(f"{path}/network"))


def train_default_risk(
    tables: Tables,
    output_dir: str,
    config: TrainingConfig = TrainingConfig(),
    resume: bool = False,
) -> tuple[DefaultRiskModel, DataFrame]:
    """Build features, split, train, evaluate and save; return the model and all applicant scores.

    Writes ``model``, ``checkpoints``, ``history``, ``scores``, the held-out ``test`` rows and their
    ``test_metrics`` to ``output_dir``.
    """
    return train_on_features(applicant_features(tables), output_dir, config, resume)


def train_on_features(
    features: ApplicantFeatures,
    output_dir: str,
    config: TrainingConfig = TrainingConfig(),
    resume: bool = False,
) -> tuple[DefaultRiskModel, DataFrame]:
    """Train, evaluate and save a model from the given applicant features.

    Feature selection, vocabularies and scaling are fitted on the training split only.
    """
    spark = features.frame.sparkSession
    history_texts = features.packs["previous_texts"]
    with files.scratch_folder(spark, "applicants") as temp_dir:
        features_df = features.write(f"{temp_dir}/wide").frame
        split_df = train_val_test_split(features_df, [APPLICANT], seed=config.seed)
        roles = replace(
            infer_applicant_roles(split_df), sparse_threshold=SPARSE_THRESHOLD
        )
        classifier = NetworkClassifier(
            roles, f"{output_dir}/checkpoints", config, resume=resume
        )
        network = classifier.fit(fill_nulls(split_df, NO_HISTORY, history_texts))
        model = DefaultRiskModel(history_texts, network)
        scores_df, *_ = run_concurrently(
            spark,
            [
                lambda: _score_and_evaluate(model, split_df, output_dir),
                lambda: write_table(
                    split_df.filter(F.col(SPLIT) == TEST).drop(SPLIT),
                    f"{output_dir}/test",
                ),
                lambda: write_table(
                    network.training_history(spark), f"{output_dir}/history"
                ),
                lambda: model.save(f"{output_dir}/model"),
            ],
        )
    return model, scores_df


def _score_and_evaluate(
    model: DefaultRiskModel, split_df: DataFrame, output_dir: str
) -> DataFrame:
    predictions_df = model.transform(split_df).select(
        APPLICANT, SPLIT, TARGET, SCORE, "prediction"
    )
    scores_df = write_table(predictions_df, f"{output_dir}/scores")
    metrics_df = classification_metrics(scores_df.filter(F.col(SPLIT) == TEST), [SPLIT])
    loss = F.col("log_loss") + model.network.penalty
    write_table(metrics_df.withColumn("loss", loss), f"{output_dir}/test_metrics")
    return scores_df


def score_applicants(tables: Tables, model_path: str, output_path: str) -> DataFrame:
    """Score the new applicants with a saved model, and write the scores."""
    predictions_df = DefaultRiskModel.load(model_path).transform(
        build_new_applicant_features(tables).frame
    )
    return write_table(
        predictions_df.select(APPLICANT, SCORE, "prediction"), output_path
    )
