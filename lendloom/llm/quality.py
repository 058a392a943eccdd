"""Quality classifier: a temperature-scaled two-layer network on pooled random-indexing vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendloom.llm.arrays import to_list_array
from lendloom.llm.labelled import labelled_texts
from lendloom.llm.perceptron import Perceptron, fit_perceptron, softmax
from lendloom.llm.random_indexing import POOLED_WIDTH, WordVectors, fit_word_vectors
from lendloom.llm.texts import quoted_col
from lendloom.llm.vectors import as_matrix
from lendloom.session import eager_shuffle_cleanup

# Every Nth labelled row is held out from training to calibrate the temperature.
CALIBRATION_INTERVAL = 5


class QualityModel(NamedTuple):
    vectors: WordVectors
    centre: np.ndarray
    spread: float
    network: Perceptron
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return (
            self.network.logits((pooled - self.centre) / self.spread) / self.temperature
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out rows.

    Targets are smoothed with one pseudo-count per outcome (Platt, 1999), so that a small, perfectly
    classified sample does not drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    class_counts = np.bincount(labels, minlength=2)[labels]
    targets = (class_counts + 1) / (class_counts + 2)
    margin = np.where(labels, 1, -1) * (logits[:, 1] - logits[:, 0])
    candidates = np.geomspace(0.1, 10, 201)
    scaled = margin / candidates[:, None]
    losses = targets * np.logaddexp(0, -scaled) + (1 - targets) * np.logaddexp(
        0, scaled
    )
    return float(candidates[losses.sum(axis=1).argmin()])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_labelled_rows: int = 20_000,
    seed: int = 0,
) -> QualityModel:
    """Fit word vectors on all ``docs`` and train the network on up to ``max_labelled_rows`` rows.

    ``labels`` marks good documents with 1 and bad ones with 0; see ``labelled_texts`` for other
    values and duplicate ids. Features come from the text only. With no labelled rows, the model
    always scores 0.5.
    """
    vectors = fit_word_vectors(docs, quoted_col(text_column), seed)
    width = POOLED_WIDTH

    def to_feature_array(pooled: np.ndarray) -> pa.Array:
        return to_list_array(pooled.ravel(), np.arange(len(pooled) + 1) * width)

    labelled = labelled_texts(
        docs, labels, label_column, max_labelled_rows, id_column, text_column
    )
    with eager_shuffle_cleanup(docs.sparkSession), labelled as sample:
        features = vectors.with_pooled(
            sample, quoted_col("text"), "pooled", to_feature_array, "array<double>"
        )
        rows = features.select("draw", "label", "pooled").toArrow().sort_by("draw")
    if not len(rows):
        zero_network = Perceptron(
            np.zeros((width, 1)), np.zeros(1), np.zeros((1, 2)), np.zeros(2)
        )
        return QualityModel(vectors, np.zeros(width), 1.0, zero_network, 1.0)
    pooled = as_matrix(rows["pooled"], width)
    label = rows["label"].to_numpy().astype(np.int64)
    is_calibration = np.arange(1, len(label) + 1) % CALIBRATION_INTERVAL == 0
    mean = pooled.mean(axis=0)
    std = max(float((pooled - mean).std()), 0.01)
    inputs = (pooled[~is_calibration] - mean) / std
    targets = np.eye(2)[label[~is_calibration]]
    network = fit_perceptron(
        inputs, targets, n_hidden=32, steps=2_000, penalty=1e-3, seed=seed
    )
    model = QualityModel(vectors, mean, std, network, 1.0)
    temperature = fit_temperature(
        model.logits(pooled[is_calibration]), label[is_calibration]
    )
    return model._replace(temperature=temperature)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    output_column: str = "score",
) -> DataFrame:
    """Add a score column with the probability that each row's full text is high quality.

    Null, empty and very long texts all get a score from 0 to 1. Rows are scored independently, so
    duplicates get the same score and nulls in other columns pass through. An existing
    ``output_column`` is replaced, and an empty input returns an empty result.
    """
    # The vectors hold a DataFrame, which cannot be serialized into a task closure.
    classifier = model._replace(vectors=None)

    def predict_proba(pooled: np.ndarray) -> pa.Array:
        return pa.array(softmax(classifier.logits(pooled))[:, 1])

    text = quoted_col(text_column)
    return model.vectors.with_pooled(docs, text, output_column, predict_proba, "double")
