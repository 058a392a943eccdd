"""Toxicity scoring based on fuzzy lexicon matching and the context of each hit.

``fuzzy_trie`` finds the hits and ``toxic_hits`` weights them to separate quotation from abuse. This
module learns a weight for each *cue* (a term at a given edit distance, or obfuscated) from the
labelled texts that contain it, so a fuzzy match counts only if it is not a common word.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten_lists,
    offsets_to_row_indices,
)
from lendloom.llm.fuzzy_trie import LexiconTrie
from lendloom.llm.labelled import labelled_texts
from lendloom.llm.texts import make_text_udf
from lendloom.llm.toxic_hits import N_MATCH_KINDS, LexiconHits, find_hits
from lendloom.llm.toxic_lexicon import learn_lexicon
from lendloom.sources.tables import materialize

# Prior probability that a text is toxic given a hit at 0, 1 or 2 edits, or an obfuscated hit.
PRIOR_PRECISION = np.array([0.8, 0.7, 0.6, 0.7])

# Cues below the lower bound get zero weight; precision is capped at the upper bound.
PRECISION_RANGE = (0.5, 0.9)

# Logistic regression coefficients used without labels. Fitted ones are regularized towards these.
PRIOR_COEFFICIENTS = np.array([-3.0, 2.0, 1.0])


def _compute_cue_weights(
    cue_ids: np.ndarray, n_texts: np.ndarray, n_toxic: np.ndarray
) -> np.ndarray:
    precision = (n_toxic + PRIOR_PRECISION[cue_ids % N_MATCH_KINDS]) / (n_texts + 1)
    min_precision, max_precision = PRECISION_RANGE
    return -np.log1p(-np.minimum(precision, max_precision)) * (
        precision >= min_precision
    )


def _build_features(hits: LexiconHits, evidence: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, log total evidence and log evidence per hundred words."""
    total = np.bincount(hits.row, hits.weight * evidence, len(hits.n_words))
    density = 100 * total / (hits.n_words + 100)
    return np.column_stack([np.ones(len(total)), np.log1p(total), np.log1p(density)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with a unit Gaussian prior, using damped Newton steps."""
    coefficients = PRIOR_COEFFICIENTS.copy()
    for _ in range(100):
        p = _sigmoid(features @ coefficients)
        gradient = features.T @ (p - labels) + coefficients - PRIOR_COEFFICIENTS
        step = np.linalg.solve(
            features.T * p * (1 - p) @ features + np.eye(3), gradient
        )
        coefficients -= step / max(1, 2 * np.abs(step).max())
    return coefficients


class ToxicityModel(NamedTuple):
    trie: LexiconTrie
    cue_evidence: np.ndarray
    coefficients: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability (0 to 1) that the full text is toxic. Null is treated as empty."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            hits = find_hits(texts, self.trie)
            features = _build_features(hits, self.cue_evidence[hits.cue])
            return pa.array(_sigmoid(features @ self.coefficients))

        return make_text_udf(predict_proba, "double")(text)


def _materialize_hits(sample: DataFrame, trie: LexiconTrie) -> DataFrame:
    def extract_hits(texts: pa.Array) -> pa.Array:
        hits = find_hits(texts, trie)
        offsets = np.searchsorted(hits.row, np.arange(len(texts) + 1))
        cues = to_list_array(hits.cue, offsets)
        weights = to_list_array(hits.weight, offsets)
        return to_struct_array(cues=cues, weights=weights, n_words=hits.n_words)

    hits_udf = make_text_udf(
        extract_hits, "cues array<bigint>, weights array<double>, n_words bigint"
    )
    return materialize(
        sample.select("draw", "label", hits_udf("text").alias("hits")), "toxic-hits"
    )


def _fit_cue_model(sample: DataFrame, trie: LexiconTrie) -> ToxicityModel:
    hits_df = _materialize_hits(sample, trie)
    all_cue_ids = np.arange(len(trie.terms) * N_MATCH_KINDS)
    cues_df = hits_df.select(
        "label", F.explode(F.array_distinct("hits.cues")).alias("cue")
    )
    observed_cue_ids, *counts = (
        cues_df.groupBy("cue").agg(F.count("*"), F.count_if("label")).toArrow().columns
    )
    n_texts, n_toxic = (
        np.bincount(observed_cue_ids, count, len(all_cue_ids)) for count in counts
    )

    @F.arrow_udf("array<double>")
    def build_leave_one_out_features(
        hit_structs: pa.Array, labels: pa.Array
    ) -> pa.Array:
        """Build each text's features with its own label excluded from the counts."""
        cue_ids, offsets = flatten_lists(hit_structs.field("cues"))
        weights = flatten_lists(hit_structs.field("weights"))[0]
        hits = LexiconHits(
            offsets_to_row_indices(offsets),
            cue_ids,
            weights,
            hit_structs.field("n_words").to_numpy(),
        )
        hit_labels = labels.to_numpy(zero_copy_only=False)[hits.row]
        features = _build_features(
            hits,
            _compute_cue_weights(
                cue_ids, n_texts[cue_ids] - 1, n_toxic[cue_ids] - hit_labels
            ),
        )
        return to_list_array(
            features.ravel(), np.arange(len(labels) + 1) * features.shape[1]
        )

    train_table = (
        hits_df.withColumn("hits", build_leave_one_out_features("hits", "label"))
        .toArrow()
        .sort_by("draw")
    )
    features = flatten_lists(train_table["hits"])[0].reshape(
        -1, len(PRIOR_COEFFICIENTS)
    )
    coefficients = _fit_logistic_regression(features, train_table["label"].to_numpy())
    return ToxicityModel(
        trie, _compute_cue_weights(all_cue_ids, n_texts, n_toxic), coefficients
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    known_terms: Sequence[str] = (),
    max_terms: int = 2_000,
    max_labelled_rows: int = 30_000,
) -> ToxicityModel:
    """Learn a lexicon and its weights from at most ``max_labelled_rows`` documents.

    The lexicon contains ``known_terms``, which are single words or stems such as 'idiot*', and up
    to ``max_terms`` learned terms; each learned stem also adds all its forms from the toxic texts.
    ``labels`` marks toxic documents with 1 and others with 0; see ``labelled_texts`` for other
    values and duplicate ids. Features come from the text only. Without labelled rows, only
    ``known_terms`` raise a score.
    """
    with labelled_texts(
        docs, labels, label_column, max_labelled_rows, id_column, text_column
    ) as sample:
        terms = [term.lower() for term in known_terms] + learn_lexicon(
            sample, max_terms
        )
        return _fit_cue_model(sample, LexiconTrie(list(dict.fromkeys(terms))))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    output_column: str = "score",
) -> DataFrame:
    """Add a toxicity score to every row.

    Null and empty texts score the same as any text without hits, and long texts are not truncated.
    Rows are scored independently, so duplicates get the same score and nulls in other columns pass
    through. An existing ``output_column`` is replaced, and an empty input gives an empty result.
    """
    return docs.withColumn(output_column, model.score(text_column))
