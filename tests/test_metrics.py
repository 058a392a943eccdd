import math

import numpy as np
import pytest

from lendloom.operators import metrics
from tests.support import rows

SCORED_SCHEMA = "target int, probability double"


def test_score_at_decision_threshold_predicts_negative(table):
    scored_df = table(SCORED_SCHEMA, (1, 0.5), (0, None), (1, float("nan")))
    assert rows(metrics.log_loss(scored_df)) == [(1, math.log(2))]
    assert rows(metrics.binary_accuracy(scored_df)) == [(1, 0, 0.0)]


def test_log_loss_clips_extreme_probabilities(table):
    (result,) = metrics.log_loss(table(SCORED_SCHEMA, (1, 0.0), (0, 1.0))).collect()
    assert result.log_loss == pytest.approx(-math.log(1e-7))


@pytest.mark.parametrize(
    ("outcomes", "binned", "exact"),
    [
        ([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], 0.75, 0.75),
        ([(0, 0.500), (1, 0.501)], 0.5, 1.0),
        ([(0, 0.2), (2, 0.9)], None, None),
        ([], None, None),
    ],
    ids=["plain", "same bin", "one class", "no rows"],
)
def test_binned_and_exact_roc_auc(table, outcomes, binned, exact):
    scored_df = table(SCORED_SCHEMA, *outcomes)
    assert metrics.roc_auc(scored_df).first().auc == binned
    assert metrics.classification_metrics(scored_df).first().auc == binned
    assert metrics.roc_auc_exact(scored_df).first().auc == exact


def test_roc_curve_counts_are_exact_at_threshold_boundaries(table):
    thresholds = np.arange(200) / 199
    scores = np.concatenate(
        [thresholds, np.nextafter(thresholds, 0), np.nextafter(thresholds, 1)]
    )
    curve = metrics.roc_curve(table(SCORED_SCHEMA, *((1, p) for p in scores))).collect()
    assert len(curve) == 200
    for point in curve:
        assert (
            point.true_pos
            == (scores > point.threshold).sum()
            == len(scores) - point.false_neg
        )


def test_exact_auc_matches_pairwise_comparison(table, like_a_cluster):
    rng = np.random.default_rng(1)
    groups = rng.integers(0, 3, 900)
    labels = rng.integers(0, 2, 900)
    scores = np.where(rng.random(900) < 1 / 3, 0.5, rng.integers(0, 200, 900) / 200)
    scored_df = table(f"g int, {SCORED_SCHEMA}", *zip(groups, labels, scores))
    for group, _, _, auc in metrics.roc_auc_exact(scored_df, ["g"]).collect():
        positive_scores, negative_scores = (
            scores[(groups == group) & (labels == y)] for y in (1, 0)
        )
        assert auc == pytest.approx(
            (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
        )
