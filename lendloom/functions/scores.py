"""Per-row terms of the classification metrics. Arguments are SQL expressions."""

from __future__ import annotations

from lendloom.functions.scalars import number

# Margin for clipping scores before taking a log, and for extending the end thresholds past [0, 1].
EPSILON = 1e-7
THRESHOLDS = 200
DECISION_THRESHOLD = 0.5


def cross_entropy(score: str, is_positive: str) -> str:
    """Compute binary cross-entropy: the negative log probability of the true class."""
    clipped = f"least(greatest({score}, {number(EPSILON)}), {number(1 - EPSILON)})"
    return (
        f"IF({score} IS NULL, NULL, -ln(IF({is_positive}, {clipped}, 1D - {clipped})))"
    )


def is_predicted_positive(score: str, threshold: float = DECISION_THRESHOLD) -> str:
    """Check whether the score predicts the positive class."""
    return f"({score} > {number(threshold)})"


def score_bin(score: str, n_thresholds: int = THRESHOLDS) -> str:
    """Return the score's 1-based bin index, using evenly spaced thresholds as bin edges."""
    return f"IF({score} IS NULL, NULL, greatest(1, CAST(ceil({n_thresholds - 1} * {score}) AS INT)))"


def threshold_value(index: str, n_thresholds: int = THRESHOLDS) -> str:
    """Return a threshold on a uniform [0, 1] grid whose ends are extended to cover every score."""
    last_index = n_thresholds - 1
    return (
        f"CASE {index} WHEN 0 THEN {number(-EPSILON)} WHEN {last_index} THEN {number(1 + EPSILON)} "
        f"ELSE {index} / {number(last_index)} END"
    )


def count_thresholds_below(score: str, n_thresholds: int = THRESHOLDS) -> str:
    """Count the thresholds below the score. Like ``score_bin``, but also exact at bin edges."""
    nearest_index = f"CAST({n_thresholds - 1} * {score} + 0.5D AS INT)"
    return f"{nearest_index} + CAST({score} > {threshold_value(nearest_index, n_thresholds)} AS INT)"
