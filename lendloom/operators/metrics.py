"""Loss, accuracy and ROC metrics for scored rows, overall or grouped by the ``by`` columns.

Scores lie in [0, 1]. A row is positive if its label is 1. Rows without a score are not counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.functions import scalars, scores
from lendloom.operators.ordering import with_exclusive_prefix_sum
from lendloom.operators.projections import melt

SCORE, LABEL = "probability", "target"

_CLASS_COUNTS = (
    "count_if(p IS NOT NULL AND y) AS n_pos",
    "count_if(p IS NOT NULL AND NOT y) AS n_neg",
)


def _select_scores_and_labels(
    scored_df: DataFrame, by: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    is_positive = f"{scalars.quote(label_col)} <=> 1"
    return scored_df.selectExpr(
        *by, f"{scalars.present(score_col)} AS p", f"{is_positive} AS y"
    )


def _aggregate(df: DataFrame, by: Sequence[str], *expressions: str) -> DataFrame:
    return df.groupBy(*by).agg(*map(F.expr, expressions))


def log_loss(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score_col: str = SCORE,
    label_col: str = LABEL,
) -> DataFrame:
    """Compute ``n_rows`` and the mean cross-entropy, clipping scores to keep it finite."""
    loss_expr = f"avg({scores.cross_entropy('p', 'y')}) AS log_loss"
    return _aggregate(
        _select_scores_and_labels(scored_df, by, score_col, label_col),
        by,
        "count(p) AS n_rows",
        loss_expr,
    )


def binary_accuracy(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score_col: str = SCORE,
    label_col: str = LABEL,
    threshold: float = scores.DECISION_THRESHOLD,
) -> DataFrame:
    """Compute ``n_rows``, ``n_correct`` and ``accuracy``.

    A score equal to the threshold is predicted negative.
    """
    correct_expr = (
        f"count_if({scores.is_predicted_positive('p', threshold)} = y) AS n_correct"
    )
    counts_df = _aggregate(
        _select_scores_and_labels(scored_df, by, score_col, label_col),
        by,
        "count(p) AS n_rows",
        correct_expr,
    )
    return counts_df.withColumn("accuracy", F.try_divide("n_correct", "n_rows"))


def score_histogram(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score_col: str = SCORE,
    label_col: str = LABEL,
    bin_expr: str = scores.score_bin("p"),
) -> DataFrame:
    """Aggregate the counts and loss needed for all metrics per score ``bin``. Supports streaming."""
    return _aggregate(
        _select_scores_and_labels(scored_df, by, score_col, label_col).withColumn(
            "bin", F.expr(bin_expr)
        ),
        [*by, "bin"],
        *_CLASS_COUNTS,
        f"count_if({scores.is_predicted_positive('p')} = y) AS n_correct",
        f"sum({scores.cross_entropy('p', 'y')}) AS loss_sum",
    )


def histogram_metrics(histogram_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute classification metrics from the output of ``score_histogram``.

    Returns ``n_rows``, ``n_pos``, ``log_loss``, ``accuracy`` and ``auc``.
    """
    # The collected list has one entry per bin, regardless of the row count.
    # A tie counts as half a concordant pair.
    concordant_pairs = """aggregate(
        sort_array(collect_list(struct(bin, n_pos, n_neg))),
        struct(0D AS below, 0D AS wins),
        (s, b) -> struct(s.below + b.n_neg, s.wins + b.n_pos * (s.below + b.n_neg / 2))
    ).wins"""
    return _aggregate(
        histogram_df,
        by,
        "coalesce(sum(n_pos + n_neg), 0) AS n_rows",
        "coalesce(sum(n_pos), 0) AS n_pos",
        "try_divide(sum(loss_sum), sum(n_pos + n_neg)) AS log_loss",
        "try_divide(sum(n_correct), sum(n_pos + n_neg)) AS accuracy",
        f"try_divide({concordant_pairs}, double(sum(n_pos)) * sum(n_neg)) AS auc",
    )


def classification_metrics(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score_col: str = SCORE,
    label_col: str = LABEL,
) -> DataFrame:
    """Compute log loss, accuracy and binned AUC in a single pass."""
    return histogram_metrics(score_histogram(scored_df, by, score_col, label_col), by)


def segment_metrics(
    scored_df: DataFrame,
    columns: Sequence[str],
    score_col: str = SCORE,
    label_col: str = LABEL,
) -> DataFrame:
    """Compute ``classification_metrics`` per column (``feature``) and value (``category``)."""
    melted_df = melt(
        scored_df, [score_col, label_col], map(scalars.label, columns), "STRING"
    )
    segments_df = melted_df.selectExpr(
        f"{scalars.string_array(columns)}[position] AS feature",
        "value AS category",
        score_col,
        label_col,
    )
    return classification_metrics(
        segments_df, ["feature", "category"], score_col, label_col
    )


def roc_auc(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score_col: str = SCORE,
    label_col: str = LABEL,
    n_thresholds: int = scores.THRESHOLDS,
) -> DataFrame:
    """Compute ``n_pos``, ``n_neg`` and the area under ``roc_curve`` by the trapezoidal rule.

    The AUC is null if only one class is present.
    """
    histogram_df = score_histogram(
        scored_df,
        by,
        score_col,
        label_col,
        scores.count_thresholds_below("p", n_thresholds),
    )
    metrics_df = histogram_metrics(histogram_df, by)
    return metrics_df.selectExpr(*by, "n_pos", "n_rows - n_pos AS n_neg", "auc")


def roc_curve(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score_col: str = SCORE,
    label_col: str = LABEL,
    n_thresholds: int = scores.THRESHOLDS,
) -> DataFrame:
    """Compute the confusion matrix at evenly spaced thresholds.

    A score must be strictly greater than the threshold to be predicted positive.
    """
    histogram_df = score_histogram(
        scored_df,
        by,
        score_col,
        label_col,
        scores.count_thresholds_below("p", n_thresholds),
    )
    bins_df = _aggregate(
        histogram_df, by, "collect_list(struct(bin, n_pos, n_neg)) AS bins"
    )

    def build_count_expr(column: str, comparison: str) -> str:
        return f"aggregate(bins, 0L, (n, b) -> n + IF(b.bin {comparison} threshold_no, b.{column}, 0))"

    thresholds_df = bins_df.selectExpr(
        "*", f"explode(sequence(0, {n_thresholds - 1})) AS threshold_no"
    )
    return thresholds_df.selectExpr(
        *by,
        "threshold_no",
        f"{scores.threshold_value('threshold_no', n_thresholds)} AS threshold",
        f"{build_count_expr('n_pos', '>')} AS true_pos",
        f"{build_count_expr('n_neg', '>')} AS false_pos",
        f"{build_count_expr('n_pos', '<=')} AS false_neg",
        f"{build_count_expr('n_neg', '<=')} AS true_neg",
    )


def roc_auc_exact(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score_col: str = SCORE,
    label_col: str = LABEL,
) -> DataFrame:
    """Compute ``n_pos``, ``n_neg`` and the exact ROC AUC.

    The AUC is the fraction of concordant positive-negative pairs, with ties counted as half. Pairs
    are never materialized. The number of negatives below each distinct score comes from a prefix
    sum across all groups, minus its value at the start of the score's group.
    """
    score_counts_df = _aggregate(
        _select_scores_and_labels(scored_df, by, score_col, label_col),
        [*by, "p"],
        *_CLASS_COUNTS,
    )
    ranked_df = with_exclusive_prefix_sum(
        score_counts_df, [*by, "p"], F.col("n_neg"), "below"
    )
    totals_df = _aggregate(
        ranked_df.withColumn("below", F.col("below").cast("decimal(18, 0)")),
        by,
        "coalesce(sum(n_pos), 0) AS n_pos",
        "coalesce(sum(n_neg), 0) AS n_neg",
        "sum(n_pos * (2 * below + n_neg)) - 2 * min(below) * sum(n_pos) AS half_wins",
    )
    auc_expr = "try_divide(double(half_wins), 2D * n_pos * n_neg) AS auc"
    return totals_df.selectExpr(*by, "n_pos", "n_neg", auc_expr)
