"""Score incoming applications and maintain running model metrics and input statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.operators.metrics import SCORE, histogram_metrics, score_histogram
from lendloom.operators.profiling import column_statistics, is_sparse
from lendloom.streaming.sinks import StreamJob, append_to_table, publish_snapshot


def score_stream(
    df: DataFrame, model: Model, keys: Sequence[str], folder: str
) -> StreamJob:
    """Score each row and append its keys, ``probability`` and ``prediction``."""
    return append_to_table(
        model.transform(df).select(*keys, SCORE, "prediction"), folder
    )


def running_metrics(
    scored_df: DataFrame, group_by: Sequence[str], folder: str
) -> StreamJob:
    """Publish cumulative loss, accuracy and AUC. The streaming state is one histogram per group."""
    histogram = score_histogram(scored_df, group_by)
    return publish_snapshot(
        histogram,
        group_by,
        folder,
        lambda df: histogram_metrics(df, group_by).filter("n_rows > 0"),
    )


def running_statistics(df: DataFrame, columns: Sequence[str], folder: str) -> StreamJob:
    """Publish each column's cumulative null count, ``is_sparse`` flag and scaling statistics."""
    stats_df = column_statistics(df, columns).select(
        "feature",
        "n_rows",
        "null_count",
        is_sparse(F.col("null_count"), F.col("n_rows")).alias("is_sparse"),
        "mean_value",
        "deviation",
        "min_value",
        "max_value",
    )
    return publish_snapshot(stats_df, ["feature"], folder)
