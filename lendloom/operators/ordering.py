"""Global row numbers and prefix sums that avoid a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendloom.functions.scalars import array
from lendloom.sources.tables import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, order: Sequence[str | Column], weight: Column, output_col: str
) -> DataFrame:
    """Append the sum of an integer ``weight`` over all preceding rows; ``order`` must be unique.

    Rows are range-partitioned. Each partition computes its own running total, offset by the total
    of the preceding partitions. Range boundaries are sampled, so the partitioned data is
    materialized first: both passes must see the same partitions, even after a task retry.
    """
    partitioned_df = df.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized_df = materialize(partitioned_df, "ranges")
    partition_totals = dict(
        materialized_df.groupBy("_range").agg(F.sum(weight)).collect()
    )
    ordered_totals = (
        partition_totals.get(index) or 0
        for index in range(max(partition_totals, default=0))
    )
    offsets = array(map(str, accumulate(ordered_totals, initial=0)), "BIGINT")
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        F.expr(f"{offsets}[_range]") + F.sum(weight).over(running_window) - weight
    )
    return materialized_df.withColumn(output_col, prefix_sum).drop("_range")


def head_rows(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """Return the first ``n`` rows with a zero-based ``row_no``.

    Unlike ``limit``, this scales to any ``n``.
    """
    return with_exclusive_prefix_sum(df, order, F.lit(1), "row_no").filter(
        F.col("row_no") < n
    )
