"""Per-column and per-table statistics, each computed in a single scan."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.functions.scalars import array, present, quote, string_array
from lendloom.operators.projections import (
    get_columns_by_type,
    melt,
    stack,
    nan_to_null_expressions,
)
from lendloom.sources.tables import create_small_dataframe

SPARSE_THRESHOLD = 0.8
_SKETCHES_PER_MERGE = 256


def is_sparse(
    null_count: int | Column, n_rows: int | Column, threshold: float = SPARSE_THRESHOLD
) -> bool | Column:
    """Check whether the null ratio strictly exceeds ``threshold``, using exact arithmetic."""
    max_null_ratio = Fraction(threshold).limit_denominator(10_000)
    return null_count * max_null_ratio.denominator > n_rows * max_null_ratio.numerator


def table_shapes(
    tables: Mapping[str, DataFrame], name_col: str = "table_name"
) -> DataFrame:
    """Return ``n_rows`` and ``n_cols`` for each table."""
    shapes = {
        name: df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_cols")
        for name, df in tables.items()
    }
    return stack(shapes, name_col)


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``null_count`` and ``null_ratio`` per column; NaN counts as null."""
    non_null_counts = array(
        (f"count({expr})" for expr in nan_to_null_expressions(df).values()), "BIGINT"
    )
    return (
        df.selectExpr("count(*) AS n_rows", f"{non_null_counts} AS filled")
        .selectExpr("n_rows", "posexplode_outer(filled) AS (position, n_filled)")
        .selectExpr(
            f"{string_array(df.columns)}[position] AS column_name",
            "n_rows",
            "n_rows - n_filled AS null_count",
            "(n_rows - n_filled) / greatest(n_rows, 1) AS null_ratio",
        )
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return ``null_count`` and ``null_ratio`` for columns with at least one missing value."""
    return null_counts(df).filter("null_count > 0").drop("n_rows")


def column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute scaling statistics for each ``feature``, treating missing values as 0.

    ``deviation`` is the population standard deviation. Supports streaming. Unpivoting and grouping
    by column keeps the plan the same size for any number of columns.
    """
    melted_df = melt(df, [], map(present, columns), "DOUBLE")
    return (
        melted_df.withColumn("filled", F.expr("coalesce(value, 0D)"))
        .groupBy("position")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n_values"),
            F.avg("filled").alias("mean_value"),
            F.stddev_pop("filled").alias("deviation"),
            F.min("filled").alias("min_value"),
            F.max("filled").alias("max_value"),
        )
        .selectExpr(
            f"{string_array(columns)}[position] AS feature",
            "n_rows",
            "n_rows - n_values AS null_count",
            "IF(min_value = max_value, min_value, mean_value) AS mean_value",
            "IF(min_value = max_value, 0D, deviation) AS deviation",
            "min_value",
            "max_value",
        )
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``n_distinct`` per column; missing values count as one distinct value."""
    float_cols = set(get_columns_by_type(df, "floating"))
    # Adding zero normalizes -0.0 to 0.0.
    value_exprs = (
        f"string({present(c) + ' + 0D' if c in float_cols else quote(c)})"
        for c in columns
    )
    distinct_df = melt(df, [], value_exprs, "STRING").distinct()
    return _map_positions_to_names(
        distinct_df.groupBy("position").agg(F.count("*").alias("n_distinct")), columns
    )


def approx_distinct_counts(df: DataFrame, precision: int = 14) -> DataFrame:
    """Return ``n_rows`` and ``approx_distinct`` per column, using HyperLogLog sketches.

    The standard error is ``1.04 / sqrt(2 ** precision)``, 0.8% by default. Missing values count as
    one distinct value.
    """
    value_exprs = nan_to_null_expressions(df).values()
    sketch_exprs = (
        f"hll_sketch_agg(xxhash64({expr}), {int(precision)})" for expr in value_exprs
    )
    counts = (
        _build_partial_sketches(df, array(sketch_exprs, "BINARY"))
        .selectExpr("n_rows", "posexplode_outer(sketch) AS (position, sketch)")
        .groupBy("position")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
    return _map_positions_to_names(counts, df.columns)


def _build_partial_sketches(df: DataFrame, sketch_expr: str) -> DataFrame:
    """Pre-aggregate a ``sketch`` and ``n_rows`` per group of input partitions.

    This avoids merging every partition's sketch in a single task.
    """
    partition_group = F.expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS _run")
    return df.groupBy(partition_group).agg(
        F.expr("count(*) AS n_rows"), F.expr(f"{sketch_expr} AS sketch")
    )


def _map_positions_to_names(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map positions to column names, with zero counts if the table was empty."""
    names_df = create_small_dataframe(
        counts.sparkSession, enumerate(columns), "position int, column_name string"
    )
    return names_df.join(counts, "position", "left").drop("position").fillna(0)


def approx_heavy_keys(df: DataFrame, key: str, share: float = 0.001) -> DataFrame:
    """Find heavy hitters: keys that account for at least ``share`` of the rows.

    Returns each key with its ``approx_rows`` and the exact total ``n_rows``. Only fixed-size
    frequency sketches are shuffled. They are sized to keep the error below ``share / 4``, so every
    heavy hitter is reported and no key below ``share / 2`` is.
    """
    max_items_tracked = math.ceil(12 / share)
    top_k = math.ceil(2 / share)
    return (
        _build_partial_sketches(
            df, f"approx_top_k_accumulate({quote(key)}, {max_items_tracked})"
        )
        # Group by a constant to handle empty input: combining zero sketches raises an error.
        .groupBy(F.lit(True))
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("approx_top_k_combine(sketch) AS sketch"),
        )
        .selectExpr("n_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= 0.75 * share * F.col("n_rows"))
        )
        .select(F.col("item").alias(key), F.col("count").alias("approx_rows"), "n_rows")
    )
