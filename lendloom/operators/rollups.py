"""Aggregate a child table to one row per parent key. Rows with a null key are dropped."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.functions.aggregates import (
    ROW_COUNT,
    latest_values,
    mean,
    recency_mean,
    total,
)
from lendloom.functions.scalars import label, alias_expressions, quote
from lendloom.operators.projections import get_columns_by_type, melt, nan_to_null


def roll_up(df: DataFrame, key: str, aggregates: Mapping[str, str]) -> DataFrame:
    """Compute any combination of ``functions.aggregates`` per key in one scan and one shuffle."""
    keyed_df = df.filter(f"{quote(key)} IS NOT NULL")
    return keyed_df.groupBy(quote(key)).agg(*map(F.expr, alias_expressions(aggregates)))


def count_by_key(df: DataFrame, key: str, count_col: str = "n_rows") -> DataFrame:
    """Count rows per key."""
    return roll_up(df, key, {count_col: ROW_COUNT})


def group_count_sum(
    df: DataFrame,
    key: str,
    column: str,
    count_col: str = "n_rows",
    sum_col: str = "total",
) -> DataFrame:
    """Count rows and sum ``column`` per key. The sum is 0 if all values are missing."""
    return roll_up(df, key, {count_col: ROW_COUNT, sum_col: total(column)})


def group_mean(
    df: DataFrame, key: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute means per key, ignoring missing values. Defaults to all numeric columns."""
    columns = get_columns_by_type(df, "numeric", [key]) if columns is None else columns
    return roll_up(df, key, {column: mean(column) for column in columns})


def recency_weighted_mean(
    df: DataFrame, key: str, months_col: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute means weighted by ``-1 / months_col``; a missing value or month 0 gives null."""
    columns = get_columns_by_type(df, "numeric", [key]) if columns is None else columns
    return roll_up(
        df, key, {column: recency_mean(column, months_col) for column in columns}
    )


def latest_per_key(
    df: DataFrame,
    key: str,
    order: str,
    tiebreak_cols: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the row with the largest ``order`` per key; ties use the smallest ``tiebreak_cols``."""
    columns = (
        [column for column in df.columns if column != key]
        if columns is None
        else columns
    )
    non_null_df = df.filter(f"{quote(order)} IS NOT NULL")
    return nan_to_null(
        roll_up(non_null_df, key, latest_values(columns, order, tiebreak_cols))
    )


def group_mode(
    df: DataFrame, key: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the mode per key and column. Null counts as 'NULL'; ties use the lowest value.

    Value counts are stored as separate rows and the mode is selected with a ``min`` aggregate. The
    built-in ``mode`` holds all of a key's values in one map, which can exhaust memory for a large
    key.
    """
    columns = get_columns_by_type(df, "text", [key]) if columns is None else columns
    mode_exprs = {
        column: f"min(struct(-_votes, value)) FILTER (WHERE position = {position}).value"
        for position, column in enumerate(columns)
    }
    return roll_up(
        _count_values(df, key, map(label, columns), "STRING"), key, mode_exprs
    )


def group_mode_of_codes(
    df: DataFrame, key: str, code_exprs: Mapping[str, str], n_codes: int
) -> DataFrame:
    """Compute ``group_mode`` for named expressions with integer values in ``[0, n_codes)``.

    Packing the count and code into one integer allows hash aggregation and avoids a sort.
    """
    rank_expr = f"value - _votes * {n_codes}"
    mode_exprs = {
        name: f"pmod(min({rank_expr}) FILTER (WHERE position = {position}), {n_codes})"
        for position, name in enumerate(code_exprs)
    }
    return roll_up(
        _count_values(df, key, code_exprs.values(), "BIGINT"), key, mode_exprs
    )


def _count_values(
    df: DataFrame, key: str, value_exprs: Iterable[str], value_type: str
) -> DataFrame:
    grouped = melt(df, [key], value_exprs, value_type).groupBy(
        quote(key), "position", "value"
    )
    return grouped.agg(F.count("*").alias("_votes"))
