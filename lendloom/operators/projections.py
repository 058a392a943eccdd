"""Operators that select, rename or derive columns. None of them shuffles or triggers a job."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from lendloom.functions.scalars import (
    array,
    alias_expressions,
    quote,
    safe_divide,
    text,
)

_KINDS = {
    "numeric": NumericType,
    "integer": IntegralType,
    "floating": (DoubleType, FloatType),
    "text": StringType,
}


def get_columns_by_type(
    df: DataFrame, column_type: str, exclude: Iterable[str] = ()
) -> list[str]:
    """Return the names of 'numeric', 'integer', 'floating' or 'text' columns, in schema order."""
    excluded = set(exclude)
    fields = (
        field for field in df.schema if isinstance(field.dataType, _KINDS[column_type])
    )
    return [field.name for field in fields if field.name not in excluded]


def require_columns(
    df: DataFrame, columns: Iterable[str], column_type: str | None = None
) -> None:
    """Raise ``ValueError`` listing columns that are missing or not of ``column_type``, if given."""
    available_cols = set(
        get_columns_by_type(df, column_type) if column_type else df.columns
    )
    if missing_cols := [column for column in columns if column not in available_cols]:
        raise ValueError(
            f"the rows lack {column_type or 'needed'} columns: {', '.join(missing_cols)}"
        )


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns in place or append them, all in one projection."""
    aliased_exprs = dict(zip(expressions, alias_expressions(expressions)))
    return df.selectExpr(
        *({column: quote(column) for column in df.columns} | aliased_exprs).values()
    )


def nan_to_null_expressions(df: DataFrame) -> dict[str, str]:
    """Build an expression for each column that converts NaN to null and preserves its type."""
    float_exprs = {
        column: f"nanvl({quote(column)}, NULL)"
        for column in get_columns_by_type(df, "floating")
    }
    return {column: quote(column) for column in df.columns} | float_exprs


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that Spark's counts and means ignore it."""
    return df.selectExpr(*alias_expressions(nan_to_null_expressions(df)))


def ratio_features(df: DataFrame, ratios: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Append ``{name: (numerator, divisor)}``; a missing operand or zero divisor gives null."""
    return with_expressions(
        df, {name: safe_divide(*operands) for name, operands in ratios.items()}
    )


def select_by_type(
    df: DataFrame, column_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns followed by all other columns of ``column_type``."""
    return df.selectExpr(
        *map(quote, [*keep, *get_columns_by_type(df, column_type, exclude=keep)])
    )


def split_metadata(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split into (metadata ``columns``, remaining columns). Both include the ``keys``."""
    metadata_cols = [column for column in columns if column not in keys]
    return df.selectExpr(*map(quote, [*keys, *metadata_cols])), df.drop(*metadata_cols)


def split_label(
    df: DataFrame, label_col: str, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into (features, labels). Both include the ``keys``."""
    labels_df, features_df = split_metadata(df, [label_col], keys)
    return features_df, labels_df


def drop_if_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns if they exist, matching names case-sensitively."""
    return df.selectExpr(
        *(quote(column) for column in df.columns if column not in columns)
    )


def cast_int(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast to BIGINT, truncating toward zero. Null, NaN and out-of-range values become null."""
    return with_expressions(df, {c: f"try_cast({quote(c)} AS BIGINT)" for c in columns})


def one_hot_label(
    df: DataFrame, label_col: str, classes: Sequence[int] = (0, 1)
) -> DataFrame:
    """Replace the label with one-hot ``label_<class>`` columns; other values encode as zeros."""
    indicators = {
        f"label_{c}": f"double({quote(label_col)} <=> {int(c)})" for c in classes
    }
    return with_expressions(df, indicators).drop(label_col)


def fill_nulls(
    df: DataFrame, value: str | float, columns: Sequence[str] | None = None
) -> DataFrame:
    """Fill null in string columns with a string, or null/NaN in numeric columns with a number."""
    compatible_cols = get_columns_by_type(
        df, "text" if isinstance(value, str) else "numeric"
    )
    return df.fillna(
        value, [quote(c) for c in compatible_cols if columns is None or c in columns]
    )


def sanitize_names(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with underscores; raise on a collision."""
    names = [column.replace(" ", "_").lower() for column in df.columns]
    if collisions := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(f"cleaned column names collide: {', '.join(collisions)}")
    return df.toDF(*names)


def pack_columns(df: DataFrame, array_groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace groups of columns with array columns, preserving the order of ``array_groups``.

    Each array takes the position of its first column, or moves earlier to preserve that order.
    """
    has_string_cols = set(get_columns_by_type(df, "text")).intersection
    array_exprs = [
        (
            name,
            array(
                map(quote, columns), "STRING" if has_string_cols(columns) else "DOUBLE"
            ),
        )
        for name, columns in array_groups.items()
    ]
    group_numbers = {
        column: n
        for n, columns in enumerate(array_groups.values(), start=1)
        for column in columns
    }
    output_exprs = {}
    for column in df.columns:
        output_exprs.update(
            array_exprs[: group_numbers[column]]
            if column in group_numbers
            else {column: quote(column)}
        )
    return df.selectExpr(*alias_expressions(output_exprs))


def melt(
    df: DataFrame, keep: Sequence[str], value_exprs: Iterable[str], value_type: str
) -> DataFrame:
    """Unpivot expressions into rows of the ``keep`` columns, ``position`` and ``value``.

    The array is built in a separate projection. When fused with downstream code, as in ``unpivot``,
    a hundred columns generate a method too large to JIT-compile, which halves throughput.
    """
    id_cols = [quote(column) for column in keep]
    value_exprs = list(value_exprs)
    packed_df = df.selectExpr(*id_cols, f"{array(value_exprs, value_type)} AS _values")
    # Plain posexplode would make Spark build every array twice more to check that it is non-empty.
    explode_func = "posexplode_outer" if value_exprs else "posexplode"
    return packed_df.selectExpr(
        *id_cols, f"{explode_func}(_values) AS (position, value)"
    )


def stack(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union tables by column name, tagging rows with their table name; missing columns are null."""
    tagged_dfs = (
        df.selectExpr(f"{text(name)} AS {name_col}", "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
