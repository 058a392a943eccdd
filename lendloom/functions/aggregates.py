"""Aggregates for rolling child rows up to their parent.

Each keeps a fixed amount of state per key and merges associatively. Spark can therefore partially
aggregate before the shuffle, so even a heavily skewed key costs one shuffled row per input task.
The same expressions work in streaming aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from lendloom.functions.scalars import present, quote

ROW_COUNT = "count(*)"


def total(column: str) -> str:
    """Sum the non-missing values, returning 0 if there are none."""
    return f"coalesce(sum({present(column)}), 0D)"


def mean(column: str) -> str:
    """Average the non-missing values, returning null if there are none."""
    return f"avg({present(column)})"


def strict_sum(expression: str) -> str:
    """Sum the expression, returning null if any value is null."""
    return f"IF(count({expression}) = count(*), sum({expression}), NULL)"


def recency_weight(months_column: str) -> str:
    """Return 1 for last month, 1/2 for the month before and so on; null for month 0."""
    return f"try_divide(-1D, {quote(months_column)})"


def weighted_mean_from_sums(
    weighted_sum: str, weight_sum: str, abs_weight_sum: str
) -> str:
    """A weighted mean from its sums; null if the weights cancel.

    Weights that cancel leave a residue that depends on the order of addition, so their sum is
    compared with ``weight_size``, the sum of their magnitudes, rather than with zero.
    """
    quotient = f"nanvl(try_divide({weighted_sum}, {weight_sum}), NULL)"
    return f"IF(abs({weight_sum}) > 1e-13 * {abs_weight_sum}, {quotient}, NULL)"


def recency_mean(column: str, months_column: str) -> str:
    """Compute a recency-weighted mean. Unlike ``mean``, any missing value or weight yields null."""
    weight = recency_weight(months_column)
    weighted_sum = strict_sum(f"{present(column)} * {weight}")
    return weighted_mean_from_sums(
        weighted_sum, f"sum({weight})", f"sum(abs({weight}))"
    )


def latest_values(
    columns: Sequence[str], order: str, tiebreakers: Sequence[str]
) -> dict[str, str]:
    """Select each column from the row with the largest ``order``, then smallest ``tiebreakers``.

    Rows with a null ``order`` are ignored. The tiebreakers must be integer columns, so that ``~``
    reverses their sort order without overflow. All expressions share one aggregate.
    """
    sort_keys = [quote(order), *(f"~{quote(column)}" for column in tiebreakers)]
    value_columns = [
        column for column in columns if column != order and column not in tiebreakers
    ]
    fields = [
        f"{field} AS f{i}"
        for i, field in enumerate([*sort_keys, *map(quote, value_columns)])
    ]
    latest_row = f"max(IF({quote(order)} IS NULL, NULL, struct({', '.join(fields)})))"
    names = [order, *tiebreakers, *value_columns]
    return {
        c: f"{'~' if c in tiebreakers else ''}{latest_row}.f{names.index(c)}"
        for c in columns
    }
