"""Identifiers, literals and per-row expressions."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

MISSING_LABEL = "NULL"


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string literal, hex-encoding values with special characters to avoid escaping."""
    if re.fullmatch(r"[\w ,.:/-]*", value, re.ASCII):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def number(value: float) -> str:
    """Build a double literal with no loss of precision."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"


def array(items: Iterable[str], element_type: str) -> str:
    """Build an array of expressions that keeps its element type even when empty."""
    return f"CAST(array({', '.join(items)}) AS ARRAY<{element_type}>)"


def string_array(values: Iterable[str]) -> str:
    """Build an array literal of strings."""
    return array(map(text, values), "STRING")


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to aliased expressions for ``selectExpr``."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]


def present(column: str) -> str:
    """Cast the column to double, replacing NaN with null."""
    return f"nanvl(CAST({quote(column)} AS DOUBLE), NULL)"


def fill_missing_with_zero(column: str) -> str:
    """Cast the column to double, replacing null and NaN with 0."""
    return f"coalesce({present(column)}, 0D)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two columns, returning null if either is missing or the denominator is zero."""
    return f"nanvl(try_divide(CAST({quote(numerator)} AS DOUBLE), {quote(denominator)}), NULL)"


def scale_column(column: str, shift: float, divisor: float) -> str:
    """Fill missing values with 0, then compute ``(x - shift) / divisor``."""
    return f"({fill_missing_with_zero(column)} - {number(shift)}) / {number(divisor)}"


def label(column: str, missing_label: str = MISSING_LABEL) -> str:
    """Cast the column to a category label, treating null as its own category."""
    return f"coalesce(CAST({quote(column)} AS STRING), {text(missing_label)})"


def seeded_hash(keys: Iterable[str], seed: int) -> str:
    """Compute a deterministic 64-bit hash of the seed and the key columns."""
    return f"xxhash64({int(seed)}L, {', '.join(map(quote, keys))})"
