"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from lendloom.plans.schemas import IDS, ROW_ORD, TARGET, table_schema


def columns_of_type(table: str, *types: str) -> list[str]:
    """Return a table's columns of the given types, excluding ID, row order and target columns."""
    fields = (
        field
        for field in table_schema(table)
        if field.name not in (*IDS, ROW_ORD, TARGET)
    )
    return [field.name for field in fields if field.dataType.simpleString() in types]


def numbers(table: str) -> list[str]:
    return columns_of_type(table, "double", "int")


def select_list(columns: Iterable[str], build_expr: Callable[[str], str]) -> str:
    return ", ".join(f"{build_expr(column)} AS {column}" for column in columns)


def listed(items: Iterable[str]) -> str:
    return f"[{', '.join(items)}]"


def names(columns: Iterable[str]) -> str:
    return listed(f"'{column}'" for column in columns)


def unpivot_columns(
    columns: Sequence[str], build_expr: Callable[[str], str], value_column: str
) -> str:
    """Build a select list that unpivots columns into rows of ``feature``, ``position`` and value."""
    return (
        f"unnest({names(columns)}) AS feature, unnest(range({len(columns)})) AS position, "
        f"unnest({listed(map(build_expr, columns))}) AS {value_column}"
    )


def present(column: str) -> str:
    """Build an expression that converts NaN to null, detecting NaN by its string representation.

    DuckDB's optimizer relies on Parquet statistics, which omit NaN, and folds ``isnan`` to false.
    """
    return f"IF({column}::VARCHAR LIKE '%nan', NULL, {column}::DOUBLE)"


def zero_filled(column: str) -> str:
    return f"coalesce({present(column)}, 0)"


def label(column: str) -> str:
    return f"coalesce({column}::VARCHAR, 'NULL')"


def ratio(numerator: str, denominator: str) -> str:
    return f"{present(numerator)} / nullif({present(denominator)}, 0)"


def mean(column: str) -> str:
    return f"avg({present(column)})"


def recency_mean(column: str) -> str:
    weight = "(-1 / nullif(months_balance, 0))"
    return (
        f"CASE WHEN bool_and({present(column)} IS NOT NULL AND months_balance <> 0) "
        f"THEN sum({weight} * {column}) / nullif(sum({weight}), 0) END"
    )


def latest(column: str) -> str:
    return f"first({column} ORDER BY months_balance DESC, row_ord)"


COHORTS = """(
    SELECT 'train' AS cohort, * FROM application_train
    UNION ALL BY NAME SELECT 'new' AS cohort, * FROM application_new
)"""

# LOG_LOSS and SCORE_BIN expect rows with a score column p and a boolean label column y.
LOG_LOSS = """avg(CASE WHEN p IS NULL THEN NULL
    WHEN y THEN -ln(least(greatest(p, 1e-7), 1 - 1e-7))
    ELSE -ln(1 - least(greatest(p, 1e-7), 1 - 1e-7)) END)"""
SCORE_BIN = "greatest(1, ceil(199 * p))"


def rank_metrics_sql(
    predictions_sql: str, group_by: str, rank_by: str = SCORE_BIN
) -> str:
    """Build a subquery of per-group metrics, computing AUC from the rank sum of the positives."""
    return f"""(
    SELECT {group_by}, count(*) AS n_rows, count(*) FILTER (y) AS n_pos, n_rows - n_pos AS n_neg,
        {LOG_LOSS} AS log_loss, avg(((p > 0.5) = y)::INT) AS accuracy,
        (sum(mid_rank) FILTER (y) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
    FROM (
        SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank FROM {predictions_sql}
        WHERE p IS NOT NULL WINDOW w AS (PARTITION BY {group_by} ORDER BY {rank_by})
    ) GROUP BY {group_by}
)"""
