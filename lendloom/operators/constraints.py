"""Find rows that violate uniqueness, foreign key or value constraints.

Every check returns the failing rows as JSON in ``record``, with the number of identical failing
rows each represents in ``n_failed``. Keys are aggregated first, and only the violating keys are
joined back to their rows, using a skew-tolerant join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.functions.scalars import quote
from lendloom.operators.joins import BROADCAST_BYTES, INTEGER_BYTES, lookup_join
from lendloom.sources.tables import materialize


def violations(df: DataFrame, condition: Column | str) -> DataFrame:
    """Return the rows for which ``condition`` is true."""
    return df.filter(condition).select(_as_json(df), F.expr("1L AS n_failed"))


def orphans(df: DataFrame, key: str, parents: DataFrame) -> DataFrame:
    """Return the rows whose non-null integer ``key`` has no match in ``parents``."""
    unmatched_keys_df = (
        df.select(key).distinct().join(parents.select(key).distinct(), key, "left_anti")
    )
    return _get_violating_rows(df, [key], unmatched_keys_df).select(
        _as_json(df), F.expr("_copies AS n_failed")
    )


def repeated_keys(
    df: DataFrame, keys: Sequence[str], order: str | None = None
) -> DataFrame:
    """Return duplicates after the first row per integer key, ranked by ``order`` or a row hash."""
    sort_key = F.col(order) if order else F.xxhash64(*map(quote, df.columns))
    key_stats_df = df.groupBy(*keys).agg(
        F.count("*").alias("_n"), F.min(sort_key).alias("_first")
    )
    return (
        _get_violating_rows(df, keys, key_stats_df.filter("_n > 1").drop("_n"))
        .groupBy(
            _as_json(df), (sort_key == F.col("_first")).cast("int").alias("_spared")
        )
        .agg(F.sum("_copies").alias("_copies"))
        .selectExpr("record", "_copies - _spared AS n_failed")
        .filter("n_failed > 0")
    )


def _as_json(df: DataFrame) -> Column:
    return F.expr(f"to_json(struct({', '.join(map(quote, df.columns))}))").alias(
        "record"
    )


def _get_violating_rows(
    df: DataFrame, keys: Sequence[str], violating_keys_df: DataFrame
) -> DataFrame:
    """Return the rows with a violating key, each representing ``_copies`` identical rows."""
    lookup_df = materialize(
        violating_keys_df.withColumn("_offends", F.lit(True)), "offending-keys"
    )
    n_bytes = lookup_df.count() * len(lookup_df.columns) * INTEGER_BYTES
    if n_bytes <= BROADCAST_BYTES:
        counted_df = df.withColumn("_copies", F.expr("1L"))
    else:
        # Exact duplicates hash to the same salt, so aggregate them before the shuffle join.
        counted_df = df.groupBy(*map(quote, df.columns)).agg(
            F.count("*").alias("_copies")
        )
    return lookup_join(counted_df, lookup_df, keys, n_bytes).filter("_offends")
