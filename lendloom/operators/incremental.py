"""Monthly history features that update incrementally without rereading earlier rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendloom.functions.aggregates import (
    latest_values,
    recency_weight,
    strict_sum,
    weighted_mean_from_sums,
)
from lendloom.functions.scalars import alias_expressions, present, quote
from lendloom.operators.rollups import roll_up
from lendloom.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class HistorySummary:
    """Row count, recency-weighted ``means`` and the latest ``statuses`` per key.

    Means cannot be merged directly, so a summary stores their partial sums. Each history row is
    itself a summary, and merging summaries in any order is equivalent to one pass over all rows.
    """

    key: str
    months: str
    tiebreak: Sequence[str]
    means: Sequence[str]
    statuses: Sequence[str]

    @property
    def _latest_row(self) -> list[str]:
        return [self.months, *self.tiebreak, *self.statuses]

    def summarize(self, df: DataFrame) -> DataFrame:
        weight = recency_weight(self.months)
        summary_exprs = {
            "n_rows": "1L",
            "first_month": quote(self.months),
            "weight_sum": weight,
            "weight_size": f"abs({weight})",
            **{
                f"weighted_{column}": f"{present(column)} * {weight}"
                for column in self.means
            },
        }
        return self.merge(
            df.selectExpr(
                *map(quote, [self.key, *self._latest_row]),
                *alias_expressions(summary_exprs),
            )
        )

    def merge(self, summaries_df: DataFrame) -> DataFrame:
        sum_cols = [
            "weight_sum",
            "weight_size",
            *(f"weighted_{column}" for column in self.means),
        ]
        aggregates = {
            "n_rows": "sum(n_rows)",
            "first_month": "min(first_month)",
            **{column: strict_sum(quote(column)) for column in sum_cols},
            **latest_values(self._latest_row, self.months, self.tiebreak),
        }
        return roll_up(summaries_df, self.key, aggregates)

    def upsert(self, table: KeyedTable, batch_df: DataFrame, batch_id: str) -> bool:
        """Merge a batch of history rows into a stored summary. Return False if already applied."""
        versions = table.versions()
        if any(version.batch == batch_id for version in versions):
            return False
        updates_df = self.summarize(batch_df)
        if versions:
            existing_df = table.read().join(
                updates_df.select(quote(self.key)), self.key, "left_semi"
            )
            updates_df = self.merge(updates_df.unionByName(existing_df))
        return table.upsert(updates_df, batch_id)

    def features(self, summaries_df: DataFrame) -> DataFrame:
        """Return the key, ``n_rows``, means, ``first_month``, ``latest_month`` and statuses."""
        mean_exprs = {
            column: weighted_mean_from_sums(
                quote(f"weighted_{column}"), "weight_sum", "weight_size"
            )
            for column in self.means
        }
        return summaries_df.selectExpr(
            quote(self.key),
            "n_rows",
            *alias_expressions(mean_exprs),
            "first_month",
            f"{quote(self.months)} AS latest_month",
            *map(quote, self.statuses),
        )
