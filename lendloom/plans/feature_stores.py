"""Feature stores that are updated incrementally by merging batches instead of being rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.functions.scalars import quote
from lendloom.operators.incremental import HistorySummary
from lendloom.plans.schemas import APPLICANT, MONTHS, ROW_ORD, TARGET
from lendloom.sources.keyed_table import KeyedTable

CHANGE_KIND = "change_kind"

CARD_SUMMARY = HistorySummary(
    key=APPLICANT,
    months=MONTHS,
    tiebreak=(ROW_ORD,),
    means=("amt_balance", "amt_drawings_current", "sk_dpd"),
    statuses=("name_contract_status",),
)


class CardFeatureStore:
    """Credit card features per applicant: row count, recency-weighted means and latest status."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, [APPLICANT])

    def merge(self, snapshots: DataFrame, batch_id: str) -> bool:
        """Merge card snapshots. An already processed ``batch_id`` is a no-op and returns False."""
        return CARD_SUMMARY.upsert(self.table, snapshots, batch_id)

    def read(self) -> DataFrame:
        return CARD_SUMMARY.features(self.table.read())


class ApplicantStore:
    """The wide applicant table; ``change_kind`` tracks inserts and updates since the last full load."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, [APPLICANT])

    def load(self, labelled_df: DataFrame, batch_id: str) -> bool:
        """Overwrite the table with the given wide rows."""
        return self.table.replace(
            labelled_df.withColumn(CHANGE_KIND, F.lit("unchanged")), batch_id
        )

    def merge(self, updates_df: DataFrame, batch_id: str) -> bool:
        """Upsert unlabelled wide rows, preserving the labels of existing applicants."""
        existing_df = self.read()
        existing_labels = existing_df.select(APPLICANT, TARGET, CHANGE_KIND)
        merged_df = updates_df.drop(TARGET).join(existing_labels, APPLICANT, "left")
        change_expr = f"IF({CHANGE_KIND} IN ('unchanged', 'updated'), 'updated', 'inserted') AS {CHANGE_KIND}"
        columns = (
            change_expr if column == CHANGE_KIND else quote(column)
            for column in existing_df.columns
        )
        return self.table.upsert(merged_df.selectExpr(*columns), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
