"""A lookup table range-partitioned on an integer key, so selective lookups read few files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.functions.scalars import array, quote
from lendloom.operators.joins import BROADCAST_BYTES, INTEGER_BYTES

_RANGE_COLUMN = "key_range"


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table with one key range per shuffle partition; ``starts`` maps each to its minimum key."""

    rows: DataFrame
    key: str
    starts: dict[int, int]

    @classmethod
    def write(cls, df: DataFrame, key: str, path: str) -> RangePartitionedTable:
        """Overwrite the table at ``path`` with ``df`` sorted by key, dropping null keys."""
        partitioned_df = df.dropna(subset=[key]).repartitionByRange(key)
        tagged_df = partitioned_df.withColumn(_RANGE_COLUMN, F.spark_partition_id())
        writer = tagged_df.sortWithinPartitions(_RANGE_COLUMN, key).write.partitionBy(
            _RANGE_COLUMN
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            path
        )
        stored_df = df.sparkSession.read.schema(tagged_df.schema).parquet(path)
        return cls(
            stored_df,
            key,
            dict(sorted(stored_df.groupBy(_RANGE_COLUMN).min(key).collect())),
        )

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, or a superset if there are too many to broadcast."""
        key = quote(self.key)
        starts = array(map(str, self.starts.values()), "BIGINT")
        position_expr = f"size(filter({starts}, _start -> _start <= {key}))"
        n_keys, min_key, max_key, positions = keys.selectExpr(
            f"count({key})",
            f"min({key})",
            f"max({key})",
            f"collect_set({position_expr})",
        ).first()
        range_ids = [
            range_id
            for pos, range_id in enumerate(self.starts, start=1)
            if pos in positions
        ]
        # The min/max bounds let Parquet skip row groups and pages within the scanned files.
        predicate = F.col(_RANGE_COLUMN).isin(range_ids) & F.col(key).between(
            min_key, max_key
        )
        pruned_df = self.rows.filter(predicate).drop(_RANGE_COLUMN)
        if n_keys * INTEGER_BYTES > BROADCAST_BYTES:
            return pruned_df
        return pruned_df.join(F.broadcast(keys.select(key)), self.key, "left_semi")

    def attach_to(self, df: DataFrame) -> DataFrame:
        return df.join(self.rows_for(df), self.key, "left")
