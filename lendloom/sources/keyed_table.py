"""A Parquet table that supports idempotent upserts of named batches."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendloom.sources import files
from lendloom.sources.tables import create_small_dataframe

_VERSION_COLUMN = "table_version"


class Version(NamedTuple):
    number: int
    is_full: bool
    batch: str


class KeyedTable:
    """A merge-on-read table with one row per key, for a single writer and concurrent readers.

    Each batch writes only its changed rows to a new folder, then creates an empty commit marker.
    Readers see only committed folders, so a failure at any point leaves the previous version
    readable, and a replayed batch is detected by its marker. After ``max_changes`` deltas have
    accumulated, the next batch compacts the table into a full snapshot to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        max_changes: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.max_changes = max_changes
        self._versions: list[Version] = []

    def versions(self) -> list[Version]:
        """Return all committed versions.

        A long-running stream creates many, so the listing is cached until a new folder appears.
        """
        if files.exists(self.spark, self._folder(len(self._versions))):
            markers = files.list_names(self.spark, f"{self.path}/_versions")
            parts = (marker.split(".", 2) for marker in markers)
            self._versions = [
                Version(int(n), kind == "full", batch) for n, kind, batch in parts
            ]
        return self._versions

    def read(self) -> DataFrame:
        """Read the latest version. A table with a known schema but no commits reads as empty."""
        active_versions = _get_active_versions(self.versions())
        if not active_versions and self.schema:
            return create_small_dataframe(self.spark, [], self.schema.toDDL())
        if not active_versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        snapshot, *deltas = active_versions
        base_df = self._read([snapshot]).drop(_VERSION_COLUMN)
        if not deltas:
            return base_df
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc(_VERSION_COLUMN))
        ranked_df = self._read(deltas).withColumn(
            "_age", F.row_number().over(newest_first)
        )
        unchanged_df = base_df.join(self._read(deltas), self.keys, "left_anti").select(
            base_df.columns
        )
        return unchanged_df.unionByName(
            ranked_df.filter("_age = 1").drop("_age", _VERSION_COLUMN)
        )

    def upsert(self, rows: DataFrame, batch_name: str) -> bool:
        """Upsert ``rows``, which must be unique by key. Return False if the batch already exists."""
        return self._commit(rows, batch_name, is_full=False)

    def replace(self, rows: DataFrame, batch_name: str) -> bool:
        """Overwrite the table with ``rows``. Return False if the batch already exists."""
        return self._commit(rows, batch_name, is_full=True)

    def superseded_folders(self) -> list[str]:
        """Return the folders the current version no longer needs, for a retention job to delete."""
        versions = self.versions()
        return [
            self._folder(version.number)
            for version in versions[: -len(_get_active_versions(versions))]
        ]

    def _commit(self, rows: DataFrame, batch_name: str, is_full: bool) -> bool:
        if not re.fullmatch(r"[\w.=-]+", batch_name):
            raise ValueError(
                f"a batch name must be usable as a file name: {batch_name!r}"
            )
        versions = self.versions()
        if any(version.batch == batch_name for version in versions):
            return False
        if not is_full and len(_get_active_versions(versions)) > self.max_changes:
            rows = rows.unionByName(self.read().join(rows, self.keys, "left_anti"))
            is_full = True
        version_number = len(versions)
        rows.write.mode("overwrite").parquet(self._folder(version_number))
        kind = "full" if is_full or not versions else "changes"
        files.write_bytes(
            self.spark,
            f"{self.path}/_versions/{version_number:09}.{kind}.{batch_name}",
            b"",
        )
        self._versions = [
            *versions,
            Version(version_number, kind == "full", batch_name),
        ]
        self.schema = rows.schema if kind == "full" else self.schema
        return True

    def _folder(self, version_number: int) -> str:
        return f"{self.path}/{_VERSION_COLUMN}={version_number}"

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if self.schema:
            reader = reader.schema(self.schema)
        return reader.parquet(*(self._folder(version.number) for version in versions))


def _get_active_versions(versions: list[Version]) -> list[Version]:
    """Return the latest full snapshot and the deltas committed after it."""
    return versions[
        max((version.number for version in versions if version.is_full), default=0) :
    ]
