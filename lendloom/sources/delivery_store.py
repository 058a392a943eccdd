"""Ingest deliveries into typed Parquet tables, tracking both valid and invalid records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendloom.functions.csv_syntax import column_names
from lendloom.functions.scalars import string_array
from lendloom.operators.projections import stack
from lendloom.session import run_concurrently
from lendloom.sources import files
from lendloom.sources.archives import spread_blocks
from lendloom.sources.deliveries import (
    BATCH_DELIVERIES,
    BUNDLE_NAME,
    REJECTED,
    id_ranges,
    land_records,
    landed_ddl,
    of_deliveries,
    stage_deliveries,
)
from lendloom.sources.tables import create_small_dataframe, write_table

# Sort key that defines the record order within a table.
POSITION_COLUMNS = ("delivery_id", "row_ord")

_ORIGINS_SCHEMA = "delivery_id bigint, origin string, reason string"
_VALIDATION_SCHEMA = (
    "delivery_id bigint, row_ord bigint, n_missing int, reason string, record string, "
    "verdict string"
)
_LEDGER_SCHEMA = (
    "delivery_id bigint, table_name string, origin string, n_rows bigint, n_bad bigint, "
    "n_missing bigint"
)


def table_name(member: str) -> str:
    return member.removesuffix(".csv").lower()


class DeliveryStore:
    """A folder of typed tables to which each complete delivery is appended exactly once.

    ``schemas`` maps every member of a delivery to its declared schema. ``table_names`` limits which
    tables are stored; a delivery must still be complete to be accepted. Deliveries are written in
    numbered batches, and a batch is committed once its marker file exists. Readers ignore an
    uncommitted batch and the next ingest overwrites it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: Mapping[str, StructType],
        bundle_name: str = BUNDLE_NAME,
        table_names: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schemas = dict(schemas)
        self.bundle_name = bundle_name
        members = {table_name(member): member for member in schemas}
        self.members = {name: members[name] for name in table_names or members}

    def ingest(self, archives: DataFrame, batch_size: int = BATCH_DELIVERIES) -> None:
        """Load new deliveries and retry previously rejected ones."""
        pending = archives.select("delivery_id").distinct()
        if is_restart := self._n_batches() > 0:
            loaded = self.deliveries().filter(F.col("origin") != REJECTED)
            pending = pending.join(loaded, "delivery_id", "left_anti")
        for id_filter in id_ranges(pending, batch_size):
            batch = archives.filter(id_filter)
            with files.scratch_folder(self.spark, "ingest") as scratch:
                origins, blocks = stage_deliveries(
                    (
                        of_deliveries(batch, pending.filter(id_filter))
                        if is_restart
                        else batch
                    ),
                    list(self.schemas),
                    set(self.members.values()),
                    self.bundle_name,
                    scratch,
                )
                if is_restart:
                    new_origins = origins.join(
                        self.deliveries(), ["delivery_id", "origin"], "left_anti"
                    )
                    origins = write_table(new_origins, f"{scratch}/news")
                if not (is_restart and origins.isEmpty()):
                    self._load(origins, blocks)

    def table(self, name: str) -> DataFrame:
        """Return a table's valid records, with ``delivery_id``, ``row_ord`` and ``origin``."""
        rows = self._read(
            name, landed_ddl(self.schemas[self.members[name]], "origin string")
        )
        return rows.filter("verdict = 'good'").drop("verdict")

    def quarantine(self) -> DataFrame:
        """Return the raw invalid records from all tables, with the failure ``reason``."""
        invalid_records = self._verdicts().filter("verdict = 'bad'")
        return invalid_records.select(
            "delivery_id", "table_name", "row_ord", "reason", "record"
        )

    def deliveries(self) -> DataFrame:
        """Return each delivery with its ``origin`` and the ``reason`` for any fallback or rejection."""
        return self._current(self._read("deliveries", _ORIGINS_SCHEMA))

    def ledger(self) -> DataFrame:
        """Return valid record, invalid record and missing field counts per delivery and table.

        Missing fields are counted in valid records only.
        """
        return self._current(self._read("ledger", _LEDGER_SCHEMA))

    def undeclared_columns(self) -> DataFrame:
        """Return the ``member_name`` and ``column_name`` of source columns not in their schema."""
        return self._read(
            "undeclared", "member_name string, column_name string"
        ).distinct()

    def _current(self, entries: DataFrame) -> DataFrame:
        """Filter out rejection entries for deliveries that were loaded in a later batch."""
        if self._n_batches() < 2:
            return entries
        loaded = entries.filter(F.col("origin") != REJECTED)
        rejected = entries.filter(F.col("origin") == REJECTED)
        return loaded.unionByName(rejected.join(loaded, "delivery_id", "left_anti"))

    def _load(self, origins: DataFrame, blocks: DataFrame) -> None:
        batch_id = self._n_batches()

        def load_table(name: str) -> None:
            member_blocks = spread_blocks(
                blocks.filter(F.col("member_name") == self.members[name])
            )
            land_records(
                member_blocks,
                self.schemas[self.members[name]],
                self._folder(name, batch_id),
            )

        audit_tables = {"deliveries": origins, "undeclared": self._undeclared(blocks)}
        writes = (
            partial(write_table, df, self._folder(name, batch_id))
            for name, df in audit_tables.items()
        )
        run_concurrently(
            self.spark, [*(partial(load_table, name) for name in self.members), *writes]
        )
        write_table(self._count(origins, batch_id), self._folder("ledger", batch_id))
        files.write_bytes(self.spark, f"{self.path}/_batches/{batch_id}", b"")

    def _undeclared(self, blocks: DataFrame) -> DataFrame:
        declared = [
            f"{m}/{f.name.lower()}"
            for m, fields in self.schemas.items()
            for f in fields
        ]
        headers = (
            blocks.filter("first_row = 0").select("member_name", "header").distinct()
        )
        header_columns = headers.withColumn(
            "column_name", F.explode(F.expr(column_names("header")))
        )
        is_declared = F.expr("concat(member_name, '/', lower(column_name))").isin(
            declared
        )
        return header_columns.filter(~is_declared).drop("header")

    def _count(self, origins: DataFrame, batch_id: int) -> DataFrame:
        keys = ["delivery_id", "table_name"]
        counts = (
            self._verdicts(batch_id)
            .groupBy(keys)
            .agg(
                F.expr("count_if(verdict = 'good') AS n_rows"),
                F.expr("count_if(verdict = 'bad') AS n_bad"),
                F.expr("sum(n_missing) AS n_missing"),
            )
        )
        table_name_expr = f"explode({string_array(self.members)}) AS table_name"
        expected = origins.selectExpr("delivery_id", table_name_expr, "origin")
        return expected.join(counts, keys, "left").fillna(0)

    def _verdicts(self, batch_id: int | None = None) -> DataFrame:
        tables = {
            name: self._read(name, _VALIDATION_SCHEMA, batch_id)
            for name in self.members
        }
        return stack(tables, "table_name")

    def _n_batches(self) -> int:
        return len(files.list_names(self.spark, f"{self.path}/_batches"))

    def _folder(self, name: str, batch_id: int) -> str:
        return f"{self.path}/{name}/batch={batch_id}"

    def _read(self, name: str, ddl: str, batch_id: int | None = None) -> DataFrame:
        """Read the given batch, even if uncommitted, or all committed batches by default."""
        n_batches = self._n_batches() if batch_id is None else batch_id + 1
        if not n_batches:
            return create_small_dataframe(self.spark, [], ddl)
        rows = self.spark.read.schema(f"{ddl}, batch int").parquet(
            f"{self.path}/{name}"
        )
        return rows.filter(f"batch >= {batch_id or 0} AND batch < {n_batches}").drop(
            "batch"
        )
