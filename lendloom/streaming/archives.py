"""Ingest CSV records from incoming ZIP archives into a landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.sources.archives import unpack_archives
from lendloom.sources.csv_text import explode_records
from lendloom.streaming.sinks import StreamJob, append_to_table

LANDED = "landed"
RAGGED = "ragged"
UNREADABLE = "unreadable"
EMPTY = "empty"


def land_archives(archives: DataFrame, folder: str) -> StreamJob:
    """Append each record as untyped fields, with its source archive, member and row position.

    The table is partitioned by ``status``: 'landed' for records whose field count matches the
    header, 'ragged' and 'unreadable' for quarantined data, and 'empty' for members without records.
    A single sink commits all four together. Only a member's first row includes its ``header``. If
    any CSV member is corrupt, no records from that archive are landed.
    """
    status_expr = f"""CASE WHEN damage IS NOT NULL THEN '{UNREADABLE}' WHEN record IS NULL THEN '{EMPTY}'
        WHEN size(fields) = size(header) THEN '{LANDED}' ELSE '{RAGGED}' END"""
    landing_df = explode_records(
        unpack_archives(archives), keep_empty_files=True
    ).selectExpr(
        "delivery_id",
        "file_name",
        "coalesce(member_name, '') AS member_name",
        "row_ord",
        "IF(row_ord > 0, NULL, header) AS header",
        "fields",
        "damage",
        f"{status_expr} AS status",
    )
    return append_to_table(landing_df, folder, partition_by=["status"])


def landing_summary(landing_df: DataFrame) -> DataFrame:
    """Compute ``is_readable``, ``n_records`` and ``n_ragged`` for each archive member."""
    return landing_df.groupBy("delivery_id", "file_name", "member_name").agg(
        F.expr(f"bool_and(status <> '{UNREADABLE}') AS is_readable"),
        F.expr("count(row_ord) AS n_records"),
        F.expr(f"count_if(status = '{RAGGED}') AS n_ragged"),
    )
