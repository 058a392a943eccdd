"""Load deliveries into tables whose schemas are inferred from the archive members."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.functions import csv_syntax as csv
from lendloom.functions.scalars import alias_expressions, text
from lendloom.session import run_concurrently
from lendloom.sources import files
from lendloom.sources.archives import spread_blocks
from lendloom.sources.csv_text import extract_named_fields
from lendloom.sources.deliveries import BUNDLE_NAME, id_ranges, stage_deliveries
from lendloom.sources.delivery_store import POSITION_COLUMNS, table_name
from lendloom.sources.tables import MAX_COLUMNS, collect_bounded, write_table


def load_inferred_tables(
    archives: DataFrame,
    members: Sequence[str],
    integer_columns: Collection[str],
    folder: str,
    bundle_name: str = BUNDLE_NAME,
) -> dict[str, DataFrame]:
    """Write one table per member to ``folder``, along with ``quarantine`` and ``deliveries``.

    Columns are the union of the loaded members' headers, lowercased and with spaces replaced by
    underscores. A record is invalid only if its field count is wrong or a value in one of the
    ``integer_columns`` is missing or not an integer. Other columns are inferred as double if all
    their values in valid records are numeric, and as string otherwise. A new delivery can change
    an inferred type, so every call does a full reload.
    """
    spark = archives.sparkSession
    with files.scratch_folder(spark, "inferred") as scratch:
        id_filters = id_ranges(archives.select("delivery_id").distinct()) or ["true"]
        batches = [
            stage_deliveries(
                archives.filter(id_filter),
                members,
                members,
                bundle_name,
                f"{scratch}/{batch_id}",
            )
            for batch_id, id_filter in enumerate(id_filters)
        ]
        origins, blocks = (
            reduce(lambda acc, df: acc.unionByName(df), dfs) for dfs in zip(*batches)
        )

        def load_table(member: str) -> DataFrame:
            name = table_name(member)
            member_blocks = blocks.filter(F.col("member_name") == member)
            columns = _column_names(
                _normalize_headers(member_blocks.filter("first_row = 0")), member
            )
            validated = _validate_records(
                _normalize_headers(member_blocks), columns, integer_columns
            )
            validated = write_table(validated, f"{scratch}/{name}")
            invalid_records = validated.filter("reason IS NOT NULL").drop("values")
            write_table(invalid_records, f"{folder}/quarantine/table_name={name}")
            typed_records = _cast_columns(
                validated.filter("reason IS NULL"), columns, integer_columns
            )
            return write_table(typed_records, f"{folder}/{name}")

        write_deliveries = partial(write_table, origins, f"{folder}/deliveries")
        *tables, _ = run_concurrently(
            spark,
            [*(partial(load_table, member) for member in members), write_deliveries],
        )
    return dict(zip(map(table_name, members), tables))


def _normalize_headers(blocks: DataFrame) -> DataFrame:
    header_expr = f"transform(header, _name -> {csv.normalize_column_name('_name')})"
    return spread_blocks(blocks).withColumn("header", F.expr(header_expr))


def _column_names(first_blocks: DataFrame, member: str) -> list[str]:
    """Return column names ordered by earliest position, raising on duplicate or reserved names."""
    headers = first_blocks.select("header").distinct()
    grouped = headers.selectExpr("header", "posexplode(header) AS (at, name)").groupBy(
        "name"
    )
    is_duplicate = F.expr("bool_or(array_position(header, name) <= at) AS is_repeated")
    columns = collect_bounded(
        grouped.agg(F.min("at").alias("at"), is_duplicate), MAX_COLUMNS, "columns"
    )
    if conflicts := sorted(
        row.name for row in columns if row.is_repeated or row.name in POSITION_COLUMNS
    ):
        raise ValueError(f"columns of {member} share a name: {', '.join(conflicts)}")
    return [row.name for row in sorted(columns, key=lambda row: (row.at, row.name))]


def _validate_records(
    blocks: DataFrame, columns: Sequence[str], integer_columns: Collection[str]
) -> DataFrame:
    """Return each record's string ``values``, plus the ``reason`` and raw ``record`` if invalid."""
    integer_checks = "".join(
        f" WHEN {csv.to_integer(f'values[{i}]')} IS NULL"
        f" THEN {text(f'missing or unfit value in {name}')}"
        for i, name in enumerate(columns)
        if name in integer_columns
    )
    field_count_error = "concat(size(fields), ' fields instead of ', size(header))"
    reason = F.expr(
        f"CASE WHEN size(fields) <> size(header) THEN {field_count_error}{integer_checks} END"
    )
    rows = extract_named_fields(blocks, columns).withColumn("reason", reason)
    return rows.selectExpr(
        *POSITION_COLUMNS, "values", "reason", "nvl2(reason, record, NULL) AS record"
    )


def _cast_columns(
    valid_records: DataFrame, columns: Sequence[str], integer_columns: Collection[str]
) -> DataFrame:
    cells = valid_records.selectExpr("posexplode(values) AS (at, value)")
    non_numeric_positions = (
        cells.filter(f"NOT {csv.is_number('value')}").select("at").distinct()
    )
    types = {columns[row.at]: "string" for row in non_numeric_positions.collect()}
    types |= dict.fromkeys(integer_columns, "bigint")
    casts = {
        c: f"try_cast(values[{i}] AS {types.get(c, 'double')})"
        for i, c in enumerate(columns)
    }
    return valid_records.selectExpr(*POSITION_COLUMNS, *alias_expressions(casts))
