"""Parse CSV content in a DataFrame while preserving each record's position in its file.

Spark's built-in CSV reader discards record positions and supports only one null token, so files
are split into *blocks* instead. A block is a chunk of consecutive records with the columns
``header``, ``first_row`` and ``records``, plus the columns that identify its file. Every file has
at least one block. Blocks are shuffled before parsing, so the records of one very large file are
split, validated and cast in parallel across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from lendloom.functions import csv_syntax as csv
from lendloom.functions.scalars import array, alias_expressions, string_array
from lendloom.operators.joins import INTEGER_BYTES, lookup_join
from lendloom.session import shuffle_partitions
from lendloom.sources.files import unique_folder_path
from lendloom.sources.record_runs import (
    BLOCK_FIELDS,
    open_text_stream,
    iter_blocks,
    to_arrow_batches,
    open_seekable,
)
from lendloom.sources.tables import MAX_COLUMNS, collect_bounded, materialize

BLOCK_COLUMNS = ("header", "first_row", "records")


def _file_columns(blocks: DataFrame) -> list[str]:
    return [column for column in blocks.columns if column not in BLOCK_COLUMNS]


def read_text_blocks(
    files: DataFrame, keys: Sequence[str], name_blanks: bool = True
) -> DataFrame:
    """Split files into blocks. Each input row has ``keys`` and ``file_text`` or ``file_path``.

    Files are read in bounded chunks, and invalid UTF-8 bytes are replaced with U+FFFD. Blank header
    fields are named 'Unnamed: <position>', or left empty if ``name_blanks`` is false.
    """
    passthrough_schema = to_arrow_schema(files.drop("file_text", "file_path").schema)
    schema = pa.schema([*passthrough_schema, *BLOCK_FIELDS])

    def iter_file_blocks(batch: pa.RecordBatch) -> Iterator[dict]:
        for row_index, file_metadata in enumerate(
            batch.select(passthrough_schema.names).to_pylist()
        ):
            with open_text_stream(_open(batch, row_index), errors="replace") as stream:
                yield from (file_metadata | block for block in iter_blocks(stream))

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_arrow_batches(
            chain.from_iterable(map(iter_file_blocks, batches)), schema
        )

    header_expr = (
        csv.column_names("header") if name_blanks else csv.header_fields("header")
    )
    return (
        files.mapInArrow(split_into_blocks, from_arrow_schema(schema))
        # Set the partition count explicitly: text can compress 100x, so its size is misleading.
        .repartition(
            shuffle_partitions(files.sparkSession), *keys, "first_row"
        ).withColumn("header", F.expr(header_expr))
    )


def _open(files: pa.RecordBatch, row_index: int) -> BinaryIO:
    if "file_path" in files.schema.names:
        return open_seekable(files["file_path"][row_index].as_py())
    return pa.BufferReader(files["file_text"][row_index].as_buffer() or b"")


def store_blocks(
    blocks: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write blocks to a new Parquet folder for reuse and read them back."""
    # Small row groups limit memory use; readers otherwise buffer thousands of rows at once.
    row_group_options = {
        "parquet.block.size": 16 << 20,
        "parquet.page.size.row.check.max": 100,
    }
    blocks.write.options(**row_group_options).partitionBy(*partition_by).parquet(path)
    return blocks.sparkSession.read.schema(blocks.schema).parquet(path)


def lowercase_headers(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn(
        "header", F.expr("transform(header, _name -> lower(_name))")
    )


def explode_records(blocks: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Return one row per record with ``header``, ``row_ord``, the raw ``record`` and its ``fields``.

    If ``keep_empty_files`` is true, a file with no records produces one row with a null record.
    """
    passthrough_columns = [*_file_columns(blocks), "header"]
    # A non-outer posexplode would make Spark split every block early to check that it is not empty.
    rows = blocks.selectExpr(
        *passthrough_columns, "first_row", "posexplode_outer(records) AS (_at, record)"
    )
    if not keep_empty_files:
        rows = rows.where("record IS NOT NULL")
    return rows.selectExpr(
        *passthrough_columns,
        "first_row + _at AS row_ord",
        "record",
        f"{csv.split_fields('record')} AS fields",
    )


def extract_named_fields(blocks: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode records and add a ``values`` array of the named fields, null where absent or missing."""
    indices_expr = f"transform({string_array(names)}, _name -> int(array_position(header, _name)) - 1)"
    # Unroll the lookups, or Spark would inline the split into a lambda and repeat it for every name.
    fields_expr = array(
        (f"get(fields, _slots[{i}])" for i in range(len(names))), "STRING"
    )
    values_expr = f"transform({fields_expr}, _field -> {csv.null_if_missing('_field')})"
    rows = explode_records(blocks.withColumn("_slots", F.expr(indices_expr)))
    return rows.withColumn("values", F.expr(values_expr)).drop("_slots")


def parse_typed_records(blocks: DataFrame, schema: StructType) -> DataFrame:
    """Validate and cast records using a declared schema, matching headers case-insensitively.

    Valid records have typed columns, ``n_missing`` and a null ``reason``. Invalid records have a
    ``reason`` and the raw ``record``. A record is invalid if its field count differs from the
    header's, a value does not match its column type, or an integer column has a missing value.
    """
    types = [field.dataType.simpleString() for field in schema]
    if unsupported := set(types) - {"int", *csv.TYPES}:
        raise ValueError(f"unsupported CSV column types: {sorted(unsupported)}")
    value = "values[_i]"
    is_invalid = f"""CASE {string_array(types)}[_i]
        WHEN 'double' THEN NOT {csv.is_number(value)}
        WHEN 'bigint' THEN {csv.to_integer(value)} IS NULL
        WHEN 'int' THEN {csv.to_integer(value, "int")} IS NULL END"""
    first_invalid_column = (
        f"get(filter({string_array(schema.names)}, (_name, _i) -> {is_invalid}), 0)"
    )
    reason = f"""IF(size(fields) = size(header),
        concat('missing or unfit value in ', {first_invalid_column}),
        concat(size(fields), ' fields instead of ', size(header)))"""
    rows = extract_named_fields(
        lowercase_headers(blocks), [name.lower() for name in schema.names]
    )
    return rows.withColumn("reason", F.expr(reason)).selectExpr(
        *_file_columns(blocks),
        "row_ord",
        *_cast_expressions(schema.names, types),
        "IF(reason IS NULL, size(values) - size(array_compact(values)), 0) AS n_missing",
        "reason",
        "IF(reason IS NULL, NULL, record) AS record",
    )


def _cast_expressions(names: Sequence[str], types: Sequence[str]) -> list[str]:
    return alias_expressions(
        {name: f"try_cast(values[{i}] AS {types[i]})" for i, name in enumerate(names)}
    )


def cells(blocks: DataFrame, pad_short: bool) -> DataFrame:
    """Return one row per cell with ``row_ord``, ``column_no``, ``column_name`` and ``value``.

    A record is malformed if it has more fields than its header, or fewer unless ``pad_short`` is
    true. Malformed records and empty files produce cells with a null ``row_ord`` and ``value``,
    which preserves their column names.
    """
    passthrough_columns = _file_columns(blocks)
    is_well_formed = f"size(fields) {'<=' if pad_short else '='} size(header)"
    rows = explode_records(blocks, keep_empty_files=True).selectExpr(
        *passthrough_columns,
        f"IF({is_well_formed}, row_ord, NULL) AS row_ord",
        "header",
        f"IF({is_well_formed} AND fields IS NOT NULL, fields, array()) AS fields",
    )
    explode_expr = "posexplode(arrays_zip(header, fields)) AS (column_no, _cell)"
    return rows.selectExpr(*passthrough_columns, "row_ord", explode_expr).selectExpr(
        *passthrough_columns,
        "row_ord",
        "column_no",
        "_cell.header AS column_name",
        f"{csv.null_if_missing('_cell.fields')} AS value",
    )


def infer_types(
    blocks: DataFrame, group_by: Sequence[str], pad_short: bool
) -> DataFrame:
    """Infer the narrowest ``data_type`` that fits each group of cells, and count its values."""
    return (
        cells(blocks, pad_short)
        .withColumn("_rank", F.expr(csv.type_rank("value")))
        .groupBy(*group_by)
        .agg(
            F.expr(csv.type_name("max(_rank)")).alias("data_type"),
            F.count("value").alias("n_values"),
            (F.count("row_ord") - F.count("value")).alias("n_missing"),
            F.min("column_no").alias("first_position"),
        )
    )


def scan_csv_cells(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Read files of any schema into a long-format cell table, inferring types per file and column.

    Files are read and split once, and the blocks are materialized. The inferred types are joined
    to the blocks rather than to the far more numerous cells, which avoids shuffling the cells.
    """
    blocks = store_blocks(
        read_text_blocks(files, keys),
        unique_folder_path(files.sparkSession, "csv-blocks"),
    )
    column_types = infer_types(blocks, [*keys, "column_no"], pad_short=True)
    ordered_types = F.expr(
        "sort_array(collect_list(struct(column_no, data_type))).data_type AS _types"
    )
    types_by_file = materialize(
        column_types.groupBy(*keys).agg(ordered_types), "csv-types"
    )
    row_bytes = (
        F.octet_length(F.concat_ws("", *keys)) + (F.size("_types") + 1) * INTEGER_BYTES
    )
    n_bytes = types_by_file.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        cells(
            lookup_join(blocks, types_by_file, keys, n_bytes, deal_by=["first_row"]),
            pad_short=True,
        )
        .where("row_ord IS NOT NULL")
        .withColumn("data_type", F.expr("_types[column_no]"))
        .selectExpr(
            *keys,
            "row_ord",
            "column_no",
            "column_name",
            "data_type",
            "IF(data_type = 'string', NULL, try_cast(value AS DOUBLE)) AS number_value",
            "IF(data_type = 'string', value, NULL) AS text_value",
        )
    )


def scan_csv(blocks: DataFrame) -> DataFrame:
    """Parse a dataset's files into one table, matching columns by name and inferring types.

    Records with too few fields are padded with nulls. Records with too many are dropped, leaving
    gaps in ``row_ord``.
    """
    column_types = infer_types(blocks, ["column_name"], pad_short=True)
    columns = collect_bounded(column_types, MAX_COLUMNS, "distinct column names")
    columns.sort(key=lambda column: (column.first_position, column.column_name))
    names = [column.column_name for column in columns]
    types = [column.data_type for column in columns]
    rows = extract_named_fields(blocks, names).where("size(fields) <= size(header)")
    return rows.selectExpr(
        *_file_columns(blocks), "row_ord", *_cast_expressions(names, types)
    )
