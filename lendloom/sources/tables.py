"""Parquet tables stored at ``<folder>/<name>.parquet``, as one file or a folder of part files."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendloom.session import run_concurrently
from lendloom.sources.files import unique_folder_path, scratch_folder

# Maximum number of data-derived column names to collect to the driver.
MAX_COLUMNS = 10_000

_SCRATCH_FOLDER_SETTING = "lendloom.scratchFolder"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_tables(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Return the named tables in the given order, reading their schemas concurrently."""
    tables = run_concurrently(
        spark, (partial(read_table, spark, folder, name) for name in names)
    )
    return dict(zip(names, tables))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | str,
    **options: str,
) -> DataFrame:
    """Read the table as a file stream; options like ``maxBytesPerTrigger`` set the batch size."""
    reader = spark.readStream.schema(schema).options(**options)
    # The file source accepts a single file only through a glob pattern, hence the braces.
    return reader.parquet(f"{folder}/{{{name}}}.parquet")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage so it is computed once and survives executor loss."""
    return write_table(df, new_table_path(df.sparkSession, purpose))


@contextmanager
def temporary_tables(spark: SparkSession, purpose: str) -> Iterator[None]:
    """On exit, delete all tables that ``materialize`` wrote in the block or any of its threads."""
    sc = spark.sparkContext
    previous_folder = sc.getLocalProperty(_SCRATCH_FOLDER_SETTING)
    with scratch_folder(spark, purpose) as temp_folder:
        sc.setLocalProperty(_SCRATCH_FOLDER_SETTING, temp_folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_FOLDER_SETTING, previous_folder)


def materialize_and_clean_up(
    spark: SparkSession, purpose: str, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate tables."""
    path = new_table_path(spark, purpose)
    with temporary_tables(spark, f"{purpose}-steps"):
        return write_table(job(), path)


def new_table_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique table path in the folder that ``materialize`` currently writes to."""
    return unique_folder_path(
        spark,
        purpose,
        within=spark.sparkContext.getLocalProperty(_SCRATCH_FOLDER_SETTING),
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame for fitted state or a report, without Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if they exceed ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows
