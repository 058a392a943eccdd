"""List delivered files as input DataFrames for the archive and CSV readers.

Files must be in numbered subfolders or directly in the given folder, which is assigned ID 0.
Files are referenced by path regardless of size, and tasks read them in chunks through PyArrow's
file systems. For storage accessible only through Hadoop, pass a table of file contents instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.sources.files import qualify_path


def _list_files(
    spark: SparkSession, folder: str, pattern: str, id_column: str
) -> DataFrame:
    reader = spark.read.format("binaryFile")
    files = reader.load(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
    relative_path = F.substr("path", F.lit(len(qualify_path(spark, folder)) + 2))
    file_name = F.substring_index("path", "/", -1).alias("file_name")
    return files.select(
        _parse_folder_number(relative_path).alias(id_column),
        file_name,
        "_metadata.file_path",
    )


def _parse_folder_number(relative_path: Column) -> Column:
    error_message = F.concat(F.lit("not in a numbered subfolder: "), relative_path)
    return (
        F.when(~relative_path.contains("/"), F.lit(0).cast("bigint"))
        .when(
            relative_path.rlike("^[0-9]+/[^/]+$"),
            F.substring_index(relative_path, "/", 1).cast("bigint"),
        )
        .otherwise(F.raise_error(error_message))
    )


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ZIP file with ``delivery_id``, ``file_name`` and ``file_path``."""
    return _list_files(spark, folder, "*.zip", "delivery_id")


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per CSV file with ``export_id``, ``file_name`` and ``file_path``."""
    return _list_files(spark, folder, "*.csv", "export_id")
