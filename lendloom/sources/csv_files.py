"""Write and read folders of CSV files with headers, using options that round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendloom.operators.projections import nan_to_null

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted line breaks make a CSV file unsplittable, so each part file must fit in a single task.
ROWS_PER_FILE = 250_000


def sink_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV export at ``path`` and read it back.

    Every part file has a header. Null, NaN and empty strings are written as empty fields. Blank
    lines are skipped, so a table with missing values needs a second column, such as its key.
    """
    writer = nan_to_null(df).write.mode("overwrite")
    writer.options(**_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )
    return read_csv_export(df.sparkSession, path, df.schema)


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a ``sink_csv`` export. Only empty fields become null, and headers must match the schema."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
