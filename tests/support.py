"""Shared test helpers."""

import io
import os
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted in ascending order with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffled_columns(df: DataFrame) -> str:
    """Return the input columns of all Exchange nodes in the physical plan as one string."""
    return " ".join(
        re.findall(r"^\(\d+\) Exchange\nInput (.*)", physical_plan(df), re.MULTILINE)
    )


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing doubles with a tolerance."""
    column_types = [(field.name, _format_type(field.type)) for field in actual.schema]
    assert column_types == [
        (field.name, _format_type(field.type)) for field in expected.schema
    ]
    assert len(actual) == len(expected)
    sort_columns = (
        name for name, dtype in column_types if not dtype.startswith(("list", "double"))
    )
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, dtype in column_types:
        actual_col = actual[name]
        expected_col = expected[name]
        if dtype.startswith("list"):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if "double" in dtype:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    assert_same_table(df.toArrow(), connect_duckdb(folder).sql(sql).to_arrow_table())
