import pytest

from lendloom.sources.tables import read_table
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import data_dir


@pytest.fixture(scope="session")
def odd_docs(table):
    return with_conflicting_columns(table(DOCS_SCHEMA, *EDGE_CASE_ROWS)).repartition(2)


@pytest.fixture(scope="session")
def no_docs(table):
    return table(DOCS_SCHEMA)


@pytest.fixture(scope="session")
def stored(spark):
    """Read a table from the test dataset at the given scale factor."""
    return lambda name, scale="sf0.01": read_table(spark, data_dir(scale), name)
