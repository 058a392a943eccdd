"""Synthetic test data shared by all corpus operator tests."""

import re

from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string, source string"

LONG_TEXT = " ".join(f"w{n * n % 7919}" for n in range(60_000))

# Nulls in every column, empty and long texts, duplicate rows and IDs, and special characters.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\v\f ", None),
    (4, "One two", "b"),
    (4, "One two", "b"),
    (5, "one\tTWO\n", None),
    (None, "one two", "b"),
    (6, "Größe ÉTÉ é a b   🚚 日本語 \x00 it's <|endoftext|>x <s> 12.5%", "é"),
    (6, "the same id, another text", "a"),
    (7, LONG_TEXT, "a"),
    (8, "x" * 30_000, "b"),
]

# Column names that could collide with those the operators create.
_CONFLICTING_COLUMNS = (
    "key doc size copy copies target n term node root first carried label score ids a.b"
)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS.split(), F.lit("mine")))


def words(text):
    """Split text on ASCII whitespace into byte strings, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def sort_rows(rows):
    """Sort rows with nulls last, matching ``tests.support.rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
