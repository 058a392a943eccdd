"""Parsing expressions for the CSV dialect of the input files. Arguments are SQL expressions.

Fields are comma-separated. Quoted fields may contain commas and line breaks, and escape double
quotes by doubling them. Backslashes and spaces are literal. Lines end in LF or CRLF, and empty
lines are skipped. An integer is an optional sign and digits; a number may add a fraction and an
exponent.
"""

from __future__ import annotations

from lendloom.functions.scalars import text

# Tokens treated as missing values, quoted or not.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "<NA>", "NULL", "null", "NaN", "nan")

# These patterns behave the same in Java and Python. Possessive quantifiers keep matching linear.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"?'
RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n))++'
_FIELD_PATTERN = rf",((?:{_QUOTED_PATTERN})?+[^,]*+)"
_QUOTED_CONTENT_PATTERN = r'\A"((?:[^"]++|"")*+)"?'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"

# Inferred column types, from the narrowest to the widest.
TYPES = ("bigint", "double", "string")


def split_fields(record: str) -> str:
    """Split a record into unquoted fields, with a fast path for the common case of no quotes."""
    raw_fields = f"regexp_extract_all(concat(',', {record}), {text(_FIELD_PATTERN)}, 1)"
    content = f"""replace(regexp_extract(_raw, {text(_QUOTED_CONTENT_PATTERN)}, 1), '""', '"')"""
    unquoted = (
        f"concat({content}, regexp_replace(_raw, {text(_QUOTED_CONTENT_PATTERN)}, ''))"
    )
    fields = f"""transform({raw_fields}, _raw -> IF(startswith(_raw, '"'), {unquoted}, _raw))"""
    return f"""IF(contains({record}, '"'), {fields}, split({record}, ',', -1))"""


def header_fields(header: str) -> str:
    """Split a header record into fields, returning an empty array if the file has no header."""
    return f"coalesce({split_fields(header)}, array())"


def normalize_column_name(name: str) -> str:
    """Lowercase a column name and replace spaces with underscores."""
    return f"lower(replace({name}, ' ', '_'))"


def column_names(header: str) -> str:
    """Parse column names from a header record, replacing empty ones with 'Unnamed: <position>'."""
    name = "IF(_name = '', concat('Unnamed: ', _position), _name)"
    return f"transform({header_fields(header)}, (_name, _position) -> {name})"


def null_if_missing(field: str) -> str:
    """Replace missing-value tokens with null. A length check short-circuits for most fields."""
    is_short = f"octet_length({field}) <= {max(map(len, MISSING_TOKENS))}"
    is_missing_token = f"{field} IN ({', '.join(map(text, MISSING_TOKENS))})"
    return f"IF({is_short} AND {is_missing_token}, NULL, {field})"


def is_number(field: str) -> str:
    return f"{field} RLIKE {text(_NUMBER_PATTERN)}"


def to_number(field: str) -> str:
    """Parse a double, or return null. A plain cast would also accept ' 1', '1d' and 'Infinity'."""
    return f"IF({is_number(field)}, try_cast({field} AS DOUBLE), NULL)"


def to_integer(field: str, data_type: str = "bigint") -> str:
    """Parse an integer, returning null if the field is malformed or overflows the type."""
    return f"IF({field} RLIKE {text(_INTEGER_PATTERN)}, try_cast({field} AS {data_type}), NULL)"


def type_rank(value: str) -> str:
    """Return the index in ``TYPES`` of the narrowest type that fits the value; null if missing."""
    return (
        f"CASE WHEN {value} IS NULL THEN NULL WHEN {to_integer(value)} IS NOT NULL THEN 0 "
        f"WHEN {is_number(value)} THEN 1 ELSE 2 END"
    )


def type_name(rank: str) -> str:
    """Return the type name for a rank, defaulting to double for a column with no values."""
    return f"coalesce(get(array({', '.join(map(text, TYPES))}), {rank}), 'double')"
