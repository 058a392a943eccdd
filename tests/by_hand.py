"""Slow, standard-library reference implementations for validating the Spark file jobs."""

import csv
import io
import re
import zipfile
import zlib

from lendloom.plans.schemas import MEMBER_SCHEMAS

NULL_TOKENS = {"", "NA", "N/A", "n/a", "#N/A", "<NA>", "NULL", "null", "NaN", "nan"}

csv.field_size_limit(1 << 30)


def build_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def extract_csv_members(zip_bytes):
    """Return the text of each CSV member by name, or None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        return {
            n: archive.read(n).decode()
            for n in archive.namelist()
            if n.endswith(".csv")
        }
    except (zipfile.BadZipFile, zlib.error):
        return None


def parse_csv(text):
    """Return the column names and data records, converting null tokens to None."""
    lines = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    header, *records = [line for line in lines if line] or [[]]
    names = [name or f"Unnamed: {i}" for i, name in enumerate(header)]
    return names, [
        [None if field in NULL_TOKENS else field for field in r] for r in records
    ]


def integer(field, bits=64):
    if field and re.fullmatch(r"[+-]?[0-9]+", field):
        return (
            int(field) if -(2 ** (bits - 1)) <= int(field) < 2 ** (bits - 1) else None
        )
    return None


def number(field):
    is_number = field and re.fullmatch(
        r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", field, re.ASCII
    )
    return float(field) if is_number else None


def infer_column_type(fields):
    values = [field for field in fields if field is not None]
    if values and all(integer(value) is not None for value in values):
        return "bigint"
    return "double" if all(number(value) is not None for value in values) else "string"


def parse_typed_records(text, schema):
    """Return each record's typed values in schema order, with None for each malformed record."""
    parsers = {
        "bigint": integer,
        "int": lambda f: integer(f, 32),
        "double": number,
        "string": str,
    }

    def cast_record(record):
        fields = dict(zip(map(str.lower, header), record))
        values = []
        for column in schema:
            field = fields.get(column.name)
            dtype = column.dataType.simpleString()
            values.append(None if field is None else parsers[dtype](field))
            if values[-1] is None and (field is not None or "int" in dtype):
                return None
        return values

    header, records = parse_csv(text)
    return [
        cast_record(record) if len(record) == len(header) else None
        for record in records
    ]


def deliveries(archives):
    """Yield each delivery's ID, origin and typed records by archive member."""
    files_by_delivery = {}
    for row in archives:
        members = extract_csv_members(row["file_bytes"]) or {}
        files_by_delivery.setdefault(row["delivery_id"], {})[row["file_name"]] = members
    for delivery_id, files in files_by_delivery.items():
        candidates = {
            "single": {m: files.get(f"{m}.zip", {}).get(m) for m in MEMBER_SCHEMAS},
            "bundle": {m: files.get("bundle.zip", {}).get(m) for m in MEMBER_SCHEMAS},
            "rejected": dict.fromkeys(MEMBER_SCHEMAS, ""),
        }
        origin = next(
            name for name, texts in candidates.items() if None not in texts.values()
        )
        tables = {
            m: parse_typed_records(candidates[origin][m], schema)
            for m, schema in MEMBER_SCHEMAS.items()
        }
        yield delivery_id, origin, tables


def cells(export_id, file_name, text):
    header, records = parse_csv(text)
    n_cols = len(header)
    valid_rows = {
        i: r + [None] * (n_cols - len(r))
        for i, r in enumerate(records)
        if len(r) <= n_cols
    }
    for col_idx, name in enumerate(header):
        dtype = infer_column_type(record[col_idx] for record in valid_rows.values())
        for row_idx, record in valid_rows.items():
            values = (
                (None, record[col_idx])
                if dtype == "string"
                else (number(record[col_idx]), None)
            )
            yield export_id, file_name, row_idx, col_idx, name, dtype, *values
