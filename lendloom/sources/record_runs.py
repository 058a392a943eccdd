"""Split CSV text of any size into chunks of complete records, reading it incrementally."""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO, TextIO

import pyarrow as pa
from pyarrow import fs

from lendloom.functions.csv_syntax import RECORD_PATTERN

BLOCK_CHARACTERS = 1 << 19

# The header is still an unparsed record at this stage.
BLOCK_FIELDS = [
    ("header", pa.string()),
    ("first_row", pa.int64()),
    ("records", pa.list_(pa.string())),
]


def open_seekable(uri: str) -> BinaryIO:
    """Open a file on any PyArrow filesystem as a seekable stream."""
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return filesystem.open_input_file(path)


def open_text_stream(stream: BinaryIO, errors: str = "strict") -> TextIO:
    """Decode a stream as UTF-8, stripping the byte order mark and preserving line endings."""
    return io.TextIOWrapper(stream, encoding="utf-8-sig", errors=errors, newline="")


def iter_record_chunks(text: TextIO) -> Iterator[list[str]]:
    """Read the text in chunks and yield the complete records in each."""
    buffer = text.read(BLOCK_CHARACTERS)
    while next_chunk := text.read(BLOCK_CHARACTERS):
        # The sentinel character makes the last match the partial record, even if it is empty.
        *records, partial_record = re.findall(RECORD_PATTERN, buffer + "_")
        yield records
        # Grow the buffer geometrically to limit how often a very long record is rescanned.
        buffer = partial_record[:-1] + next_chunk + text.read(len(partial_record))
    yield re.findall(RECORD_PATTERN, buffer)


def iter_blocks(text: TextIO) -> Iterator[dict]:
    """Yield a dict of ``BLOCK_FIELDS`` for each block of a file; there is always at least one."""
    chunks = filter(None, iter_record_chunks(text))
    header, *records = next(chunks, [None])
    yield {"header": header, "first_row": 0, "records": records}
    first_row = len(records)
    for records in chunks:
        yield {"header": header, "first_row": first_row, "records": records}
        first_row += len(records)


def to_arrow_batches(
    blocks: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert blocks to Arrow record batches, combining blocks from small files."""
    buffer, buffer_size = [], 0
    for block in blocks:
        buffer.append({name: block.get(name) for name in schema.names})
        buffer_size += 64 + sum(map(len, block.get("records", ())))
        if buffer_size >= BLOCK_CHARACTERS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
