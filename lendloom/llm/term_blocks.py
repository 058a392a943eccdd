"""Compressed blocks of hashed terms and their integer values, one block per hash range.

Shuffling one row per term costs several times the payload size, so terms are shuffled in blocks
and grouped by hash range, or *bucket*. Hashing distributes the terms evenly across buckets.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from lendloom.llm.arrays import run_offsets
from lendloom.session import shuffle_partitions

BLOCK_SCHEMA = "key bigint, terms binary, numbers binary"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {"key": pa.int64(), "terms": pa.binary(), "numbers": pa.binary()}
)

_MIN_BUCKETS = 512

# Compressed matrix header: bytes per element, column count and row count.
_HEADER_FORMAT = "<BBI"


def bucket_count(spark: SparkSession) -> int:
    """Scale the bucket count with the shuffle partitions, as a task holds one bucket at a time."""
    return max(_MIN_BUCKETS, 2 * shuffle_partitions(spark))


def iter_bucket_slices(
    terms: np.ndarray, n_buckets: int
) -> Iterator[tuple[int, slice]]:
    """Yield each non-empty bucket with its slice of the sorted ``terms``."""
    buckets = (terms >> 32) * n_buckets >> 32
    for start, stop in pairwise(run_offsets(buckets).tolist()):
        yield int(buckets[start]), slice(start, stop)


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress an integer matrix losslessly. Zigzag encoding keeps most high bytes zero."""
    zigzag = (matrix << 1 ^ matrix >> 8 * matrix.itemsize - 1).view(
        f"u{matrix.itemsize}"
    )
    itemsize = np.min_scalar_type(zigzag.max(initial=0)).itemsize
    planes = zigzag.astype(f"<u{itemsize}")[..., None].view(np.uint8).T
    return struct.pack(_HEADER_FORMAT, *planes.shape) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def decompress_matrix(compressed: bytes) -> np.ndarray:
    """Decode the output of ``compress_matrix`` into the narrowest signed type that fits."""
    itemsize, n_columns, n_rows = struct.unpack_from(_HEADER_FORMAT, compressed)
    data = pa.decompress(
        compressed[struct.calcsize(_HEADER_FORMAT) :],
        itemsize * n_columns * n_rows,
        "zstd",
    )
    planes = (
        np.frombuffer(data, np.uint8)
        .reshape(itemsize, n_columns, n_rows)
        .astype(f"u{itemsize}")
    )
    zigzag = sum(plane << 8 * byte for byte, plane in enumerate(planes))
    return (zigzag >> 1 ^ -(zigzag & 1)).view(f"i{itemsize}").T


def serialize_blocks(
    blocks: Iterator[tuple[int, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Serialize each ``(key, terms, values)`` block as one ``BLOCK_SCHEMA`` row."""
    rows = [
        {"key": key, "terms": terms.tobytes(), "numbers": compress_matrix(values)}
        for key, terms, values in blocks
    ]
    return pa.RecordBatch.from_pylist(rows, _BLOCK_ARROW_SCHEMA)


def sum_blocks_by_term(blocks: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct terms in ``blocks`` and the sum of each term's value rows."""
    all_terms = np.frombuffer(b"".join(blocks["terms"].to_pylist()), np.int64)
    terms, term_ids = np.unique(all_terms, return_inverse=True)
    sums = np.zeros((len(terms), width), np.int64)
    for compressed in blocks["numbers"]:
        values = decompress_matrix(compressed.as_py())
        sums[term_ids[: len(values)]] += values
        term_ids = term_ids[len(values) :]
    return terms, sums
