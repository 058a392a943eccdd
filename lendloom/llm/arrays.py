"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets, where row ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def sort_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each row in place."""
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element and wherever any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective 64-bit hash."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(factor)
    return hashes ^ (hashes >> np.uint64(31))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column, treating nulls as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return lists.flatten().to_numpy(zero_copy_only=False), offsets


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and offsets of the strings."""
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings))
    )


def utf8_to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a UTF-8 binary column into code points and offsets, like ``to_code_points``."""
    data, offsets = flatten_bytes(words)
    return (
        to_code_points([data.tobytes().decode()])[0],
        lengths_to_offsets(data & 0xC0 != 0x80)[offsets],
    )


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
