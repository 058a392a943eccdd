"""Text columns as flat byte buffers, for vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lendloom.functions.scalars import quote
from lendloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    row_sums,
    splitmix64,
    slice_by_size,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text that a task processes at a time. A longer text is processed whole.
CHUNK_BYTES = 2 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TextBuffer(NamedTuple):
    """Concatenated UTF-8 texts. Each is terminated by whitespace, so no word spans two texts."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, closing: bytes = b"\n") -> TextBuffer:
        arrow_type = pa.large_binary()
        filled = column.cast(arrow_type).fill_null(b"")
        terminated = pc.binary_join_element_wise(
            filled, pa.scalar(b"", arrow_type), pa.scalar(closing, arrow_type)
        )
        return cls(*flatten_bytes(terminated))

    def in_word(self) -> np.ndarray:
        return (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)

    def words(self, in_word: np.ndarray | None = None) -> WordSpans:
        """Return the spans where the ``in_word`` mask is set, by default ``WORD_PATTERN`` matches."""
        in_word = self.in_word() if in_word is None else in_word
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        lengths = boundaries[1::2] - starts
        return WordSpans(
            self.data, in_word, starts, lengths, np.searchsorted(starts, self.bounds)
        )


class WordSpans(NamedTuple):
    """Byte spans of words; text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def values(self) -> pa.Array:
        return to_binary_array(
            self.data[self.in_word], lengths_to_offsets(self.lengths)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        windows = sliding_uint64(self.data)
        hashes = splitmix64(
            windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        offset = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        tail_blocks = windows[self.starts[word_idx] + offset]
        tail_blocks &= _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - offset, 8)]
        hashes[long_words] += row_sums(
            splitmix64(tail_blocks ^ splitmix64(offset)),
            lengths_to_offsets(n_tail_blocks),
        )
        return splitmix64(hashes + self.lengths.astype(np.uint64))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    for rows in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes
    ):
        yield rows
        # Arrow's memory pool would otherwise retain the chunk's memory, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks at row boundaries, by the byte size of the ``text`` column."""
    for batch in batches:
        yield from (
            batch[rows] for rows in _iter_chunk_slices(batch["text"], chunk_bytes)
        )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``func`` to size-bounded chunks of whole texts."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in _iter_chunk_slices(texts, chunk_bytes)]
        )

    udf = F.arrow_udf(apply_in_chunks, return_type)
    return lambda text: udf(quoted_col(text).cast("string"))


def quoted_col(name: Column | str) -> Column:
    """Return the column with this exact name, escaping special characters. Columns pass through."""
    return F.col(quote(name)) if isinstance(name, str) else name


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.regexp_count(
        F.coalesce(quoted_col(text), F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
