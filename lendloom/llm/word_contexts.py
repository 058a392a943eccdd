"""Compute each term's context vector by random indexing: the sum of its neighbours' index vectors.

Each word yields two terms: its exact spelling and its shape (leading and trailing character classes
and length), which also covers words that occur only once. Terms are identified by 64-bit hashes.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from lendloom.llm.arrays import to_binary_array, flatten_bytes, splitmix64
from lendloom.llm.term_blocks import (
    BLOCK_SCHEMA,
    sum_blocks_by_term,
    serialize_blocks,
    bucket_count,
    iter_bucket_slices,
)
from lendloom.llm.texts import TextBuffer, WordSpans, iter_text_chunks

# Dimensions per view (spelling or shape), and nonzero entries (1 or -1) per index vector.
WIDTH = 32
NONZEROS = 4

# A task flushes its partial sums once it has buffered this many terms.
COMBINE_TERMS = 1 << 20

# It also flushes after this many occurrences, to avoid int32 overflow.
COMBINE_OCCURRENCES = 1 << 29

_CONTEXT_SCHEMA = "term bigint, n bigint, context binary"


def _byte_classes() -> np.ndarray:
    """Map bytes to classes: uppercase, digit or other letter. Punctuation maps to itself."""
    classes = np.where(np.arange(256) < 0x80, np.arange(256), ord("a"))
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        classes[list(chars.encode())] = ord(chars[0])
    return classes


def spelling_and_shape_terms(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the spelling hash and the shape hash of each word."""
    classes = _byte_classes()
    last_byte_idx = words.starts + words.lengths - 1
    shape = np.minimum(words.lengths, 12) // 3
    for position in (
        words.starts,
        np.maximum(last_byte_idx - 1, words.starts),
        last_byte_idx,
    ):
        shape = shape << 8 | classes[words.data[position]]
    return words.hashes().view(np.int64), splitmix64(shape).view(np.int64)


def has_next_word(words: WordSpans) -> np.ndarray:
    """Return whether each word is followed by another word in the same text."""
    continues_text = np.ones(len(words.starts) + 1, bool)
    continues_text[words.bounds] = False
    return continues_text[1:]


def index_vector_entries(terms: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the dimensions and signs of the terms' index vectors, one row per nonzero entry."""
    hashes = splitmix64(terms.view(np.uint64) ^ splitmix64(np.array([seed])))
    band_width = WIDTH // NONZEROS
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T[:NONZEROS].copy()
    return hash_bytes % band_width + band_width * np.arange(NONZEROS)[
        :, None
    ], np.where(hash_bytes < 128, -1.0, 1.0)


def _pack_contexts(contexts: np.ndarray) -> pa.Array:
    """Serialize each context as int8 if its sums fit (true for most terms), otherwise as int64."""

    def serialize_rows(rows: np.ndarray) -> pa.Array:
        offsets = np.arange(len(rows) + 1) * WIDTH * rows.itemsize
        return to_binary_array(rows.ravel().view(np.uint8), offsets).cast(pa.binary())

    needs_int64 = np.abs(contexts).max(axis=1) > 127
    as_int8 = serialize_rows(contexts.astype(np.int8))
    as_int64 = serialize_rows(contexts[needs_int64].astype(np.int64))
    return pc.replace_with_mask(as_int8, pa.array(needs_int64), as_int64)


def unpack_contexts(contexts: pa.Array) -> np.ndarray:
    """Deserialize contexts into a matrix with one row each. Nulls become rows of zeros."""
    sums = np.zeros((len(contexts), WIDTH), np.int64)
    item_sizes = pc.binary_length(contexts).fill_null(0).to_numpy() // WIDTH
    for dtype in (np.int8, np.int64):
        row_mask = item_sizes == np.dtype(dtype).itemsize
        sums[row_mask] = (
            flatten_bytes(contexts.filter(row_mask))[0].view(dtype).reshape(-1, WIDTH)
        )
    return sums


def _build_bucket_blocks(
    terms: np.ndarray, sums: np.ndarray, row_idx: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Build one block per bucket of the sorted terms. ``sums[row_idx[i]]`` belongs to ``terms[i]``."""
    bucket_slices = iter_bucket_slices(terms, n_buckets)
    return serialize_blocks(
        (bucket, terms[span], sums[row_idx[span]]) for bucket, span in bucket_slices
    )


def _sum_chunk_contexts(
    texts: pa.Array, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each view, yield the sorted terms and one row of frequency and context per term."""
    words = TextBuffer.of(texts).words()
    bigram_starts = np.flatnonzero(has_next_word(words))
    for terms in spelling_and_shape_terms(words):
        unique_terms, term_idx, counts = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        neighbour_idx = np.append(term_idx[bigram_starts + 1], term_idx[bigram_starts])
        context_offsets = np.roll(neighbour_idx, len(bigram_starts)) * (1 + WIDTH) + 1
        sums = np.zeros((len(unique_terms), 1 + WIDTH), np.int32)
        sums[:, 0] = counts
        for dimension, sign in zip(*index_vector_entries(unique_terms, seed)):
            np.add.at(
                sums.ravel(),
                context_offsets + dimension[neighbour_idx],
                sign.astype(np.int32)[neighbour_idx],
            )
        yield unique_terms, sums


def _combine_partial_sums(
    partial_sums: Iterable[tuple[np.ndarray, np.ndarray]], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Combine partial sums by term on the map side, flushing as needed to bound memory use."""
    terms = row_idx = np.zeros(0, np.int64)
    buffer = np.zeros((0, 1 + WIDTH), np.int32)
    n_occurrences = 0
    for chunk_terms, chunk_sums in partial_sums:
        n_occurrences += (chunk_occurrences := int(chunk_sums[:, 0].sum()))
        if (
            len(terms) + len(chunk_terms) > len(buffer)
            or n_occurrences > COMBINE_OCCURRENCES
        ):
            yield _build_bucket_blocks(terms, buffer, row_idx, n_buckets)
            terms = terms[:0]
            row_idx = row_idx[:0]
            n_occurrences = chunk_occurrences
            buffer = np.zeros(
                (max(COMBINE_TERMS, len(chunk_terms)), 1 + WIDTH), np.int32
            )
        insert_idx = np.searchsorted(terms, chunk_terms)
        is_new = insert_idx == np.searchsorted(terms, chunk_terms, "right")
        row_idx = np.insert(
            row_idx, insert_idx[is_new], len(row_idx) + np.arange(is_new.sum())
        )
        terms = np.insert(terms, insert_idx[is_new], chunk_terms[is_new])
        buffer[row_idx[np.searchsorted(terms, chunk_terms)]] += chunk_sums
    yield _build_bucket_blocks(terms, buffer, row_idx, n_buckets)


def _aggregate_bucket(bucket: pa.Table) -> pa.Table:
    terms, sums = sum_blocks_by_term(bucket, 1 + WIDTH)
    return pa.table(
        {"term": terms, "n": sums[:, 0], "context": _pack_contexts(sums[:, 1:])}
    )


def aggregate_contexts(docs: DataFrame, text: Column, seed: int) -> DataFrame:
    """Return each distinct ``term`` with its frequency ``n`` and ``context``; see ``unpack_contexts``."""
    n_buckets = bucket_count(docs.sparkSession)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches)
        partial_sums = (
            view_sums
            for chunk in chunks
            for view_sums in _sum_chunk_contexts(chunk["text"], seed)
        )
        return _combine_partial_sums(partial_sums, n_buckets)

    partial_blocks = docs.select(text.cast("string").alias("text")).mapInArrow(
        aggregate_partition, BLOCK_SCHEMA
    )
    return partial_blocks.groupBy("key").applyInArrow(
        _aggregate_bucket, _CONTEXT_SCHEMA
    )


def bucket_contexts(contexts: DataFrame, n_buckets: int) -> DataFrame:
    """Pack the output of ``aggregate_contexts`` into context blocks keyed by bucket."""

    def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, row_idx = np.unique(batch["term"].to_numpy(), return_index=True)
            yield _build_bucket_blocks(
                terms, unpack_contexts(batch["context"]), row_idx, n_buckets
            )

    return contexts.mapInArrow(bucket_batches, BLOCK_SCHEMA)


def lookup_contexts(requests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join lists of distinct terms with the context blocks from ``bucket_contexts``.

    Each row of ``requests`` lists the ``terms`` that a ``lot`` needs from one ``bucket``. It yields
    a block keyed by ``lot`` with the context of each term, or zeros for unknown terms.
    """

    def lookup_bucket(bucket_requests: pa.Table, bucket: pa.Table) -> pa.Table:
        known_terms, sums = sum_blocks_by_term(bucket, WIDTH)

        def lookup_terms(
            lot_id: int, packed_terms: bytes
        ) -> tuple[int, np.ndarray, np.ndarray]:
            terms = np.frombuffer(packed_terms, np.int64)
            term_idx = known_terms.searchsorted(terms)
            contexts = np.zeros((len(terms), WIDTH), np.int64)
            is_known = term_idx < known_terms.searchsorted(terms, "right")
            contexts[is_known] = sums[term_idx[is_known]]
            return lot_id, terms, contexts

        return pa.table(
            serialize_blocks(
                map(
                    lookup_terms,
                    bucket_requests["lot"].to_pylist(),
                    bucket_requests["terms"].to_pylist(),
                )
            )
        )

    return (
        requests.groupBy("bucket")
        .cogroup(blocks.groupBy("key"))
        .applyInArrow(lookup_bucket, BLOCK_SCHEMA)
    )
