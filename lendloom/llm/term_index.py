"""Look up the terms of a chunk of texts in a bounded vocabulary."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendloom.llm.arrays import lengths_to_offsets, distinct


class BytesIndex(NamedTuple):
    terms: pa.Array

    def places(self, query_terms: pa.Array) -> np.ndarray:
        """Return each term's vocabulary index, or -1. Builds a hash table of the query terms only."""
        unique_terms, inverse = distinct(query_terms)
        query_indices = pc.index_in(self.terms, unique_terms).fill_null(-1).to_numpy()
        vocab_indices = np.full(len(unique_terms), -1, np.int32)
        vocab_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        return vocab_indices[inverse]


def _fibonacci_hash(keys: np.ndarray, bits: int) -> np.ndarray:
    """Multiply each key by 2 ** 64 over the golden ratio and return the top ``bits`` bits."""
    product = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    product >>= np.uint64(64 - bits)
    return product.view(np.int64)


class NumberIndex(NamedTuple):
    """A static hash table of integers. Bucket ``b`` holds ``numbers[bounds[b]:bounds[b + 1]]``.

    ``order`` maps each entry of ``numbers`` to its vocabulary index. Earlier terms are probed first.
    """

    numbers: np.ndarray
    order: np.ndarray
    bounds: np.ndarray
    bits: int

    @classmethod
    def of(cls, keys: np.ndarray) -> NumberIndex:
        bits = len(keys).bit_length()
        buckets = _fibonacci_hash(keys, bits)
        order = np.argsort(buckets, kind="stable").astype(np.int32)
        offsets = lengths_to_offsets(np.bincount(buckets, minlength=1 << bits)).astype(
            np.int32
        )
        return cls(keys[order], order, offsets, bits)

    def places(self, query_terms: pa.Array) -> np.ndarray:
        """Return each term's vocabulary index, or -1 if it is missing."""
        keys = query_terms.to_numpy()
        buckets = _fibonacci_hash(keys, self.bits)
        slots = self.bounds.take(buckets)
        vocab_indices = self.order.take(slots, mode="clip")
        pending = np.flatnonzero(self.numbers.take(slots, mode="clip") != keys)
        slots = slots[pending]
        ends = self.bounds[buckets[pending] + 1]
        vocab_indices[pending] = -1
        while len(pending):
            needs_probe = (slots + 1 < ends) & (vocab_indices[pending] < 0)
            pending = pending[needs_probe]
            slots = slots[needs_probe] + 1
            ends = ends[needs_probe]
            hit = self.numbers[slots] == keys[pending]
            vocab_indices[pending[hit]] = self.order[slots[hit]]
        return vocab_indices


def build_term_index(terms: pa.Array) -> BytesIndex | NumberIndex:
    use_number_index = pa.types.is_int64(terms.type) and len(terms) > 0
    return NumberIndex.of(terms.to_numpy()) if use_number_index else BytesIndex(terms)
