"""Word vectors computed over a whole corpus by random indexing (Kanerva et al., 2000).

Each term has a sparse random *index vector* and its own *context vector*; see ``word_contexts``.
Vectors for a bounded number of the most frequent (*head*) terms are broadcast and summed map-side.
Rare terms are joined with their contexts once per batch of texts, so the lookup shuffles only the
terms and their contexts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendloom.llm.arrays import lengths_to_offsets, offsets_to_row_indices, row_sums
from lendloom.llm.term_blocks import (
    sum_blocks_by_term,
    bucket_count,
    iter_bucket_slices,
    compress_matrix,
    decompress_matrix,
)
from lendloom.llm.term_index import BytesIndex, NumberIndex, build_term_index
from lendloom.llm.texts import TextBuffer, iter_text_chunks, make_text_udf
from lendloom.llm.word_contexts import (
    WIDTH,
    aggregate_contexts,
    lookup_contexts,
    has_next_word,
    bucket_contexts,
    index_vector_entries,
    unpack_contexts,
    spelling_and_shape_terms,
)
from lendloom.session import eager_shuffle_cleanup
from lendloom.sources.tables import (
    materialize_and_clean_up,
    materialize,
    new_table_path,
    temporary_tables,
    write_table,
)

# Maximum number of vectors to broadcast.
HEAD_VECTORS = 500_000

N_VIEWS = 2
POOLED_WIDTH = N_VIEWS * (WIDTH + 2) + 1

# Number of terms per batch when building vectors.
BATCH_TERMS = 1 << 15

# A batch of texts is flushed once its partial sums and rare terms reach this many bytes.
LOT_BYTES = 6 << 20

_TEXT_BATCH_SCHEMA = (
    "digests array<binary>, sizes binary, sums binary, rest binary, "
    "wanted array<struct<bucket bigint, terms binary>>"
)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1e-12)


def _build_term_vectors(
    terms: np.ndarray, contexts: np.ndarray, seed: int
) -> np.ndarray:
    """Build one unit-norm column per term from the sum of its index and context vectors."""
    vectors = np.empty((WIDTH, len(terms)), np.float32)
    for start in range(0, len(terms), BATCH_TERMS):
        batch = slice(start, start + BATCH_TERMS)
        index_vectors = np.zeros((WIDTH, len(terms[batch])))
        np.put_along_axis(
            index_vectors, *index_vector_entries(terms[batch], seed), axis=0
        )
        vectors[:, batch] = _l2_normalize(
            _l2_normalize(index_vectors) + _l2_normalize(contexts[batch].T)
        )
    return vectors


class _PartialSums(NamedTuple):
    """Partial aggregates for a batch of texts, computed from the head terms only.

    ``sizes`` holds each text's word count, followed by its rare term count in each view. ``sums``
    holds, per text and view, the sum of the head vectors and the sum of their adjacent dot
    products. ``rest`` has one row per rare term occurrence, ordered by text, view and position: the
    term, the head indices of its two neighbours, and whether the next row is the next word.
    """

    sizes: np.ndarray
    sums: np.ndarray
    rest: np.ndarray

    def numbered(self) -> tuple[np.ndarray, _PartialSums]:
        """Return the sorted distinct terms of ``rest`` and a copy with them dictionary-encoded."""
        terms, term_ids = np.unique(self.rest[:, 0], return_inverse=True)
        return terms, self._replace(rest=np.column_stack([term_ids, self.rest[:, 1:]]))


class _HeadVectors(NamedTuple):
    """Vectors of the head terms. Other terms map to index -1, a column of zeros in ``table``."""

    terms: BytesIndex | NumberIndex
    table: np.ndarray
    seed: int

    def partial(self, texts: pa.Array) -> _PartialSums:
        words, sums = TextBuffer.of(texts).words(), []
        terms = np.stack(spelling_and_shape_terms(words))
        has_next = has_next_word(words)
        indices = (
            self.terms.places(pa.array(terms.ravel()))
            .reshape(terms.shape)
            .astype(np.intp)
        )
        for view_indices in indices:
            similarity = np.zeros(len(view_indices), np.float32)
            for dimension in self.table:
                values = dimension[view_indices]
                sums.append(row_sums(values, words.bounds))
                similarity[:-1] += values[:-1] * values[1:]
            sums.append(row_sums(similarity * has_next, words.bounds))
        view, pos = np.nonzero(indices < 0)
        row = (np.searchsorted(words.bounds, pos, "right") - 1) * N_VIEWS + view
        order = np.argsort(row, kind="stable")
        view, pos = view[order], pos[order]
        prev_idx = indices[view, pos - has_next[pos - 1]]
        next_idx = indices[view, pos + has_next[pos]]
        n_rare = np.bincount(row, minlength=len(texts) * N_VIEWS).reshape(-1, N_VIEWS)
        return _PartialSums(
            sizes=np.column_stack([np.diff(words.bounds), n_rare]),
            sums=np.column_stack(sums),
            rest=np.column_stack(
                [terms[view, pos], prev_idx, next_idx, has_next[pos] & (next_idx < 0)]
            ),
        )

    def pooled(
        self, partial: _PartialSums, terms: np.ndarray, contexts: np.ndarray
    ) -> np.ndarray:
        """Compute pooled features from ``numbered`` partial sums, their rare terms and contexts."""
        totals = partial.sums.astype(float).reshape(-1, WIDTH + 1)
        row = offsets_to_row_indices(lengths_to_offsets(partial.sizes[:, 1:].ravel()))
        term_ids, prev_idx, next_idx, next_is_rare = np.ascontiguousarray(
            partial.rest.T, np.intp
        )
        adjacent = next_is_rare[:-1] > 0
        similarity = np.zeros(len(row))
        for total, rare_dim, head_dim in zip(
            totals.T, _build_term_vectors(terms, contexts, self.seed), self.table
        ):
            values = rare_dim[term_ids]
            total += np.bincount(row, values, len(total))
            similarity += values * (head_dim[prev_idx] + head_dim[next_idx])
            similarity[:-1] += values[:-1] * values[1:] * adjacent
        totals[:, WIDTH] += np.bincount(row, similarity, len(totals))
        n = partial.sizes[:, 0].astype(np.int64) + 2
        means, mean_similarity = np.hsplit(
            totals / np.repeat(n, N_VIEWS)[:, None], [WIDTH]
        )
        by_view = np.column_stack(
            [means, np.linalg.norm(means, axis=1), mean_similarity]
        )
        return np.column_stack([by_view.reshape(len(n), POOLED_WIDTH - 1), n**-0.5])

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Compute pooled features, treating non-head terms as out of vocabulary (zero context)."""
        terms, partial = self.partial(texts).numbered()
        return self.pooled(partial, terms, np.zeros((len(terms), WIDTH), np.int8))


class _CompressedHeadVectors:
    """Broadcast form of the head terms, with contexts compressed in batches of ``BATCH_TERMS``.

    Every executor stores the broadcast on disk, and the full vectors are several times larger.
    """

    def __init__(self, terms: pa.Array, contexts: pa.Array, seed: int):
        starts = range(0, len(terms), BATCH_TERMS)
        self.contexts = {
            start: compress_matrix(unpack_contexts(contexts.slice(start, BATCH_TERMS)))
            for start in starts
        }
        self.terms = terms
        self.seed = seed
        self._head = None

    def opened(self) -> _HeadVectors:
        """Return the head vectors, building them lazily once per process."""
        if self._head is None:
            table = np.zeros((WIDTH, len(self.terms) + 1), np.float32)
            for start, compressed in self.contexts.items():
                contexts = decompress_matrix(compressed)
                batch = slice(start, start + len(contexts))
                table[:, batch] = _build_term_vectors(
                    self.terms[batch].to_numpy(), contexts, self.seed
                )
            self._head = _HeadVectors(build_term_index(self.terms), table, self.seed)
        return self._head


def _iter_text_batches(
    head: _HeadVectors, batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[tuple]:
    """Yield the digests and partial sums of consecutive texts, about ``batch_bytes`` at a time."""
    digests, partials, buffered_bytes = [], [], 0
    for chunk in iter_text_chunks(batches):
        digests += chunk["digest"].to_pylist()
        partials.append(head.partial(chunk["text"]))
        buffered_bytes += sum(values.nbytes for values in partials[-1])
        if buffered_bytes >= batch_bytes:
            yield digests, partials
            digests, partials, buffered_bytes = [], [], 0
    if partials:
        yield digests, partials


def _serialize_text_batch(
    digests: list[bytes], partials: list[_PartialSums], n_buckets: int
) -> dict:
    terms, (sizes, sums, rare_occurrences) = _PartialSums(
        *map(np.concatenate, zip(*partials))
    ).numbered()
    return {
        "digests": digests,
        "sizes": compress_matrix(sizes),
        "sums": compress_matrix(sums.view(np.int32)),
        "rest": compress_matrix(rare_occurrences),
        "wanted": [
            (bucket, terms[span].tobytes())
            for bucket, span in iter_bucket_slices(terms, n_buckets)
        ],
    }


def _deserialize_partial_sums(text_batch: pa.Table) -> _PartialSums:
    sizes, sums, rare_occurrences = (
        decompress_matrix(text_batch[name][0].as_py()) for name in _PartialSums._fields
    )
    return _PartialSums(
        sizes, sums.astype(np.int32, order="C").view(np.float32), rare_occurrences
    )


class WordVectors(NamedTuple):
    """The broadcast head vectors and the materialized contexts of the ``rare`` terms, if any."""

    head: Broadcast
    rare: DataFrame | None
    n_buckets: int

    @property
    def table(self) -> np.ndarray:
        """The head vectors as ``table[dimension, term_index]``, most frequent term first."""
        return self.head.value.opened().table

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Compute the features of ``with_pooled`` locally. Requires all vectors to be broadcast."""
        if self.rare is not None:
            raise ValueError(
                "the vectors of rare terms are stored in a table; use with_pooled"
            )
        return self.head.value.opened().pool(texts)

    def with_pooled(
        self,
        docs: DataFrame,
        text: Column,
        output_column: str,
        func: Callable[[np.ndarray], pa.Array],
        return_type: str,
    ) -> DataFrame:
        """Add ``output_column`` by applying ``func`` to the pooled features, one row per text.

        For each view, the features are the mean word vector, its norm, and the mean dot product of
        adjacent vectors; the last two increase with repetition. Means are shrunk towards zero by
        counting two extra zero vectors, so that very short texts do not get extreme values.
        """
        head, rare_contexts, n_buckets = self
        if rare_contexts is None:
            pool_udf = make_text_udf(
                lambda texts: func(head.value.opened().pool(texts)), return_type
            )
            return docs.withColumn(output_column, pool_udf(text))

        spark = docs.sparkSession
        spark_schema = StructType.fromDDL(_TEXT_BATCH_SCHEMA)
        arrow_schema = to_arrow_schema(spark_schema)
        batch_bytes = LOT_BYTES

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for text_batch in _iter_text_batches(
                head.value.opened(), batches, batch_bytes
            ):
                yield pa.RecordBatch.from_pylist(
                    [_serialize_text_batch(*text_batch, n_buckets)], arrow_schema
                )

        def finalize_batch(text_batch: pa.Table, contexts: pa.Table) -> pa.Table:
            pooled = head.value.opened().pooled(
                _deserialize_partial_sums(text_batch),
                *sum_blocks_by_term(contexts, WIDTH),
            )
            return pa.table(
                {"digest": text_batch["digests"][0].values, "value": func(pooled)}
            )

        digest = F.unhex(
            F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256).substr(1, 32)
        )

        def compute_values_by_digest() -> DataFrame:
            texts = docs.select(
                digest.alias("digest"), text.cast("string").alias("text")
            )
            batch_id = F.monotonically_increasing_id().alias("lot")
            partials = materialize(
                texts.mapInArrow(compute_partial_sums, spark_schema).select(
                    batch_id, "*"
                ),
                "vector-sums",
            )
            contexts = lookup_contexts(
                partials.select("lot", F.inline("wanted")), rare_contexts
            )
            cogrouped = (
                partials.drop("wanted").groupBy("lot").cogroup(contexts.groupBy("key"))
            )
            values = cogrouped.applyInArrow(
                finalize_batch, f"digest binary, value {return_type}"
            )
            return values.groupBy("digest").agg(F.min("value").alias("value"))

        join_key = f"digest_{uuid4().hex}"
        value_column = f"value_{uuid4().hex}"
        with eager_shuffle_cleanup(spark):
            values = materialize_and_clean_up(
                spark, "pooled", compute_values_by_digest
            ).toDF(join_key, value_column)
        joined = docs.withColumn(join_key, digest).join(values, join_key, "left")
        return joined.withColumn(output_column, F.col(value_column)).drop(
            join_key, value_column
        )


def _head_term_filter(contexts: DataFrame, head_vectors: int) -> Column | None:
    """Return a filter for up to ``head_vectors`` most frequent terms, or ``None`` if all fit."""
    frequency_bin = F.floor(8 * F.log2("n"))
    n_terms = 0
    for bin_id, bin_size in sorted(
        contexts.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        n_terms += bin_size
        if n_terms > head_vectors:
            return frequency_bin > bin_id
    return None


def fit_word_vectors(
    docs: DataFrame, text: Column, seed: int = 0, head_vectors: int = HEAD_VECTORS
) -> WordVectors:
    """Fit word vectors in one pass. ``head_vectors`` affects the query plan, not the vectors."""
    spark = docs.sparkSession
    n_buckets = bucket_count(docs.sparkSession)
    rare_contexts = None
    rare_path = new_table_path(spark, "rare-contexts")
    with eager_shuffle_cleanup(spark), temporary_tables(spark, "word-vectors"):
        head_contexts = contexts = materialize(
            aggregate_contexts(docs, text, seed), "word-contexts"
        )
        if (is_head := _head_term_filter(contexts, head_vectors)) is not None:
            head_contexts = contexts.where(is_head)
            rare_contexts = write_table(
                bucket_contexts(contexts.where(~is_head), n_buckets), rare_path
            )
        head_table = head_contexts.toArrow().sort_by(
            [("n", "descending"), ("term", "ascending")]
        )
    head = _CompressedHeadVectors(
        head_table["term"].combine_chunks(),
        head_table["context"].combine_chunks(),
        seed,
    )
    return WordVectors(spark.sparkContext.broadcast(head), rare_contexts, n_buckets)
