"""Build the sparse document-shingle incidence matrix, pruned to candidates for a similar pair.

Each matrix row is a *node*: a distinct shingle set identified by its hash, so duplicate documents
share one row. Both shingles and sets are represented by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    flatten_lists,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    run_start_mask,
    splitmix64,
    sort_rows,
)
from lendloom.llm.texts import TextBuffer, iter_text_chunks, make_text_udf
from lendloom.sources.tables import materialize

CHUNK_BYTES = 4 << 20

# Target number of matrix entries per bucket when counting shingle frequencies.
ENTRIES_PER_BUCKET = 2_000_000

# A shingle is hot if it occurs in at least this many sets within a chunk. The most frequent ones
# are spread across all buckets to avoid skew.
HOT_SHINGLE_CHUNK_THRESHOLD = 4
MAX_HOT_SHINGLES = 200_000

# A key stores the shingle hash in its low bits and a log2 frequency band in its high bits, so rare
# shingles sort first.
HASH_BITS = 57

_PACKED_SCHEMA = (
    "bucket int, nodes array<bigint>, lengths array<int>, values array<bigint>"
)
_ROWS_SCHEMA = "node bigint, size bigint, copies bigint, keys array<bigint>, n_leading bigint, family bigint"


class ShingleSets(NamedTuple):
    """The sorted distinct shingles of each text, and the node id of each set."""

    shingles: np.ndarray
    bounds: np.ndarray
    nodes: np.ndarray

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the node and shingle of every matrix entry, deduplicating identical sets."""
        is_first = np.zeros(len(self.nodes), bool)
        is_first[np.unique(self.nodes, return_index=True)[1]] = True
        row_indices = offsets_to_row_indices(self.bounds)
        return (
            self.nodes[row_indices[is_first[row_indices]]],
            self.shingles[is_first[row_indices]],
        )


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash ASCII-lowercased texts into ``width``-word shingles; a shorter text is one shingle."""
    words = TextBuffer.of(pc.ascii_lower(texts)).words()
    n_words = np.diff(words.bounds)
    # Zero-pad after each text so that no shingle spans two texts.
    starts = words.bounds[:-1] + width * np.arange(len(n_words))
    padded_hashes = np.zeros(len(words.starts) + width * (len(n_words) + 1), np.uint64)
    padded_hashes[concat_ranges(starts, n_words)] = words.hashes()
    hashes = np.zeros(len(padded_hashes) - width, np.uint64)
    for offset in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded_hashes[offset : offset + len(hashes)]
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    shingles = splitmix64(hashes[concat_ranges(starts, n_shingles)]).view(np.int64)
    offsets = lengths_to_offsets(n_shingles)
    sort_rows(shingles, offsets)
    unique_indices = np.flatnonzero(
        run_start_mask(shingles, offsets_to_row_indices(offsets))
    )
    shingles = shingles[unique_indices]
    offsets = np.searchsorted(unique_indices, offsets)
    return ShingleSets(shingles, offsets, row_sums(shingles, offsets))


def summarize_shingle_sets(
    docs: DataFrame, text: Column, passthrough: Column, width: int
) -> DataFrame:
    """Materialize one row per document with ``carried``, ``node``, set ``size`` and ``hot``.

    ``carried`` holds the ``passthrough`` value. ``hot`` holds a chunk's hot shingle counts on the
    first row of that chunk and is empty on the others.
    """

    def summarize_chunk(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        sorted_shingles = np.sort(sets.entries()[1])
        offsets = run_offsets(sorted_shingles)
        hot = np.flatnonzero(np.diff(offsets) >= HOT_SHINGLE_CHUNK_THRESHOLD)
        hot_counts = to_struct_array(
            shingle=sorted_shingles[offsets[hot]], n=np.diff(offsets)[hot]
        )
        hot_counts_by_row = to_list_array(
            hot_counts, np.append(0, np.full(len(texts), len(hot)))
        )
        return to_struct_array(
            node=sets.nodes, size=np.diff(sets.bounds), hot=hot_counts_by_row
        )

    return_schema = (
        "node bigint, size bigint, hot array<struct<shingle bigint, n bigint>>"
    )
    summary = make_text_udf(summarize_chunk, return_schema, CHUNK_BYTES)(text)
    summaries = docs.select(passthrough.alias("carried"), summary.alias("found"))
    return materialize(summaries.select("carried", "found.*"), "shingle-sets")


def _lookup_hot_frequencies(hot: pa.Table, shingles: np.ndarray) -> np.ndarray:
    indices = pc.index_in(pa.array(shingles), hot["shingle"].combine_chunks())
    return hot["n"].take(indices).fill_null(0).to_numpy()


def _pack_into_buckets(
    node: np.ndarray, value: np.ndarray, partition_key: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack entries into one row per bucket, run-length encoding the node ids."""
    bucket = (partition_key % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket, kind="stable")
    bucket, node = bucket[order], node[order]
    bucket_offsets = run_offsets(bucket)
    node_offsets = run_offsets(bucket, node)
    bucket_run_offsets = np.searchsorted(node_offsets, bucket_offsets)
    return pa.record_batch(
        {
            "bucket": bucket[bucket_offsets[:-1]].astype(np.int32),
            "nodes": to_list_array(node[node_offsets[:-1]], bucket_run_offsets),
            "lengths": to_list_array(
                np.diff(node_offsets).astype(np.int32), bucket_run_offsets
            ),
            "values": to_list_array(value[order], bucket_offsets),
        }
    )


def _unpack_bucket(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the node and value of every entry packed by ``_pack_into_buckets``."""
    nodes, lengths, values = (
        flatten_lists(bucket[c])[0] for c in ("nodes", "lengths", "values")
    )
    return np.repeat(nodes, lengths), values


def _filter_shared_shingles(
    bucket: pa.Table, hot: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node and key of each entry in a bucket whose shingle occurs in multiple sets."""
    node, shingle = _unpack_bucket(bucket)
    order = np.argsort(shingle)
    shingle = shingle[order]
    is_singleton = run_start_mask(shingle)
    is_singleton[:-1] &= is_singleton[1:]
    hot_indices = np.searchsorted(shingle[:-1], hot["shingle"])
    is_singleton[hot_indices[shingle[hot_indices] == hot["shingle"].to_numpy()]] = False
    node = node[order[~is_singleton]]
    shingle = shingle[~is_singleton]

    # Deduplicate entries emitted by identical sets in different chunks.
    order = np.argsort(node, kind="stable")
    order = order[run_start_mask(node[order], shingle[order])]
    unique_shingles, inverse, frequency = np.unique(
        shingle[order], return_inverse=True, return_counts=True
    )
    hot_frequency = _lookup_hot_frequencies(hot, unique_shingles)
    band = np.frexp(np.where(hot_frequency, hot_frequency, frequency) - 1)[1].astype(
        np.int64
    )
    key = band << HASH_BITS | unique_shingles & (1 << HASH_BITS) - 1
    is_shared = band[inverse] > 0
    return node[order[is_shared]], key[inverse[is_shared]]


def _assemble_candidate_rows(
    entries: pa.Table, sets: pa.Table, threshold: Fraction
) -> pa.Table:
    """Group keys by node and keep the rows with enough shared keys to reach ``threshold``."""
    node, key = _unpack_bucket(entries)
    order = np.argsort(node, kind="stable")
    sets = sets.drop_columns("bucket").sort_by("node")
    offsets = np.append(np.searchsorted(node[order], sets["node"]), len(node))
    min_overlap = -(
        -sets["size"].to_numpy() * threshold.numerator // threshold.denominator
    )
    is_candidate = np.diff(offsets) >= min_overlap
    lengths = np.diff(offsets)[is_candidate]
    key = key[order[concat_ranges(offsets[:-1][is_candidate], lengths)]]
    offsets = lengths_to_offsets(lengths)
    sort_rows(key, offsets)
    prefix_lengths = lengths - min_overlap[is_candidate] + 1
    band_offsets = run_offsets(offsets_to_row_indices(offsets), key >> HASH_BITS)
    blocking_key = key[
        band_offsets[np.searchsorted(band_offsets, offsets[:-1] + prefix_lengths) - 1]
    ]
    columns = [
        *sets.filter(is_candidate).columns,
        to_list_array(key, offsets),
        prefix_lengths,
        blocking_key,
    ]
    return pa.table(columns, [*sets.column_names, "keys", "n_leading", "family"])


def find_candidate_rows(
    docs: DataFrame, text: Column, summaries: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Materialize rows that may reach ``threshold``: ``node``, ``size``, ``copies`` and ``keys``.

    Shingles that occur in only one set cannot contribute to an overlap and are dropped. A match
    needs an overlap of ``threshold * size``, so rows with fewer keys are also dropped. By the same
    bound, matching rows share a key among their ``n_leading`` rarest (prefix filtering). ``family``
    is a blocking key that most near-duplicates share: the first key in the prefix's highest
    frequency band.
    """
    sc = docs.sparkSession.sparkContext
    hot_counts = (
        summaries.select(F.inline("hot")).groupBy("shingle").agg(F.sum("n").alias("n"))
    )
    top_shingles = hot_counts.orderBy(F.desc("n"), "shingle").limit(MAX_HOT_SHINGLES)
    hot_broadcast = sc.broadcast(top_shingles.toArrow().sort_by("shingle"))
    n_entries = summaries.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(sc.defaultParallelism, n_entries // ENTRIES_PER_BUCKET + 1)

    def bucket_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            node, shingle = shingle_sets(chunk["text"], width).entries()
            partition_key = np.where(
                _lookup_hot_frequencies(hot_broadcast.value, shingle), node, shingle
            )
            yield _pack_into_buckets(node, shingle, partition_key, n_buckets)

    def bucket_shared_by_node(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(partition):
            node, key = _filter_shared_shingles(
                pa.Table.from_batches(batches), hot_broadcast.value
            )
            yield _pack_into_buckets(node, key, node, n_buckets)

    def assemble_rows(entries: pa.Table, sets: pa.Table) -> pa.Table:
        return _assemble_candidate_rows(entries, sets, threshold)

    shingle_buckets = docs.select(text.cast("string").alias("text")).mapInArrow(
        bucket_by_shingle, _PACKED_SCHEMA
    )
    shared_entries = shingle_buckets.repartitionById(n_buckets, "bucket").mapInArrow(
        bucket_shared_by_node, _PACKED_SCHEMA
    )
    nodes = (
        summaries.filter("size > 0")
        .groupBy("node")
        .agg(F.max("size").alias("size"), F.count("*").alias("copies"))
        .withColumn("bucket", F.pmod("node", F.lit(n_buckets)).cast("int"))
    )
    candidates = (
        shared_entries.groupBy("bucket")
        .cogroup(nodes.groupBy("bucket"))
        .applyInArrow(assemble_rows, _ROWS_SCHEMA)
    )
    return materialize(candidates, "incidence")
