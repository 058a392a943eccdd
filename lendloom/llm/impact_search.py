"""Exact top-k inner product search using an impact-ordered index and score-at-a-time evaluation.

Rows are hash-partitioned into shards of bounded size, each with its own index. Every query block
is run against every shard, and the per-shard top-k results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.llm.arrays import to_list_array, lengths_to_offsets, run_offsets
from lendloom.llm.texts import quoted_col
from lendloom.llm.vectors import (
    VectorTable,
    top_k_hits,
    to_finite_doubles,
    pack_blocks,
    search_cells,
    materialize_vectors,
    explode_range,
    unpack,
)
from lendloom.sources.tables import materialize_and_clean_up

# Target number of vector components per shard and per query block.
SHARD_COMPONENTS = 1 << 19

# Components are quantized to this many levels on either side of zero.
IMPACT_LEVELS = 24

# Fractions of a shard's postings after which to check for early termination.
EARLY_TERMINATION_POINTS = (0.1, 0.3, 0.5, 0.65, 0.75, 0.85, 1.0)

# Stop scanning postings once at most this fraction of a shard's rows needs rescoring.
RESCORE_FRACTION = 0.1

_INDEX_SCHEMA = (
    "ids array<bigint>, components array<bigint>, rounding array<double>, postings array<int>, "
    "bounds array<bigint>, dimension array<bigint>, impact array<bigint>"
)

_SCORE_OVERFLOW_MESSAGE = (
    "a score among the top k does not fit 64 bits; use a smaller scale"
)
_COMPONENT_OVERFLOW_MESSAGE = (
    "a scaled component does not fit 64 bits; use a smaller scale"
)


def _top_k_arbitrary_precision(
    query_id: int, query: np.ndarray, ids: np.ndarray, matrix: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` rows, scored with arbitrary-precision integers.

    Scores below the int64 range become null rather than raising, because results from other shards
    may still displace them from the global top ``k``.
    """
    scores = matrix.astype(object) @ query.astype(object)
    top_rows = sorted(range(len(ids)), key=lambda row: (-scores[row], ids[row]))[:k]
    if any(score >= 2**63 for score in scores[top_rows]):
        raise OverflowError(_SCORE_OVERFLOW_MESSAGE)
    top_scores = pa.array(
        [score if score >= -(2**63) else None for score in scores[top_rows]], pa.int64()
    )
    repeated_query_ids = np.full(len(top_rows), query_id)
    return pa.record_batch(
        {"query_id": repeated_query_ids, "vec_id": ids[top_rows], "score": top_scores}
    )


class ImpactIndex(NamedTuple):
    """Impact-ordered inverted index for one shard.

    Segment ``s``, stored in ``postings[bounds[s]:bounds[s + 1]]``, lists the rows whose component
    ``dimension[s]`` rounds to ``impact[s]``. ``rounding`` holds the L2 norm of each row's
    quantization error, and ``components`` holds the exact vectors for rescoring.
    """

    ids: np.ndarray
    components: np.ndarray
    rounding: np.ndarray
    postings: np.ndarray
    bounds: np.ndarray
    dimension: np.ndarray
    impact: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, matrix: np.ndarray) -> ImpactIndex:
        step = max(1, -(-int(np.abs(matrix).max()) // IMPACT_LEVELS))
        impacts = (matrix // step + (matrix % step + step // 2) // step) * step
        row, dimension = np.nonzero(impacts)
        impact = impacts[row, dimension]
        order = np.lexsort((impact, dimension))
        offsets = run_offsets(dimension[order], impact[order])
        first_entries = order[offsets[:-1]]
        postings = row[order].astype(np.int32)
        error_norms = np.linalg.norm(matrix - impacts, axis=1)
        return cls(
            ids,
            matrix.ravel(),
            error_norms,
            postings,
            offsets,
            dimension[first_entries],
            impact[first_entries],
        )

    def possible_members(
        self, segments: list[np.ndarray], query: np.ndarray, query_id: int, k: int
    ) -> np.ndarray:
        """Return candidate row indices guaranteed to include the top ``k``.

        A row's score is within ``error_bound`` of its accumulator: each dimension can still add its
        largest unread contribution, and Cauchy-Schwarz bounds the quantization error.
        """
        contributions = query[self.dimension] * self.impact.astype(float)
        lengths = np.diff(self.bounds)
        order = np.argsort(-np.abs(contributions))[: np.count_nonzero(contributions)]
        posting_offsets = lengths_to_offsets(lengths[order])
        is_eligible = self.ids != query_id
        if is_eligible.sum() <= k:
            return np.flatnonzero(is_eligible)
        accumulators = np.where(is_eligible, 0.0, -np.inf)
        start = 0
        # The last term covers floating-point error, which only matters above 2 ** 53.
        rounding_error = (
            np.linalg.norm(query) * self.rounding + 1e-9 * np.abs(contributions).sum()
        )
        for stop in np.searchsorted(
            posting_offsets, np.multiply(EARLY_TERMINATION_POINTS, posting_offsets[-1])
        ):
            segment_ids, start = order[start:stop], stop
            if len(segment_ids):
                rows = np.concatenate(
                    [segments[segment_id] for segment_id in segment_ids.tolist()]
                )
                accumulators += np.bincount(
                    rows,
                    np.repeat(contributions[segment_ids], lengths[segment_ids]),
                    len(accumulators),
                )
            max_remaining = np.zeros(len(query))
            np.maximum.at(
                max_remaining,
                self.dimension[order[stop:]],
                np.abs(contributions[order[stop:]]),
            )
            error_bound = (max_remaining.sum() + rounding_error) * (1 + 1e-9)
            candidates = np.flatnonzero(
                accumulators + error_bound
                >= np.partition(accumulators - error_bound, -k)[-k]
            )
            if len(candidates) <= max(k, RESCORE_FRACTION * len(accumulators)):
                break
        return candidates

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> pa.RecordBatch:
        segments = np.split(self.postings.astype(np.intp), self.bounds[1:-1])
        matrix = self.components.reshape(len(self.ids), -1)
        results = []
        max_norm = np.linalg.norm(matrix, axis=1).max()
        for query_id, query in zip(query_ids, queries):
            candidates = self.possible_members(segments, query, query_id, k)
            # Scores are bounded by the product of the norms; one bit of headroom covers rounding.
            if np.linalg.norm(query) * max_norm < 2.0**62:
                repeated_query_ids = np.full(len(candidates), query_id)
                results.append(
                    top_k_hits(
                        repeated_query_ids,
                        self.ids[candidates],
                        matrix[candidates] @ query,
                        k,
                    )
                )
            else:
                results.append(
                    _top_k_arbitrary_precision(
                        query_id, query, self.ids[candidates], matrix[candidates], k
                    )
                )
        return pa.concat_batches(results)


def _quantize_vector(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` per component; an error if that does not fit 64 bits."""
    scaled = F.transform(to_finite_doubles(vector), lambda x: x * float(scale))
    overflow_error = F.raise_error(F.lit(_COMPONENT_OVERFLOW_MESSAGE))
    return F.transform(
        scaled,
        lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)).otherwise(overflow_error),
    )


def _build_shard_indexes(shards: DataFrame, n_dims: int) -> DataFrame:
    def build_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, rows in zip(batch["shard"], batch["rows"]):
                index = ImpactIndex.of(*unpack(rows, n_dims))
                field_arrays = [
                    to_list_array(values, [0, len(values)]) for values in index
                ]
                index_struct = pa.StructArray.from_arrays(field_arrays, index._fields)
                yield pa.record_batch({"shard": [shard], "rows": index_struct})

    return shards.mapInArrow(
        build_indexes, f"shard bigint, rows struct<{_INDEX_SCHEMA}>"
    )


def _search(vectors: VectorTable, k: int, shard_components: int) -> DataFrame:
    vectors_df, n_rows, n_queries, n_dims = vectors
    n_shards = n_rows * n_dims // shard_components + 1
    blocks_for_parallelism = -(
        -vectors_df.sparkSession.sparkContext.defaultParallelism // n_shards
    )
    n_blocks = max(
        n_queries * n_dims // shard_components + 1, 2 * blocks_for_parallelism
    )

    def partition_and_pack(
        df: DataFrame, key: str, n_partitions: int, output_column: str
    ) -> DataFrame:
        return pack_blocks(
            df.withColumn(key, F.pmod(F.xxhash64("vec_id"), n_partitions)),
            [key],
            output_column,
        )

    indexes = _build_shard_indexes(
        partition_and_pack(vectors_df, "shard", n_shards, "rows"), n_dims
    )
    queries = partition_and_pack(
        vectors_df.filter("is_query"), "block", n_blocks, "queries"
    )
    cell = F.struct("shard", "block").alias("cell")
    indexes = indexes.withColumn("block", explode_range(F.lit(n_blocks))).select(
        cell, "rows"
    )
    queries = queries.withColumn("shard", explode_range(F.lit(n_shards))).select(
        cell, "queries"
    )

    def search_shard(query_block: pa.Scalar, index_struct: pa.Scalar) -> pa.RecordBatch:
        index = ImpactIndex(
            *(index_struct[name].values.to_numpy() for name in ImpactIndex._fields)
        )
        return index.search(*unpack(query_block, n_dims), k)

    top_k_df = search_cells(
        queries, indexes, n_shards * n_blocks, search_shard, "bigint", k
    )
    return top_k_df.withColumn(
        "score", F.coalesce("score", F.raise_error(F.lit(_SCORE_OVERFLOW_MESSAGE)))
    )


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: float = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` other rows by inner product for each row matching ``is_query``.

    Components are quantized to ``floor(scale * x)`` and scores are exact integers. The result has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by ascending id, and
    a query with fewer than ``k`` candidates returns all of them.

    Rows with a null id, a null vector, or a null or non-finite component are excluded. All other
    rows are included regardless of magnitude; an error is raised if a scaled component or a result
    score overflows int64. Duplicate ids are deduplicated by keeping the greatest vector. Shorter
    vectors, including empty ones, are zero-padded. Other columns are ignored, and empty input
    produces an empty result.
    """
    quantized = F.when(
        quoted_col(id_column).isNotNull(),
        _quantize_vector(quoted_col(vector_column), scale),
    )

    def run_search() -> DataFrame:
        vector_table = materialize_vectors(
            vectors, quoted_col(id_column), quantized, is_query
        )
        return _search(vector_table, k, shard_components)

    return materialize_and_clean_up(vectors.sparkSession, "top-k", run_search)
