"""Shared vector search utilities: cleaning, packing into blocks, and merging partial results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendloom.llm.arrays import (
    flatten_lists,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from lendloom.sources.tables import materialize


class VectorTable(NamedTuple):
    """A materialized table of ``vec_id``, ``vector`` and ``is_query``, with its statistics."""

    table: DataFrame
    n_rows: int
    n_queries: int
    width: int


def to_finite_doubles(vector: Column) -> Column:
    """Cast a vector to doubles; return null if it is null or has a null or non-finite component."""
    doubles = vector.cast("array<double>")
    return F.when(F.forall(doubles, lambda x: F.abs(x) < float("inf")), doubles)


def materialize_vectors(
    df: DataFrame, vec_id: Column, vector: Column, is_query: Column
) -> VectorTable:
    """Drop null ids and vectors, deduplicate by id keeping the maximum vector, and materialize."""
    selected_df = df.select(
        vec_id.cast("long"), vector, F.coalesce(is_query, F.lit(False))
    )
    valid_df = selected_df.toDF("vec_id", "vector", "is_query").dropna()
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        *(F.max(c).alias(c) for c in ("vector", "is_query"))
    )
    vectors_df = materialize(deduplicated_df, "vectors")
    stats = vectors_df.agg(
        F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))
    ).first()
    return VectorTable(vectors_df, stats[0], stats[1], stats[2] or 1)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one row each, zero-padding shorter vectors to ``width``."""
    values, offsets = flatten_lists(vectors)
    if len(values) == len(vectors) * width:
        return values.reshape(-1, width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    lengths = np.diff(offsets)
    matrix[
        offsets_to_row_indices(offsets), concat_ranges(np.zeros_like(lengths), lengths)
    ] = values
    return matrix


def pack_blocks(df: DataFrame, keys: Sequence[str], output_column: str) -> DataFrame:
    """Collect each bounded-size group into one list, so that a block is shuffled as a single value."""
    return df.groupBy(*keys).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias(output_column)
    )


def unpack(block: pa.ListScalar, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vector matrix of a packed block."""
    ids, vectors = block.values.flatten()
    return ids.to_numpy(), as_matrix(vectors, width)


def top_k_hits(
    query_id: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the ``k`` highest-scoring hits per query, breaking ties by smaller ``vec_id``."""
    order = np.lexsort((vec_id, -score, query_id))
    offsets = run_offsets(query_id[order])
    top_idx = order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
    return pa.record_batch(
        {"query_id": query_id, "vec_id": vec_id, "score": score}
    ).take(top_idx)


def explode_range(n: Column) -> Column:
    """Explode ``range(n)`` to replicate a block once for each block it is joined with."""
    return F.explode(F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)))


def search_cells(
    query_blocks: DataFrame,
    corpus_blocks: DataFrame,
    n_cells: int,
    search_fn: Callable[[pa.Scalar, pa.Scalar], pa.RecordBatch],
    score_type: str,
    k: int,
) -> DataFrame:
    """Run ``search_fn`` on the block pairs in each ``cell`` and return the top ``k`` hits per query.

    Cells are compute-heavy relative to their size, so the partition count is based on the number
    of cells rather than on bytes.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(search_fn, batch["queries"], batch["rows"])

    n_cores = corpus_blocks.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(min(n_cells, 2 * n_cores), n_cells // 16, 1)
    cells_df = (
        query_blocks.repartition(n_partitions, "cell")
        .hint("merge")
        .join(corpus_blocks.repartition(n_partitions, "cell"), "cell")
    )
    hits_df = cells_df.mapInArrow(
        search_batches, f"query_id bigint, vec_id bigint, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
